"""Atomic publication of finished outputs as numbered versions.

A version is written completely into a staging folder and then renamed into
place with the Hadoop file system API.  On file systems with atomic rename
(HDFS, local) readers never see a partial version; on object stores the
``_SUCCESS`` marker that Spark writes at job commit is the completeness
test, and readers take only versions that carry it.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_VERSION_DIR = re.compile(r"^version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def staging_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/_staging/version={version}"


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version}"


def publish_version(spark: SparkSession, root: str, version: int) -> str:
    """Move a finished staging folder to ``root/version=N``.

    Re-publishing a version that already exists is a no-op, so a replayed
    streaming batch does not fail.
    """
    fs, src = _fs(spark, staging_path(root, version))
    _, dst = _fs(spark, version_path(root, version))
    if fs.exists(dst):
        return version_path(root, version)
    if not fs.exists(src.suffix("/_SUCCESS")):
        raise RuntimeError(f"staging folder {src} is not complete")
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not publish {src} as {dst}")
    return version_path(root, version)


def published_versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions under ``root``, oldest first."""
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        m = _VERSION_DIR.match(status.getPath().getName())
        if m and fs.exists(status.getPath().suffix("/_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    versions = published_versions(spark, root)
    return version_path(root, versions[-1]) if versions else None


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the ``_SUCCESS`` marker of a folder assembled from several writes."""
    fs, p = _fs(spark, f"{folder.rstrip('/')}/_SUCCESS")
    fs.create(p, True).close()


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself (for example a spent stage)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
