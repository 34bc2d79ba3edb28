"""Session settings and shared scratch locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all timestamp arithmetic, adaptive
# execution for runtime coalescing and skew splitting, and a state store that
# keeps large streaming state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "tagtrends",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the settings that can change on a running session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # of repeated JSON keys the last counts


def apply_streaming_conf(spark: SparkSession) -> None:
    """Before a new streaming query: keep state in RocksDB unless the session
    already chose a provider other than the heap-based default."""
    apply_runtime_conf(spark)
    if spark.conf.get(_STATE_STORE, _DEFAULT_STATE_STORE) == _DEFAULT_STATE_STORE:
        spark.conf.set(_STATE_STORE, RECOMMENDED_CONF[_STATE_STORE])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, staged outputs and lineage cuts all live below it,
    so that every executor sees them and they survive executor loss.  When
    the setting is absent, the context's checkpoint folder is used, and
    failing that a folder below the warehouse (shared storage on a cluster)
    becomes the context's checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(f"{warehouse}/_tagtrends_checkpoints")
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tagtrends/{purpose}/{uuid.uuid4().hex}"


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used for small results that a plan reads several times (a region's
    topics feed the report, the lead tags and the example search), so the
    large input behind them is aggregated once, and a lost executor does not
    send the job back to that input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
