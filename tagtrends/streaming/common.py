"""Shared streaming plumbing: bounded runs and batch-keyed outputs.

Streaming jobs here write through ``foreachBatch``.  Each micro-batch writes
its rows under ``batch_id=N`` with dynamic partition overwrite, so a batch
that Spark replays after a failure replaces its own earlier output instead of
adding to it.  Together with the query checkpoint (source offsets and
operator state) that makes every job exactly-once across stops, restarts and
executor loss.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.sinks.publish import _fs, published_versions, remove_own_path, version_path


def run_bounded(stream: DataFrame, checkpoint: str,
                on_batch: Callable[[DataFrame, int], None],
                output_mode: str = "append", name: str | None = None,
                every_s: float | None = None, for_s: float = 0) -> None:
    """Run a streaming query through ``on_batch``.

    By default it processes everything available now and stops gracefully; a
    later call with the same checkpoint resumes where it stopped.  With
    ``every_s`` it does so again every so many seconds, until ``for_s`` seconds
    have passed.  Each turn ends with a finished batch, so no stop interrupts one.
    The source must keep its input between turns, as folders do.
    """
    writer = stream.writeStream.foreachBatch(on_batch).outputMode(output_mode).option(
        "checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    turn = time.monotonic()
    end = turn + for_s
    while True:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
        if every_s is None or turn + every_s > end:
            return
        turn = max(turn + every_s, time.monotonic())
        time.sleep(max(0, turn - time.monotonic()))


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                partition_cols: tuple[str, ...] = ()) -> None:
    """Write one micro-batch under ``batch_id=N``, replacing an earlier attempt."""
    out = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    if partition_cols:
        # Few files per partition value and batch; a large partition is split.
        out = out.hint("rebalance", *partition_cols)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id", *partition_cols).format(fmt).save(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_batches(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """All batch outputs written by ``write_batch`` (empty when none)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.format(fmt).schema(schema).load(path)


def read_compacted_log(spark: SparkSession, out: str, root: str, schema,
                       combine: Callable[[DataFrame], DataFrame],
                       upto: int | None = None) -> DataFrame:
    """A batch log read through its newest compaction.

    ``combine`` folds log rows (with their ``batch_id``) into the result.
    The newest compacted version (written by ``compact_log``) replaces every
    batch up to its number; only later batches are read, and the filter on
    ``batch_id`` prunes the older partitions.
    """
    versions = [v for v in published_versions(spark, root) if upto is None or v <= upto]
    recent = read_batches(spark, out, schema)
    if versions:
        v = versions[-1]
        base = spark.read.schema(schema).parquet(version_path(root, v))
        recent = recent.where(F.col("batch_id") > v)
        rows = base.unionByName(recent)
    else:
        rows = recent
    if upto is not None:
        rows = rows.where(F.col("batch_id") <= upto)
    return combine(rows)


def compact_log(spark: SparkSession, out: str, root: str, schema,
                combine: Callable[[DataFrame], DataFrame], batch_id: int, every: int) -> None:
    """Every ``every`` batches, fold the log up to ``batch_id`` into
    ``root/version=batch_id`` (published atomically; a replay finds it done)."""
    from tagtrends.sinks.publish import mark_complete, publish_version, staging_path
    if every <= 0 or (batch_id + 1) % every != 0:
        return
    if path_exists(spark, version_path(root, batch_id)):
        return
    folded = read_compacted_log(spark, out, root, schema, combine, upto=batch_id)
    stage = staging_path(root, batch_id)
    folded.withColumn("batch_id", F.lit(batch_id).cast("long")).select(
        *schema.fieldNames()).write.mode("overwrite").parquet(stage)
    mark_complete(spark, stage)
    publish_version(spark, root, batch_id)


class BatchLog:
    """What a stream writes batch by batch, folded together every ``every`` batches.

    ``combine`` folds log rows (with their ``batch_id``) into the result, as in
    ``read_compacted_log``.  A fold replaces the batches before it.  They stay until the
    next fold, for readers that started earlier, and are then removed, so a stream that
    never ends keeps a bounded number of files.  Only what this object wrote is removed:
    after a restart, at most ``2 * every`` older batches stay behind.
    """

    def __init__(self, spark: SparkSession, path: str, schema, combine: Callable[[DataFrame], DataFrame],
                 every: int = 100) -> None:
        self._spark, self._schema, self._combine, self._every = spark, schema, combine, every
        self._batches, self._folds = f"{path}/batches", f"{path}/folds"
        self._written: set[int] = set()
        self._folded: set[int] = set()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Store one batch; a replayed batch replaces its earlier attempt."""
        write_batch(df, self._batches, batch_id)
        self._written.add(batch_id)
        if self._every > 0 and (batch_id + 1) % self._every == 0:
            compact_log(self._spark, self._batches, self._folds, self._schema, self._combine, batch_id, self._every)
            self._folded.add(batch_id)
            self._remove_replaced()

    def _remove_replaced(self) -> None:
        kept = published_versions(self._spark, self._folds)[-2:]
        if len(kept) < 2:
            return
        for batch in sorted(b for b in self._written if b <= kept[0]):
            remove_own_path(self._spark, f"{self._batches}/batch_id={batch}")
            self._written.remove(batch)
        for fold in sorted(f for f in self._folded if f < kept[0]):
            remove_own_path(self._spark, version_path(self._folds, fold))
            self._folded.remove(fold)

    def read(self, upto: int | None = None) -> DataFrame:
        """The combined rows of all batches, or of those up to ``upto``."""
        return read_compacted_log(self._spark, self._batches, self._folds, self._schema, self._combine, upto)
