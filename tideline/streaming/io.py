"""Plumbing shared by the streaming jobs: readers, runs, idempotent writers, snapshots."""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.streaming import StreamingQueryListener

from tideline.session import SESSION_CONF, prepare
from tideline.sources.dimension import latest_by_key


def read_stream(spark: SparkSession, path: str, schema: str,
                max_files: int | None = None) -> DataFrame:
    """A stream over the Parquet files under ``path`` (a folder or glob)."""
    prepare(spark)
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


class Progress(StreamingQueryListener):
    """Adds up what the micro-batches of one run report, however many there are."""

    def __init__(self) -> None:
        self.observed: dict[str, int] = {}
        self.late_rows = 0
        self.ended = threading.Event()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        for name, metrics in event.progress.observedMetrics.items():
            self.observed[name] = self.observed.get(name, 0) + metrics["rows"]
        self.late_rows += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended.set()


def run_available(writer, checkpoint: str, spark: SparkSession | None = None) -> Progress:
    """Start ``writer`` with ``checkpoint``, process all available input, and wait.

    With ``spark``, the run uses the state store that timers need, and the totals of
    its progress are returned: rows per ``observe`` and rows dropped as late.
    """
    progress = Progress()
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key) if spark else None
    if spark:
        spark.streams.addListener(progress)
        spark.conf.set(key, SESSION_CONF[key])
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
        if spark:
            progress.ended.wait(60)  # reports arrive a little later than the run ends
    finally:
        if spark:
            spark.conf.set(key, before)
            spark.streams.removeListener(progress)
    return progress


def batch_partition_writer(path: str, fmt: str = "parquet"):
    """A ``foreachBatch`` function writing each batch to ``batch_id=<id>``.

    Only the batch's own partition is replaced, so re-running a batch after a
    failure rewrites the same rows instead of adding them twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").format(fmt).save(path))

    return write


def latest_values(spark: SparkSession, output_path: str, keys: list[str]) -> DataFrame:
    """The latest written row per key of a table of per-batch updates."""
    updates = spark.read.parquet(output_path)
    columns = [c for c in updates.columns if c not in keys and c != "batch_id"]
    return latest_by_key(updates, keys[0], "batch_id", columns) if len(keys) == 1 else \
        updates.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in columns])


def _snapshots(spark: SparkSession, table_path: str) -> list[int]:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(table_path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    versions = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(
                spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            versions.append(int(name.split("=", 1)[1]))
    return sorted(versions)


def latest_snapshot(spark: SparkSession, table_path: str, before: int | None = None):
    """The newest complete snapshot under ``table_path``, optionally before a batch."""
    versions = [v for v in _snapshots(spark, table_path) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(os.path.join(table_path, f"version={versions[-1]:012d}"))


class RunSnapshots:
    """Snapshot folders written by one run of a job.

    When micro-batch ``k`` starts, batch ``k - 1`` is committed, so only its
    snapshot can still be needed (to replay ``k``).  :meth:`prune` removes
    the older snapshots that this run wrote itself; folders from earlier runs
    are left in place.
    """

    def __init__(self) -> None:
        self._made: list[tuple[int, str]] = []

    def wrote(self, batch_id: int, path: str) -> None:
        self._made.append((batch_id, path))

    def prune(self, spark: SparkSession, batch_id: int) -> None:
        keep = []
        for made_for, path in self._made:
            if made_for < batch_id - 1:
                jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
                jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)
            else:
                keep.append((made_for, path))
        self._made = keep
