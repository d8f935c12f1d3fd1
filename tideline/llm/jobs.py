"""What the text operators share when they run as Spark jobs."""

from __future__ import annotations

import ctypes
import functools
import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tideline.session import prepare, scratch_path

#: Documents that Spark hands to a Python worker at once.  They may be long, so
#: this is less than Spark's default.
BATCH = 1000
#: Bytes of such a batch, so that many long documents do not come together.
BATCH_BYTES = 1 << 23


def prepare_texts(spark: SparkSession) -> SparkSession:
    """Prepare the session and keep the batches that go to Python small, also for later queries."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return prepare(spark)


def lean(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``run`` for ``mapInArrow``, which gives its memory back when the task ends.

    Spark keeps Python workers for later tasks.  What the allocators hold back for
    them would be missing in the executor, whose memory the next jobs need.
    """

    @functools.wraps(run)
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        gc.collect()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
        if trim:
            trim(0)

    return task


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query in the block as soon as it ends.

    Spark otherwise keeps them until the driver collects its garbage, so the passes of
    one job would add up on disk.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    The copy survives the loss of any executor, since it lies in
    ``spark.checkpoint.dir``.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
