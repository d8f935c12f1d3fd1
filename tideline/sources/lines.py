"""Plain-text line files: writing rows as lines and reading them back.

Lines are separated by ``\\n`` only, on write and on read, so carriage
returns and other characters inside a value survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SEP = "\n"
GROUP_MARK = "="


def write_lines(df: DataFrame, path: str, value: str = "value", group: str | None = None,
                order: str | None = None, mode: str = "errorifexists") -> None:
    """Write ``value`` as one line per row, one folder per ``group`` value.

    With ``order``, rows are range-partitioned by ``(group, order)`` and
    written in that order: each task covers a contiguous run of groups, so
    it writes to few folders, and a large group is split over several tasks
    instead of one.
    """
    cols = [value] + ([group] if group else []) + ([order] if order else [])
    rows = df.select(*cols)
    if group and order:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartitionByRange(parts, group, order).sortWithinPartitions(group, order)
    # An empty group would be read back as null, so folder names start with a mark.
    named = [F.concat(F.lit(GROUP_MARK), F.col(group).cast("string")).alias(group)] if group else []
    rows = rows.select(F.col(value).alias("value"), *named)
    writer = rows.write.mode(mode).option("lineSep", LINE_SEP)
    if group:
        writer = writer.partitionBy(group)
    writer.text(path)


def read_lines(spark: SparkSession, path: str, group: str | None = None) -> DataFrame:
    """Read line files; with ``group``, its value comes from the folder name."""
    reader = spark.read.option("lineSep", LINE_SEP)
    if group:
        reader = reader.schema(f"value string, `{group}` string")
        return reader.text(path).withColumn(group, F.substring(group, 1 + len(GROUP_MARK), 2**31 - 1))
    return reader.text(path)
