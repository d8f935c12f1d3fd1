"""Jobs that run caller-supplied logic through the operator surface.

Each query plugs a concrete function into one of the user-function
operators of :mod:`tideline.operators.udf`.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.time import has_time
from tideline.operators import udf
from tideline.plans.roster import latest_students
from tideline.session import prepare, scratch_path, table
from tideline.streaming.io import batch_partition_writer, read_stream


# ------------------------------------------------------------- scalar maps

def _first_token(values: pd.Series) -> pd.Series:
    """The first comma-separated token of each line."""
    return values.str.split(",", n=1).str[0]


def _token_count(values: pd.Series) -> pd.Series:
    """Number of tokens once trailing empty tokens are dropped."""
    stripped = values.str.rstrip(",")
    counts = stripped.str.count(",") + 1
    return counts.where(stripped != "", 0).where(values != "", 1).astype("int64")


def udf_map(spark: SparkSession, folder: str) -> DataFrame:
    """Key each word line by its first token, count its tokens, keep lines with two or more.

    The key extractor and the map are vectorized pandas functions; the
    predicate is a Column function.
    """
    prepare(spark)
    lines = table(spark, folder, "word_lines")
    keyed = udf.key_by(lines, _first_token, ["value"], "key", return_type="string")
    counted = udf.map_column(keyed, _token_count, "tokens", return_type="long", inputs=["value"])
    return udf.filter_by(counted, lambda n: n >= 2, ["tokens"]).select("seq", "key", "tokens")


def _tokens_with_length(batch: pd.DataFrame) -> pd.DataFrame:
    """Each line's tokens with their lengths; trailing empty tokens dropped."""
    rows = []
    for seq, value in zip(batch["seq"], batch["value"]):
        parts = value.split(",")
        if value != "":
            while parts and parts[-1] == "":
                parts.pop()
        for pos, token in enumerate(parts):
            rows.append((seq, pos, token, len(token)))
    return pd.DataFrame(rows, columns=["seq", "position", "token", "length"])


def udtf_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every word line turned into zero or more (token, length) rows by a pandas function."""
    prepare(spark)
    lines = table(spark, folder, "word_lines").select("seq", "value")
    return udf.flat_map(lines, _tokens_with_length,
                        "seq long, position int, token string, length int")


def map_with_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Scores with student names from a roster file loaded once per task.

    The latest roster is written to shared storage; each task reads it once
    before its first batch and holds it whole.
    """
    prepare(spark)
    roster = latest_students(spark, folder).select("student_id", "name")
    scores = table(spark, folder, "scores")
    path = scratch_path(spark, "roster_lookup")
    roster.write.parquet(path)

    def setup():
        frame = pd.read_parquet(path)
        return dict(zip(frame["student_id"], frame["name"]))

    def replace(batch: pd.DataFrame, names) -> pd.DataFrame:
        return pd.DataFrame({
            "name": [names.get(i, "") for i in batch["student_id"]],
            "subject": batch["subject"],
            "score": batch["score"],
        })

    return udf.map_with_setup(scores, setup, replace, "name string, subject string, score int")


# ------------------------------------------------------------- reduce / aggregate

def custom_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, the values combined with a caller function of two values (here a sum)."""
    prepare(spark)
    values = table(spark, folder, "keyed_values").filter(F.col("value").isNotNull())
    return udf.reduce_values(values, ["key"], "value", lambda a, b: a + b, "total")


def custom_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Mean order amount per title and hour from a (count, sum) accumulator."""
    prepare(spark)
    orders = (table(spark, folder, "video_orders")
              .filter(F.col("title").isNotNull() & F.col("create_time").isNotNull())
              .withColumn("window_start", F.window("create_time", "1 hour").start))

    def create(index: pd.Index) -> pd.DataFrame:
        return pd.DataFrame({"n": 0, "total": 0}, index=index)

    def add(acc: pd.DataFrame, row: pd.DataFrame) -> pd.DataFrame:
        known = row["money"].notna()
        return pd.DataFrame({"n": acc["n"] + known, "total": acc["total"] + row["money"].fillna(0)})

    def merge(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return a + b

    return udf.aggregate_values(orders, ["title", "window_start"], ["money"], "n long, total long",
                                create, add, merge, lambda n, total: F.try_divide(total, n), "avg_money")


# ------------------------------------------------------------- windows and keyed logic

def _window_summary(rows):
    """A whole window of one user: its row count and distinct non-null products."""
    products = F.filter(F.transform(rows, lambda r: r["product_id"]), lambda p: p.isNotNull())
    return [F.size(rows).cast("long").alias("events"),
            F.size(F.array_distinct(products)).cast("long").alias("products")]


def window_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and 10 s window, a function of the window's bounds and all its rows."""
    prepare(spark)
    rows = (table(spark, folder, "user_behavior").filter(has_time("timestamp"))
            .select("user_id", "product_id", F.timestamp_seconds("timestamp").alias("ts")))
    return udf.window_apply(rows, "ts", "10 seconds", ["user_id"], ["product_id"],
                            _window_summary)


def _count_window_process(size: int):
    """Caller logic: the mean of every ``size`` values of a key, kept in state."""

    def process(key, rows: pd.DataFrame, state):
        groups, n, total = state or (0, 0, 0)
        out = []
        for v in rows["value"].tolist():
            n, total = n + 1, total + int(v)
            if n == size:
                groups += 1
                out.append((key[0], groups, total / size))
                n, total = 0, 0
        return pd.DataFrame(out, columns=["key", "group_no", "avg"]), (groups, n, total)

    return process


def ordered_process(spark: SparkSession, folder: str) -> DataFrame:
    """Per-key stateful logic over ordered rows: the mean of every three values."""
    prepare(spark)
    values = table(spark, folder, "keyed_values").filter(F.col("value").isNotNull())
    return udf.keyed_process(values, ["key"], ["seq"], _count_window_process(3),
                             "key long, group_no long, avg double")


# Files per micro-batch when a table is delivered through a sink, so that a
# large table arrives as several bounded batches.
SINK_FILES_PER_BATCH = 256


def custom_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the keyed values through a caller sink, twice, with no duplicates.

    The table is read as a stream; the second run resumes from the
    checkpoint, and a replayed batch is skipped by the delivery ledger.
    """
    prepare(spark)
    root = scratch_path(spark, "custom_sink")
    delivered = os.path.join(root, "delivered")

    # A batch repeated after a stop between its write and its marker replaces its own rows.
    sink = batch_partition_writer(delivered)

    # A glob naming the one table file: the file source takes its folder as
    # the base only for globbed paths.
    stream = read_stream(spark, os.path.join(folder, "keyed_values.parquet*"),
                         "seq long, key long, value long", max_files=SINK_FILES_PER_BATCH)
    for _ in range(2):
        q = (stream.writeStream.foreachBatch(udf.deliver_batches(sink, os.path.join(root, "ledger")))
             .option("checkpointLocation", os.path.join(root, "checkpoint"))
             .trigger(availableNow=True).start())
        q.awaitTermination()
    return spark.read.parquet(delivered).drop("batch_id")
