"""Jobs over the two comma-separated word feeds (``seq, feed, value``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tideline.operators.ordered import count_triggers, running_count
from tideline.operators.text import count_words, keep_matching, prefix_lines, tokenize
from tideline.session import scratch_path, table

FEEDS = ("feed_a", "feed_b")
HAD_PATTERN = ".*had.*"
LINE_PREFIX = "word+"
TRIGGER_EVERY = 3


def word_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The word feeds table."""
    return table(spark, folder, "word_lines")


def merged_feeds(lines: DataFrame, feeds=FEEDS) -> DataFrame:
    """The feeds as one input, duplicates kept."""
    parts = [lines.filter(F.col("feed") == f) for f in feeds]
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged


def tokenize_query(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of every line: ``seq, position, token``."""
    return tokenize(word_lines(spark, folder), keep=["seq"])


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token over both feeds."""
    return count_words(tokenize(word_lines(spark, folder)))


def word_count_running(spark: SparkSession, folder: str) -> DataFrame:
    """For each occurrence, the word's count so far in (seq, position) order."""
    tokens = tokenize(word_lines(spark, folder), keep=["seq"]).withColumnRenamed("token", "word")
    counted = running_count(tokens, ["word"], [F.col("seq"), F.col("position")], F.col("seq"),
                            "count")
    return counted.select("seq", "position", "word", "count")


def count_trigger_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per word, the running count at every third occurrence."""
    tokens = tokenize(word_lines(spark, folder)).withColumnRenamed("token", "word")
    return count_triggers(tokens, "word", TRIGGER_EVERY)


def filter_regex(spark: SparkSession, folder: str) -> DataFrame:
    """Lines matching ``.*had.*`` as a whole."""
    return keep_matching(word_lines(spark, folder), HAD_PATTERN).select("seq", "feed", "value")


def map_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with the literal prefix ``word+``."""
    return prefix_lines(word_lines(spark, folder), LINE_PREFIX, keep=["seq"])


# ------------------------------------------------------------------ jobs

def run_filtered_word_count(spark: SparkSession, lines_path: str, output_dir: str,
                            pattern: str = HAD_PATTERN) -> dict:
    """Merge the feeds, keep matching lines and count their words.

    Each stage goes to its own sink (``merged``, ``filtered``, ``counts``) and
    the next stage reads the written table, so no stage is computed twice.
    Row counts per stage are taken as side results of the writes.
    """
    stages = {}
    merged_obs = Observation("merged")
    merged_path = os.path.join(output_dir, "merged")
    merged_feeds(spark.read.parquet(lines_path)).observe(
        merged_obs, F.count(F.lit(1)).alias("rows")).write.parquet(merged_path)
    stages["merged"] = merged_obs.get["rows"]

    filtered_obs = Observation("filtered")
    filtered_path = os.path.join(output_dir, "filtered")
    keep_matching(spark.read.parquet(merged_path), pattern).observe(
        filtered_obs, F.count(F.lit(1)).alias("rows")).write.parquet(filtered_path)
    stages["filtered"] = filtered_obs.get["rows"]

    counts_obs = Observation("counts")
    counts_path = os.path.join(output_dir, "counts")
    count_words(tokenize(spark.read.parquet(filtered_path))).observe(
        counts_obs, F.count(F.lit(1)).alias("rows")).write.parquet(counts_path)
    stages["counts"] = counts_obs.get["rows"]
    return {"merged": merged_path, "filtered": filtered_path, "counts": counts_path,
            "rows": stages}


def filtered_word_count_of_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the merged feeds' lines that contain ``had``."""
    out = run_filtered_word_count(spark, os.path.join(folder, "word_lines.parquet"),
                                  scratch_path(spark, "filtered_word_count_of_tables"))
    return spark.read.parquet(out["counts"])


def write_counted_lines(lines: DataFrame, path: str, value: str = "value") -> int:
    """Write each value as one text line and return the number written.

    The count is an observation of the write itself, so the input is scanned
    once.  Lines are separated by ``\\n`` only.
    """
    obs = Observation("lines_written")
    (lines.select(value).observe(obs, F.count(F.lit(1)).alias("lines"))
     .write.option("lineSep", "\n").text(path))
    return obs.get["lines"]


def counted_text_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write every word line as text and report how many lines were written."""
    written = write_counted_lines(word_lines(spark, folder), scratch_path(spark, "word_text"))
    return spark.createDataFrame([(written,)], "lines bigint")
