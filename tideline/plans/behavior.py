"""Jobs over the shop's behaviour log: typed rows and raw CSV lines.

The flagship is the hot-products ranking: page views per product in one-hour
windows sliding every five minutes, the top three per window, and a text
report per window.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.time import has_time
from tideline.operators.ranking import top_n, top_n_report
from tideline.operators.scan import ordered_scan
from tideline.operators.sessions import sessions
from tideline.operators.windows import duration_micros, pane_sums, tumbling
from tideline.session import prepare, scratch_path, table
from tideline.sources.lines import read_lines, write_lines
from tideline.sources.ingest import (
    BEHAVIOR,
    accepted_rows,
    parse_lines,
    rejected_rows,
    write_ingested,
)

HOT_WINDOW = "1 hour"
HOT_SLIDE = "5 minutes"
HOT_N = 3

BEHAVIOR_COLUMNS = ["user_id", "product_id", "category_id", "behavior", "timestamp"]


def is_view(behavior: str = "behavior"):
    """A page view: behaviour exactly ``pv`` (case matters)."""
    return F.col(behavior) == "pv"


def parsed_behavior_lines(lines: DataFrame) -> DataFrame:
    """Parse raw behaviour lines, keeping their line id and source file."""
    return parse_lines(lines, BEHAVIOR, keep=["line_id", "file_name"])


def views_per_window(views: DataFrame, size: str = HOT_WINDOW, slide: str = HOT_SLIDE,
                     late_windows=None, stretches: bool = False) -> DataFrame:
    """Views per product and sliding window: ``product_id, window_end (ms), views``.

    With ``stretches``, successive windows that count the same views of a
    product share one row, which also has their ``last_end``.
    """
    # A log may hold any 64-bit time; one whose window end has no 64-bit
    # milliseconds cannot be reported.
    limit = 2**63 // 1000 - duration_micros(size) // 1_000_000
    named = views.filter(F.col("timestamp").between(-limit, limit))
    counted = pane_sums(named, F.col("timestamp"), ["product_id"], {"views": F.lit(1)}, size, slide,
                        with_late_offset=late_windows, ticks=1, stretches=stretches)
    ends = ["window_end", "last_end"] if stretches else ["window_end"]
    return counted.select("product_id", *[(F.col(end) * 1000).alias(end) for end in ends], "views")


def each_window(stretches: DataFrame, slide: str = HOT_SLIDE) -> DataFrame:
    """Views per product and window from those per stretch of windows."""
    ends = F.sequence("window_end", "last_end", F.lit(duration_micros(slide) // 1000))
    return stretches.select("product_id", F.explode(ends).alias("window_end"), "views")


def rank_windows(counts: DataFrame, n: int = HOT_N) -> DataFrame:
    """Top ``n`` products per window by views, ties by smaller product id."""
    ranked = top_n(counts, ["window_end"], [F.col("views").desc(), F.col("product_id")], n)
    return ranked.select("window_end", "rank", "product_id", "views")


def rank_stretches(stretches: DataFrame, n: int = HOT_N, slide: str = HOT_SLIDE) -> DataFrame:
    """The ranking of ``rank_windows``, from views per stretch of windows.

    Products whose stretches begin and end together have the same order in each
    of these windows.  Only the top ``n`` of them can be in the top ``n`` of a
    window, so the others are left out before stretches become windows.
    """
    best = top_n(stretches, ["window_end", "last_end"], [F.col("views").desc(), F.col("product_id")], n)
    return rank_windows(each_window(best, slide), n)


def typed_views(behavior: DataFrame) -> DataFrame:
    """Page views with a product and a time."""
    return behavior.filter(is_view() & F.col("product_id").isNotNull()
                           & F.col("timestamp").isNotNull())


# ---------------------------------------------------------------- the job

def run_hot_products(spark: SparkSession, lines_path: str, output_dir: str,
                     n: int = HOT_N, size: str = HOT_WINDOW, slide: str = HOT_SLIDE) -> dict:
    """Rank the most viewed products per sliding window from raw CSV lines.

    Writes under ``output_dir``:

    * ``ingested/outcome=accepted`` typed rows, ``outcome=rejected`` the
      quarantined lines with their reason (one pass over the input);
    * ``rankings``: ``window_end, rank, product_id, views``;
    * ``reports``: one text block per window.

    Returns the output paths.
    """
    prepare(spark)
    ingested = os.path.join(output_dir, "ingested")
    written = write_ingested(parsed_behavior_lines(spark.read.parquet(lines_path)), ingested)
    accepted = accepted_rows(written, BEHAVIOR_COLUMNS)
    rankings_path = os.path.join(output_dir, "rankings")
    rank_windows(views_per_window(typed_views(accepted), size, slide), n).write.mode("overwrite") \
        .parquet(rankings_path)
    reports_path = os.path.join(output_dir, "reports")
    top_n_report(spark.read.parquet(rankings_path)).write.mode("overwrite").parquet(reports_path)
    return {"ingested": ingested, "rankings": rankings_path, "reports": reports_path}


def hot_products(spark: SparkSession, folder: str) -> DataFrame:
    """Top three viewed products per 1 h window every 5 min, from raw lines."""
    paths = run_hot_products(spark, os.path.join(folder, "behavior_lines.parquet"),
                             scratch_path(spark, "hot_products"))
    return spark.read.parquet(paths["rankings"])


# ---------------------------------------------------------------- typed log

def window_count(spark: SparkSession, folder: str, stretches: bool = False) -> DataFrame:
    """Page views per product and 1 h window sliding every 5 min."""
    prepare(spark)
    return views_per_window(typed_views(table(spark, folder, "user_behavior")), stretches=stretches)


def window_top_n(spark: SparkSession, folder: str) -> DataFrame:
    """Top three products per sliding window, from the typed log."""
    return rank_stretches(window_count(spark, folder, stretches=True))


def top_n_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """One report text per window of the typed log's ranking."""
    return top_n_report(window_top_n(spark, folder))


def filter_equals(spark: SparkSession, folder: str) -> DataFrame:
    """Only the page-view rows of the behaviour log, unchanged."""
    return table(spark, folder, "user_behavior").filter(is_view())


def hourly_category_views(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per category and calendar hour."""
    prepare(spark)
    rows = (table(spark, folder, "user_behavior")
            .filter(is_view() & F.col("category_id").isNotNull() & has_time("timestamp"))
            .select("category_id", F.timestamp_seconds("timestamp").alias("ts")))
    return tumbling(rows, "ts", "1 hour", ["category_id"], [F.count(F.lit(1)).alias("views")])


def dedup_rows(behavior: DataFrame) -> DataFrame:
    """One row per ``seq``; rows sharing a seq are replays of one event."""
    return behavior.dropDuplicates(["seq"])


def dedup_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log without replays and return the written table."""
    path = scratch_path(spark, "dedup_behavior")
    dedup_rows(table(spark, folder, "user_behavior")).write.parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- raw lines

def ingest_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the raw lines; the quarantine is written beside them."""
    return accepted_rows(ingest_lines(spark, folder, "ingest_behavior"), ["line_id", *BEHAVIOR_COLUMNS])


def ingest_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Ingest the raw behaviour lines once; returns the written rows.

    Later steps read the typed rows or the quarantine from there: a filter on
    the parse outcome over the raw lines would repeat the whole parse inside
    the filter.
    """
    return write_ingested(parsed_behavior_lines(table(spark, folder, "behavior_lines")), scratch_path(spark, name))


def behavior_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The raw lines ingestion rejects, each with its reason."""
    return rejected_rows(ingest_lines(spark, folder, "behavior_rejects"), ["line_id", "file_name", "value"])


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """The typed log and the accepted raw lines as one feed, duplicates kept."""
    log = table(spark, folder, "user_behavior").select(
        F.lit("log").alias("source"), F.col("seq").alias("id"), *BEHAVIOR_COLUMNS)
    accepted = accepted_rows(ingest_lines(spark, folder, "union_all"), ["line_id", *BEHAVIOR_COLUMNS])
    lines = accepted.select(F.lit("lines").alias("source"), F.col("line_id").alias("id"),
                            *BEHAVIOR_COLUMNS)
    return log.unionByName(lines)


# ---------------------------------------------------------------- lateness

WATERMARK_DELAY_SECONDS = 10
LATE_WINDOW_SECONDS = 10
SESSION_GAP_SECONDS = 5


def with_prior_max(df: DataFrame, order: str, t: str, out: str = "prior_max") -> DataFrame:
    """Add the largest ``t`` among rows with a strictly smaller ``order``.

    This is the event-time high mark an in-order reader had seen just before
    the row; it is computed as a global ordered scan, split into blocks.
    """
    return ordered_scan(df, [], [F.col(order)], F.col(order),
                        strict_maxes={out: F.col(t)}).drop("_blk")


def late_data_drop(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept and dropped per 10 s window under a 10 s watermark, in seq order.

    A row is late when its window ended at or before the largest earlier time
    minus the delay.
    """
    prepare(spark)
    rows = table(spark, folder, "user_behavior").filter(has_time("timestamp")) \
        .select("seq", "timestamp")
    marked = with_prior_max(rows, "seq", "timestamp")
    start = (F.floor(F.col("timestamp") / LATE_WINDOW_SECONDS) * LATE_WINDOW_SECONDS).cast("long")
    late = F.coalesce(start + LATE_WINDOW_SECONDS <= F.col("prior_max") - WATERMARK_DELAY_SECONDS,
                      F.lit(False))
    return (marked.groupBy(start.alias("_start"))
            .agg(F.count(F.when(~late, 1)).alias("kept"), F.count(F.when(late, 1)).alias("dropped"))
            .select(F.timestamp_seconds("_start").alias("window_start"), "kept", "dropped"))


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The behaviour rows a 10 s watermark drops, read in seq order, with the mark they missed.

    A row is dropped when its 10 s window ended at or before the largest
    earlier time minus the delay; ``high_mark`` is that largest earlier time.
    """
    prepare(spark)
    rows = table(spark, folder, "user_behavior").filter(has_time("timestamp"))
    marked = with_prior_max(rows, "seq", "timestamp", "high_mark")
    start = (F.floor(F.col("timestamp") / LATE_WINDOW_SECONDS) * LATE_WINDOW_SECONDS).cast("long")
    late = start + LATE_WINDOW_SECONDS <= F.col("high_mark") - WATERMARK_DELAY_SECONDS
    return marked.filter(late).select(
        "seq", "user_id", "behavior", "timestamp",
        F.timestamp_seconds(start).alias("window_start"), "high_mark")


def late_windows(t_seconds: str, prior_max: str, slide: str = HOT_SLIDE, size: str = HOT_WINDOW,
                 delay_seconds: int = WATERMARK_DELAY_SECONDS):
    """How many of a row's sliding windows had closed when it arrived.

    Windows close in order of their end; the window ending at ``e`` is closed
    for the row when ``e <= prior_max - delay``.
    """
    slide_s = duration_micros(slide) // 1_000_000
    per = duration_micros(size) // duration_micros(slide)
    pane = F.floor(F.col(t_seconds) / slide_s)
    closed = F.floor((F.col(prior_max) - delay_seconds) / slide_s) - pane
    return F.coalesce(F.least(F.lit(per), F.greatest(F.lit(0), closed)), F.lit(0))


def hot_products_late_aware(accepted: DataFrame, n: int = HOT_N) -> DataFrame:
    """Hot products where a line only counts in windows still open on arrival.

    ``accepted`` holds the accepted lines with ``line_id``; the high mark is
    taken over accepted lines of every behaviour, in line order.
    """
    marked = with_prior_max(accepted.filter(F.col("timestamp").isNotNull())
                            .select("line_id", "product_id", "behavior", "timestamp"),
                            "line_id", "timestamp")
    views = typed_views(marked)
    return rank_windows(views_per_window(views, late_windows=late_windows("timestamp",
                                                                          "prior_max")), n)


def hot_products_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Hot products of a finished log, with the 10 s watermark applied line by line.

    The lines are ingested once (typed rows and quarantine written), and the
    ranking reads the typed table.
    """
    prepare(spark)
    written = ingest_lines(spark, folder, "hot_products_by_line")
    return hot_products_late_aware(accepted_rows(written, ["line_id", *BEHAVIOR_COLUMNS]))


def session_count(spark: SparkSession, folder: str) -> DataFrame:
    """Events per user session; a session ends after 5 s without activity."""
    prepare(spark)
    rows = table(spark, folder, "user_behavior").filter(has_time("timestamp"))
    out = sessions(rows, ["user_id"], "timestamp", SESSION_GAP_SECONDS)
    return out.select("user_id", F.timestamp_seconds("session_start").alias("session_start"),
                      F.timestamp_seconds(F.col("last") + SESSION_GAP_SECONDS)
                      .alias("session_end"), "events")


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw lines as text, one folder per source file, and read them back."""
    path = scratch_path(spark, "behavior_text")
    write_lines(table(spark, folder, "behavior_lines"), path, group="file_name", order="line_id")
    return read_lines(spark, path, group="file_name").select("file_name", "value")


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and calendar hour: views, carts, favourites, buys and buys per view.

    Behaviours are matched exactly (``PV`` is not a view); rows without a
    product or time are left out, and replayed rows count each time.  One
    combinable aggregate computes all four counts in a single pass.
    """
    prepare(spark)
    rows = (table(spark, folder, "user_behavior")
            .filter(F.col("product_id").isNotNull() & has_time("timestamp")
                    & F.col("behavior").isin("pv", "cart", "fav", "buy"))
            .select("product_id", "behavior", F.timestamp_seconds("timestamp").alias("ts")))
    counts = tumbling(rows, "ts", "1 hour", ["product_id"], [
        F.count_if(F.col("behavior") == b).alias(name)
        for b, name in (("pv", "views"), ("cart", "carts"), ("fav", "favs"), ("buy", "buys"))])
    return counts.select("product_id", "window_start", "views", "carts", "favs", "buys",
                         F.when(F.col("views") > 0, F.col("buys") / F.col("views"))
                         .alias("buys_per_view"))


def hot_categories(spark: SparkSession, folder: str, n: int = HOT_N) -> DataFrame:
    """The three most viewed categories per calendar hour, ties by smaller category id."""
    hourly = hourly_category_views(spark, folder)
    ranked = top_n(hourly, ["window_start"], [F.col("views").desc(), F.col("category_id")], n)
    return ranked.select("window_start", "rank", "category_id", "views")


def hourly_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour of event time: page views, different visitors, and those never seen before.

    Views are counted per user and hour first.  A user's first hour is the
    minimum over that smaller table, so no hour or user is gathered in one task.
    """
    views = table(spark, folder, "user_behavior").filter(is_view() & F.col("timestamp").isNotNull())
    hour = F.col("timestamp") - F.pmod("timestamp", F.lit(3600))
    visits = views.groupBy("user_id", hour.alias("hour_start")).agg(F.count("*").alias("views"))
    seen = visits.groupBy("hour_start").agg(F.sum("views").alias("views"), F.count("*").alias("visitors"))
    new = (visits.groupBy("user_id").agg(F.min("hour_start").alias("hour_start"))
           .groupBy("hour_start").agg(F.count("*").alias("new_visitors")))
    return seen.join(new, "hour_start", "left").select(
        "hour_start", "views", "visitors", F.coalesce("new_visitors", F.lit(0)).alias("new_visitors"))


NEXT_VIEW_SECONDS = 5


def next_viewed(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """For each product, the ``n`` products that its viewers most often turn to next.

    A move is a view that the same user follows within 5 s by a view of another
    product.  A replayed view stands beside its original and makes no move.
    """
    prepare(spark)
    views = typed_views(table(spark, folder, "user_behavior")).select("user_id", "seq", "product_id", "timestamp")
    steps = ordered_scan(views, ["user_id"], [F.col("timestamp"), F.col("seq")], F.col("timestamp"),
                         previous={"before": F.struct("product_id", "timestamp")})
    moves = steps.where((F.col("timestamp") - F.col("before.timestamp") <= NEXT_VIEW_SECONDS)
                        & (F.col("product_id") != F.col("before.product_id")))
    counted = moves.groupBy(F.col("before.product_id").alias("product_id"), F.col("product_id").alias(
        "next_product_id")).agg(F.count("*").alias("moves"))
    return top_n(counted, ["product_id"], [F.col("moves").desc(), F.col("next_product_id")], n).select(
        "product_id", "rank", "next_product_id", "moves")


DAY_SECONDS = 86_400


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """For the users who first appear on each UTC day, how many are active on each later day.

    Rows are reduced to one per user and day before users are compared with
    their first day, so a very active user is no larger than others.
    """
    rows = table(spark, folder, "user_behavior").where("timestamp is not null")
    day = F.col("timestamp") - F.pmod("timestamp", F.lit(DAY_SECONDS))
    days = rows.select("user_id", day.alias("day")).distinct()
    first = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    active = first.groupBy("cohort_day", ((F.col("day") - F.col("cohort_day")) / DAY_SECONDS).cast("long").alias(
        "days_later")).agg(F.count("*").alias("active_users"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return active.select("cohort_day", "days_later", size.alias("cohort_size"), "active_users")
