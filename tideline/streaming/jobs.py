"""Restartable streaming jobs.

Every ``run_*`` function processes all input not yet seen (``availableNow``)
and returns when done; calling it again later with the same checkpoint
resumes from the saved progress and state.  Inputs are folders (or glob
patterns) of Parquet files that arrive over time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from tideline.functions.text import full_match
from tideline.functions.time import has_time
from tideline.operators.ordered import running_count
from tideline.operators.ranking import top_n
from tideline.operators.sessions import session_starts
from tideline.operators.text import count_words, keep_matching, tokenize
from tideline.plans.behavior import (
    late_windows,
    rank_windows,
    typed_views,
    views_per_window,
    with_prior_max,
)
from tideline.plans.courses import amounts_and_total
from tideline.session import prepare
from tideline.streaming.io import (
    RunSnapshots,
    batch_partition_writer,
    latest_snapshot,
    latest_values,
    read_stream,
    run_available,
)
from tideline.sources.dimension import latest_by_key
from tideline.sources.ingest import BEHAVIOR, ORDER_DELIVERY, ORDER_ITEM, parse_lines
from tideline.streaming import state as st
from tideline.streaming.keyed import AbandonedCarts, AnsweredCorrections, process_keyed

WORD_LINES = "seq long, feed string, value string"
BEHAVIOR_LINES = "line_id long, file_name string, value string"
FEED_LINES = "seq long, value string"
STUDENTS = "line_no long, student_id int, name string, age int"
KEYED_VALUES = "seq long, key long, value long"
BEHAVIOR_ROWS = ("seq long, user_id long, product_id long, category_id long, "
                 "behavior string, timestamp long")


# ------------------------------------------------------------- lines

def run_line_stream(spark: SparkSession, input_path: str, output_path: str,
                    checkpoint: str, max_files: int | None = None) -> None:
    """Copy word lines from arriving files into a table, each line exactly once."""
    lines = read_stream(spark, input_path, WORD_LINES, max_files)
    run_available(lines.writeStream.format("parquet").option("path", output_path), checkpoint)


# ------------------------------------------------------------- upserting totals

def run_upserted_aggregate(stream: DataFrame, keys: list[str], aggs: list,
                           output_path: str, checkpoint: str) -> None:
    """Keep an aggregate per key current as rows arrive.

    Spark holds the running aggregate in its state store (update mode); each
    micro-batch writes the keys it changed to its own batch partition.
    :func:`latest_values` reads the current value per key.
    """
    updates = stream.groupBy(*keys).agg(*aggs)
    run_available(updates.writeStream.outputMode("update")
         .foreachBatch(batch_partition_writer(output_path)), checkpoint)


def run_word_count(spark: SparkSession, input_path: str, output_path: str,
                   checkpoint: str) -> None:
    """Streaming word count over arriving word-line files."""
    tokens = tokenize(read_stream(spark, input_path, WORD_LINES))
    run_upserted_aggregate(tokens.withColumnRenamed("token", "word"), ["word"],
                           [F.count(F.lit(1)).alias("count")], output_path, checkpoint)


def run_keyed_sum(spark: SparkSession, input_path: str, output_path: str,
                  checkpoint: str) -> None:
    """Streaming total per key over arriving keyed-value files."""
    values = read_stream(spark, input_path, KEYED_VALUES)
    run_upserted_aggregate(values, ["key"], [F.sum("value").alias("total")], output_path,
                           checkpoint)


def run_product_view_totals(spark: SparkSession, input_path: str, output_path: str,
                            checkpoint: str) -> None:
    """Streaming page views per product over arriving behaviour-log files."""
    rows = read_stream(spark, input_path, BEHAVIOR_ROWS)
    views = rows.filter((F.col("behavior") == "pv") & F.col("product_id").isNotNull())
    run_upserted_aggregate(views, ["product_id"], [F.count(F.lit(1)).alias("views")],
                           output_path, checkpoint)


# ------------------------------------------------------------- roster

def run_roster_upsert(spark: SparkSession, input_path: str, table_path: str,
                      checkpoint: str) -> None:
    """Merge arriving roster lines into the stored student table, newer lines winning.

    Spark's state store keeps each student's latest line (``max_by`` on
    ``line_no``); every micro-batch writes the students it changed to its own
    batch partition under ``table_path``.  :func:`read_roster` reads the
    current table as the latest row per student, so storage grows with the
    changed rows only, not with one copy of the table per micro-batch.
    """
    lines = read_stream(spark, input_path, STUDENTS)
    latest = F.max_by(F.struct("name", "age", "line_no"), F.col("line_no")).alias("_latest")
    updates = lines.groupBy("student_id").agg(latest).select(
        "student_id", "_latest.name", "_latest.age", "_latest.line_no")
    run_available(updates.writeStream.outputMode("update")
                  .foreachBatch(batch_partition_writer(table_path)), checkpoint)


def read_roster(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored student table: one row per student from its latest line."""
    return latest_values(spark, table_path, ["student_id"]).select(
        "student_id", "name", "age", "line_no")


# ------------------------------------------------------------- order pairing

def _tagged_orders(spark: SparkSession, items_path: str, deliveries_path: str,
                   quarantine_path: str, checkpoint: str) -> DataFrame:
    items = parse_lines(read_stream(spark, items_path, FEED_LINES), ORDER_ITEM, keep=["seq"])
    deliveries = parse_lines(read_stream(spark, deliveries_path, FEED_LINES), ORDER_DELIVERY,
                             keep=["seq"])
    rejects = (items.withColumn("feed", F.lit("item"))
               .select("feed", "seq", "value", "reason", "outcome")
               .unionByName(deliveries.withColumn("feed", F.lit("delivery"))
                            .select("feed", "seq", "value", "reason", "outcome"))
               .filter(F.col("outcome") == "rejected").drop("outcome"))
    run_available(rejects.writeStream.format("parquet").option("path", quarantine_path),
         os.path.join(checkpoint, "quarantine"))
    ok = F.col("outcome") == "accepted"
    i = items.filter(ok).select("order_id", "seq", F.lit("item").alias("side"),
                                "product_name", "price",
                                F.lit(None).cast("string").alias("time_stamp"),
                                F.lit(None).cast("string").alias("address"))
    d = deliveries.filter(ok).select("order_id", "seq", F.lit("delivery").alias("side"),
                                     F.lit(None).cast("string").alias("product_name"),
                                     F.lit(None).cast("double").alias("price"),
                                     "time_stamp", "address")
    return i.unionByName(d)


def run_order_pairing(spark: SparkSession, items_path: str, deliveries_path: str,
                      output_dir: str, checkpoint: str) -> None:
    """Pair arriving item and delivery lines one to one per order.

    Rejected lines go to ``output_dir/quarantine``; pairs to
    ``output_dir/pairs``.  Waiting rows are kept in the state store, so a
    restart neither loses nor repeats pairs.  Increments must arrive in seq
    order.
    """
    prepare(spark)
    tagged = _tagged_orders(spark, items_path, deliveries_path,
                            os.path.join(output_dir, "quarantine"), checkpoint)
    pairs = st.fold_keys(tagged, ["order_id"], st.pair_orders_state, st.PAIR_OUTPUT, st.PAIR_STATE)
    run_available(pairs.writeStream.format("parquet").outputMode("append")
         .option("path", os.path.join(output_dir, "pairs")),
         os.path.join(checkpoint, "pairs"))


# ------------------------------------------------------------- keyed folds

def run_keyed_fold(spark: SparkSession, input_path: str, output_path: str, checkpoint: str,
                   fold, output_schema: str, state_schema: str,
                   key: str = "key", skip_null_values: bool = True) -> None:
    """Run a fold of :mod:`tideline.streaming.state` over arriving keyed values into a file sink."""
    values = read_stream(spark, input_path, KEYED_VALUES)
    if skip_null_values:
        values = values.filter(F.col("value").isNotNull())
    out = st.fold_keys(values.withColumn(key, F.col(key).cast("string")), [key], fold, output_schema, state_schema)
    run_available(out.writeStream.format("parquet").outputMode("append").option("path", output_path),
         checkpoint)


def run_running_sum(spark, input_path, output_path, checkpoint) -> None:
    """Streaming running total per key, continuing from the state store."""
    run_keyed_fold(spark, input_path, output_path, checkpoint, st.running_sum_state,
                   st.RUNNING_SUM_OUTPUT, st.RUNNING_SUM_STATE)


def run_count_window_avg(spark, input_path, output_path, checkpoint, size: int = 3) -> None:
    """Streaming mean of every ``size`` values per key; partial groups stay in state."""
    run_keyed_fold(spark, input_path, output_path, checkpoint, st.count_window_state(size),
                   st.COUNT_WINDOW_OUTPUT, st.COUNT_WINDOW_STATE)


def run_batched_sink(spark, input_path, output_path, checkpoint, size: int = 2,
                     shards: int = 1) -> None:
    """Deliver rows in batches of ``size`` per shard; partial batches stay in state.

    With one shard the batches follow the global seq order; more shards
    spread the work and batch within each shard (``seq`` hashed).
    """
    values = read_stream(spark, input_path, KEYED_VALUES)
    sharded = (values.withColumn("value", F.col("value").cast("string"))
               .withColumn("_shard", F.pmod(F.xxhash64("seq"), F.lit(shards))))
    out = sharded.groupBy("_shard").applyInPandasWithState(
        st.batch_state(size), st.BATCH_OUTPUT, st.BATCH_STATE, "append",
        GroupStateTimeout.NoTimeout)
    run_available(out.writeStream.format("parquet").outputMode("append").option("path", output_path),
         checkpoint)


# ------------------------------------------------------------- hot products

def run_hot_products(spark: SparkSession, lines_path: str, output_dir: str, checkpoint: str,
                     n: int = 3, size: str = "1 hour", slide: str = "5 minutes",
                     delay: str = "10 seconds") -> None:
    """Hot products over arriving raw lines with an event-time watermark.

    Window counts are held in Spark's state store and emitted once the
    watermark (``delay`` behind the latest event time of earlier
    micro-batches) passes a window's end; each micro-batch then ranks its
    closed windows and writes them to its own batch partition.  Rejected
    lines go to ``output_dir/quarantine``.
    """
    prepare(spark)
    parsed = parse_lines(read_stream(spark, lines_path, BEHAVIOR_LINES), BEHAVIOR,
                         keep=["line_id", "file_name"])
    run_available(parsed.filter(F.col("outcome") == "rejected")
         .select("line_id", "file_name", "value", "reason")
         .writeStream.format("parquet").option("path", os.path.join(output_dir, "quarantine")),
         os.path.join(checkpoint, "quarantine"))
    # Every accepted row reaches the aggregate so that all of them advance the
    # watermark (a filter would be pushed below it); views are counted there.
    events = (parsed.filter(F.col("outcome") == "accepted")
              .select("product_id", "behavior",
                      F.timestamp_seconds("timestamp").alias("event_time"))
              .withWatermark("event_time", delay))
    counts = events.groupBy(F.window("event_time", size, slide).alias("w"), "product_id") \
        .agg(F.count_if(F.col("behavior") == "pv").alias("views"))
    rankings_path = os.path.join(output_dir, "rankings")

    def rank_closed(batch: DataFrame, batch_id: int) -> None:
        closed = batch.filter(F.col("views") > 0).select(
            F.unix_millis("w.end").alias("window_end"), "product_id", "views")
        ranked = top_n(closed, ["window_end"], [F.col("views").desc(), F.col("product_id")], n)
        batch_partition_writer(rankings_path)(
            ranked.select("window_end", "rank", "product_id", "views"), batch_id)

    run_available(counts.writeStream.outputMode("append").foreachBatch(rank_closed),
         os.path.join(checkpoint, "rankings"))


# ------------------------------------------------------------- multi-sink word count

def run_filtered_word_count(spark: SparkSession, feed_paths: list[str], output_dir: str,
                            checkpoint: str, pattern: str = ".*had.*", max_files: int | None = None,
                            names: list[str] | None = None) -> dict:
    """Merge the feeds into one stream, keep matching lines and count their words.

    The merged and filtered stages of each micro-batch go to their own
    folders (one partition per batch, so a replayed batch replaces its own
    rows); the word counts are kept in the state store and written as
    per-batch updates.  Row counts of every stage are observed as a side
    result and returned per stage, summed over the micro-batches of this run;
    for the counts, these are the words that each micro-batch changed.
    Where a path holds several feeds, ``names`` says which to take.
    """
    feeds = [read_stream(spark, p, WORD_LINES, max_files) for p in feed_paths]
    merged = feeds[0]
    for feed in feeds[1:]:
        merged = merged.unionByName(feed)
    if names is not None:
        merged = merged.filter(F.col("feed").isin(names))
    merged = merged.observe("merged", F.count(F.lit(1)).alias("rows"))
    filtered = keep_matching(merged, pattern).observe("filtered", F.count(F.lit(1)).alias("rows"))

    def stages(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch_partition_writer(os.path.join(output_dir, "merged"))(
                batch.drop("_kept"), batch_id)
            batch_partition_writer(os.path.join(output_dir, "filtered"))(
                batch.filter("_kept").drop("_kept"), batch_id)
        finally:
            batch.unpersist()

    tagged = merged.withColumn("_kept", full_match(F.col("value"), pattern))
    staged = run_available(tagged.writeStream.foreachBatch(stages), os.path.join(checkpoint, "stages"), spark)
    counts = count_words(tokenize(filtered)).observe("counts", F.count(F.lit(1)).alias("rows"))
    counted = run_available(
        counts.writeStream.outputMode("update").foreachBatch(batch_partition_writer(os.path.join(output_dir, "counts"))),
        os.path.join(checkpoint, "counts"), spark)
    return {"merged": staged.observed.get("merged", 0), "filtered": counted.observed.get("filtered", 0),
            "counts": counted.observed.get("counts", 0)}


# ------------------------------------------------------------- late data

def run_late_data_report(spark: SparkSession, input_path: str, output_path: str,
                         checkpoint: str, size: str = "10 seconds",
                         delay: str = "10 seconds") -> int:
    """Count behaviour rows per tumbling window under an event-time watermark.

    Windows are written once the watermark passes them (append mode).
    Returns the number of rows the watermark dropped in this run, as Spark
    reports it for the aggregation.
    """
    rows = (read_stream(spark, input_path, "seq long, timestamp long")
            .filter(F.col("timestamp").isNotNull())
            .select(F.timestamp_seconds("timestamp").alias("event_time"))
            .withWatermark("event_time", delay))
    counts = rows.groupBy(F.window("event_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("kept")).select(F.col("w.start").alias("window_start"), "kept")
    return run_available(counts.writeStream.format("parquet").outputMode("append").option("path", output_path),
                         checkpoint, spark).late_rows


# ------------------------------------------------------------- stream-stream joins

def _behavior_side(spark: SparkSession, path: str, behavior: str, prefix: str,
                   delay: str) -> DataFrame:
    rows = (read_stream(spark, path, BEHAVIOR_ROWS)
            .filter((F.col("behavior") == behavior) & F.col("timestamp").isNotNull())
            .select(F.col("user_id").alias(f"{prefix}user_id"), F.col("seq").alias(f"{prefix}seq"),
                    F.col("product_id").alias(f"{prefix}product_id"),
                    F.timestamp_seconds("timestamp").alias(f"{prefix}time")))
    return rows.withWatermark(f"{prefix}time", delay)


def run_window_join(spark: SparkSession, input_path: str, output_path: str, checkpoint: str,
                    size: str = "10 seconds", how: str = "inner", slide: str | None = None,
                    delay: str = "10 seconds") -> None:
    """Join carts and buys of a user in the same window, as a stream.

    Windows are tumbling, or sliding with ``slide`` (a pair then appears
    once per window the two rows share).  Both sides carry a watermark, so
    Spark drops join state once a window is closed; with ``how="left"`` a
    cart with no buy in its window is written, with null buy fields, once
    the watermark passes the window.
    """
    carts = _behavior_side(spark, input_path, "cart", "cart_", delay)
    buys = _behavior_side(spark, input_path, "buy", "buy_", delay)

    def windowed(col: str):
        return F.window(col, size, slide) if slide else F.window(col, size)

    carts = carts.withColumn("cart_window", windowed("cart_time"))
    buys = buys.withColumn("buy_window", windowed("buy_time"))
    cond = [carts["cart_user_id"] == buys["buy_user_id"],
            carts["cart_window"] == buys["buy_window"]]
    joined = carts.join(buys, cond, "leftOuter" if how == "left" else "inner")
    out = joined.select(F.col("cart_user_id").alias("user_id"), "cart_seq", "buy_seq",
                        "cart_product_id", "buy_product_id",
                        F.col("cart_window.start").alias("window_start"))
    run_available(out.writeStream.format("parquet").outputMode("append").option("path", output_path),
         checkpoint)


def run_interval_join(spark: SparkSession, input_path: str, output_path: str, checkpoint: str,
                      lower_seconds: int = -5, upper_seconds: int = 5,
                      delay: str = "10 seconds") -> None:
    """Pair carts and buys of a user at most a few seconds apart, as a stream.

    The time-range condition and the watermarks bound the join state.
    """
    carts = _behavior_side(spark, input_path, "cart", "cart_", delay)
    buys = _behavior_side(spark, input_path, "buy", "buy_", delay)
    cond = [carts["cart_user_id"] == buys["buy_user_id"],
            buys["buy_time"] >= carts["cart_time"] + F.make_dt_interval(secs=F.lit(lower_seconds)),
            buys["buy_time"] <= carts["cart_time"] + F.make_dt_interval(secs=F.lit(upper_seconds))]
    out = carts.join(buys, cond, "inner").select(
        F.col("cart_user_id").alias("user_id"), "cart_seq", "buy_seq", "cart_product_id",
        "buy_product_id", F.unix_seconds("cart_time").alias("cart_time"),
        F.unix_seconds("buy_time").alias("buy_time"))
    run_available(out.writeStream.format("parquet").outputMode("append").option("path", output_path),
         checkpoint)


# ------------------------------------------------------------- more keyed folds

def run_running_concat(spark, input_path, output_path, checkpoint,
                       prefix: str = "Contains：", sep: str = " and ") -> None:
    """Streaming running listing of each key's values (the text is kept in state)."""
    run_keyed_fold(spark, input_path, output_path, checkpoint,
                   st.running_concat_state(prefix, sep), st.RUNNING_CONCAT_OUTPUT,
                   st.RUNNING_CONCAT_STATE)


def run_count_trigger(spark: SparkSession, input_path: str, output_path: str, checkpoint: str,
                      every: int = 3) -> None:
    """Per word, emit the running count at every ``every``-th occurrence; counts never reset."""
    tokens = tokenize(read_stream(spark, input_path, WORD_LINES)).withColumnRenamed("token", "word")
    out = st.fold_keys(tokens, ["word"], st.count_trigger_state(every), st.COUNT_TRIGGER_OUTPUT,
                       st.COUNT_TRIGGER_STATE)
    run_available(out.writeStream.format("parquet").outputMode("append").option("path", output_path),
         checkpoint)


def run_pair_join(spark: SparkSession, input_path: str, output_path: str,
                  checkpoint: str) -> None:
    """Pair carts and buys of each user and product one to one as rows arrive.

    Waiting rows stay in the state store across restarts; increments must
    arrive in seq order.
    """
    rows = (read_stream(spark, input_path, BEHAVIOR_ROWS)
            .filter(F.col("behavior").isin("cart", "buy") & F.col("product_id").isNotNull())
            .select(F.col("user_id").cast("string"), "product_id", "seq", "behavior"))
    out = st.fold_keys(rows, ["user_id", "product_id"], st.pair_carts_state, st.CART_PAIR_OUTPUT,
                       st.CART_PAIR_STATE)
    run_available(out.writeStream.format("parquet").outputMode("append").option("path", output_path),
         checkpoint)


def keyed_process_stream(stream: DataFrame, keys: list[str], process, output_schema: str,
                         state_schema: str, timeout: str = GroupStateTimeout.NoTimeout
                         ) -> DataFrame:
    """Run caller per-key logic with state, and optionally timers, over a stream.

    ``process(key, chunks, state)`` follows ``applyInPandasWithState``: it
    may read and update ``state``, and with ``timeout`` set to
    ``GroupStateTimeout.EventTimeTimeout`` (the stream needs a watermark) or
    ``ProcessingTimeTimeout`` it may set a timer with
    ``state.setTimeoutTimestamp`` or ``state.setTimeoutDuration``; it is
    called again with ``state.hasTimedOut`` when the timer fires.  For two
    inputs, union them first with a column naming the side.
    """
    return stream.groupBy(*keys).applyInPandasWithState(
        process, output_schema, state_schema, "append", timeout)


# ------------------------------------------------------------- per-line watermark

def run_hot_products_per_line(spark: SparkSession, lines_path: str, output_dir: str,
                              checkpoint: str, n: int = 3, delay_seconds: int = 10,
                              max_files: int | None = None) -> None:
    """Hot products over arriving raw lines with the watermark applied line by line.

    A line counts in a window only if the window ends after the largest
    accepted event time of the lines before it, minus the delay; this holds
    whatever the micro-batch sizes.  Each micro-batch:

    1. parses its lines (rejects to ``quarantine/batch_id=<id>``);
    2. takes each line's high mark from a blocked scan over the batch in line
       order, combined with the mark carried from earlier batches;
    3. counts views per product and window, skipping windows already closed
       for the line, and adds the counts of the still-open windows saved by
       the previous batch;
    4. ranks the windows that the batch's new mark closes and writes them to
       ``rankings/batch_id=<id>``; saves the open windows and the new mark as
       the batch's snapshot under ``state`` (a run removes the snapshots it
       wrote once they can no longer be needed).

    Every output is keyed by the batch id and each batch starts from the
    snapshot of the batch before it, so a replayed batch rewrites the same
    rows.  Increments must arrive in line order.
    """
    prepare(spark)
    open_path = os.path.join(output_dir, "state", "open")
    mark_path = os.path.join(output_dir, "state", "mark")
    snapshots = RunSnapshots()

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        snapshots.prune(session, batch_id)
        parsed = parse_lines(batch, BEHAVIOR, keep=["line_id", "file_name"]).persist()
        try:
            batch_partition_writer(os.path.join(output_dir, "quarantine"))(
                parsed.filter(F.col("outcome") == "rejected")
                .select("line_id", "file_name", "value", "reason"), batch_id)
            accepted = parsed.filter(F.col("outcome") == "accepted").select(
                "line_id", "product_id", "behavior", "timestamp")
            previous_mark = latest_snapshot(session, mark_path, before=batch_id)
            mark = previous_mark.first()["mark"] if previous_mark is not None else None
            marked = with_prior_max(accepted, "line_id", "timestamp", "_in_batch").withColumn(
                "prior_max", F.greatest(F.col("_in_batch"), F.lit(mark).cast("long")))
            counts = views_per_window(typed_views(marked),
                                      late_windows=late_windows("timestamp", "prior_max",
                                                                delay_seconds=delay_seconds))
            previous_open = latest_snapshot(session, open_path, before=batch_id)
            if previous_open is not None:
                counts = counts.unionByName(previous_open)
            merged = counts.groupBy("product_id", "window_end").agg(
                F.sum("views").alias("views")).persist()
            try:
                batch_max = accepted.agg(F.max("timestamp").alias("m")).first()["m"]
                new_mark = max(v for v in (mark, batch_max) if v is not None) \
                    if (mark is not None or batch_max is not None) else None
                if new_mark is None:
                    closed = F.lit(False)
                else:
                    closed = F.col("window_end") <= (new_mark - delay_seconds) * 1000
                batch_partition_writer(os.path.join(output_dir, "rankings"))(
                    rank_windows(merged.filter(closed), n), batch_id)
                open_version = os.path.join(open_path, f"version={batch_id:012d}")
                mark_version = os.path.join(mark_path, f"version={batch_id:012d}")
                merged.filter(~closed).write.mode("overwrite").parquet(open_version)
                session.createDataFrame([(new_mark,)], "mark long").write.mode("overwrite") \
                    .parquet(mark_version)
                snapshots.wrote(batch_id, open_version)
                snapshots.wrote(batch_id, mark_version)
            finally:
                merged.unpersist()
        finally:
            parsed.unpersist()

    lines = read_stream(spark, lines_path, BEHAVIOR_LINES, max_files)
    run_available(lines.writeStream.foreachBatch(process), checkpoint)


def read_hot_products(spark: SparkSession, output_dir: str, n: int = 3) -> DataFrame:
    """The rankings written by :func:`run_hot_products_per_line`, and those of windows still open.

    Once no more lines will come, these are the final rankings of all windows.
    """
    closed = spark.read.schema("window_end long, rank int, product_id long, views long").option(
        "recursiveFileLookup", "true").parquet(os.path.join(output_dir, "rankings"))
    still_open = latest_snapshot(spark, os.path.join(output_dir, "state", "open"))
    return closed if still_open is None else closed.unionByName(rank_windows(still_open, n))


# ------------------------------------------------------------- keyed logic with timers

def run_abandoned_carts(spark: SparkSession, input_path: str, output_path: str, checkpoint: str,
                        patience_seconds: int = 3600, delay: str = "10 seconds", max_files: int | None = None) -> None:
    """Report carts that their user did not buy in time, and withdraw reports that a late buy settles.

    Timers report a cart once its time is over, even if its user does nothing more.
    Rows of every behaviour move event time on.  :func:`read_abandoned_carts` reads the
    report.
    """
    rows = read_stream(spark, input_path, BEHAVIOR_ROWS, max_files).withColumn(
        "event_time", F.when(has_time("timestamp"), F.timestamp_seconds("timestamp")))
    wanted = F.col("behavior").isin("cart", "buy") & F.col("product_id").isNotNull()
    changes = process_keyed({"log": rows}, ["user_id", "product_id"], "event_time", AbandonedCarts(patience_seconds),
                            wanted, delay)
    run_available(changes.writeStream.outputMode("update").foreachBatch(batch_partition_writer(output_path)),
                  checkpoint, spark)


def read_abandoned_carts(spark: SparkSession, output_path: str) -> DataFrame:
    """The carts reported and not withdrawn."""
    latest = latest_by_key(spark.read.schema(AbandonedCarts.output_schema).option("recursiveFileLookup", "true")
                           .parquet(output_path), "cart_seq", "change", ["user_id", "product_id", "cart_time", "reported"])
    return latest.where("reported").drop("reported")


def run_answered_corrections(spark: SparkSession, input_path: str, output_path: str, checkpoint: str,
                             within: int = 1000, max_files: int | None = None) -> None:
    """Give each negative value the key's next other value, at most ``within`` places of ``seq`` later.

    The two kinds are separate inputs that share the state of their key.  A
    correction without an answer is written when its timer fires.
    """
    def values(wanted) -> DataFrame:
        rows = read_stream(spark, input_path, KEYED_VALUES, max_files).where(wanted)
        return rows.select("key", "seq", F.timestamp_millis("seq").alias("event_time"))

    answers = process_keyed({"corrections": values(F.col("value") < 0), "readings": values(F.col("value") >= 0)},
                            ["key"], "event_time", AnsweredCorrections(within))
    run_available(answers.writeStream.outputMode("update").foreachBatch(batch_partition_writer(output_path)),
                  checkpoint, spark)


# ------------------------------------------------------------- numbered batches

def run_numbered_batches(spark: SparkSession, input_path: str, output_dir: str,
                         checkpoint: str, size: int = 2, max_files: int | None = None) -> None:
    """Deliver keyed values in batches of ``size`` rows in global seq order.

    Each micro-batch numbers its rows with a distributed ordered scan,
    continuing from the count carried by the previous micro-batch, and adds
    the rows of the unfinished batch it left.  Full batches go to
    ``batches/batch_id=<id>``; the rows of the new unfinished batch and the
    count are saved as this micro-batch's snapshot under ``state``, so a
    replayed micro-batch rewrites the same output.  Increments must arrive in
    seq order.
    """
    prepare(spark)
    pending_path = os.path.join(output_dir, "state", "pending")
    count_path = os.path.join(output_dir, "state", "count")
    snapshots = RunSnapshots()

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        snapshots.prune(session, batch_id)
        previous = latest_snapshot(session, count_path, before=batch_id)
        seen = previous.first()["rows"] if previous is not None else 0
        rows = batch.select("seq", "key", "value").persist()
        try:
            numbered = running_count(rows, [], [F.col("seq")], F.col("seq"), "_n").select(
                "seq", "key", "value", (F.col("_n") + F.lit(seen)).alias("pos"))
            pending = latest_snapshot(session, pending_path, before=batch_id)
            if pending is not None:
                numbered = numbered.unionByName(pending)
            batch_no = (F.floor((F.col("pos") - 1) / size) + 1).cast("long")
            grouped = numbered.groupBy(batch_no.alias("batch_no")).agg(
                F.array_sort(F.collect_list(F.struct(
                    "pos", F.struct("seq", "key", "value").alias("row")))).alias("_rows"))
            out = grouped.select("batch_no", F.transform("_rows", lambda x: x["row"]).alias("batch"),
                                 F.transform("_rows", lambda x: x["pos"]).alias("_pos")).persist()
            try:
                batch_partition_writer(os.path.join(output_dir, "batches"))(
                    out.filter(F.size("batch") == size).select("batch_no", "batch"), batch_id)
                unfinished = out.filter(F.size("batch") < size).select(
                    F.explode(F.arrays_zip("batch", "_pos")).alias("r")).select(
                    "r.batch.seq", "r.batch.key", "r.batch.value", F.col("r._pos").alias("pos"))
                pending_version = os.path.join(pending_path, f"version={batch_id:012d}")
                count_version = os.path.join(count_path, f"version={batch_id:012d}")
                unfinished.write.mode("overwrite").parquet(pending_version)
                total = seen + rows.count()
                session.createDataFrame([(total,)], "rows long").write.mode("overwrite") \
                    .parquet(count_version)
                snapshots.wrote(batch_id, pending_version)
                snapshots.wrote(batch_id, count_version)
            finally:
                out.unpersist()
        finally:
            rows.unpersist()

    values = read_stream(spark, input_path, KEYED_VALUES, max_files)
    run_available(values.writeStream.foreachBatch(process), checkpoint)


# ------------------------------------------------------------- sessions

def run_session_count(spark: SparkSession, input_path: str, output_path: str, checkpoint: str,
                      gap: str = "5 seconds", delay: str = "10 seconds") -> None:
    """Events per user session on a stream; a session ends after ``gap`` without activity.

    Spark merges session windows in its state store and writes a session once
    the watermark passes its end.  Rows exactly one gap apart share a session.
    """
    rows = (read_stream(spark, input_path, BEHAVIOR_ROWS)
            .filter(F.col("timestamp").isNotNull())
            .select("user_id", F.timestamp_seconds("timestamp").alias("event_time"))
            .withWatermark("event_time", delay))
    counts = rows.groupBy("user_id", F.session_window("event_time", gap).alias("s")).agg(
        F.count(F.lit(1)).alias("events"))
    out = counts.select("user_id", F.col("s.start").alias("session_start"),
                        F.col("s.end").alias("session_end"), "events")
    run_available(out.writeStream.format("parquet").outputMode("append")
                  .option("path", output_path), checkpoint)


# ------------------------------------------------------------- windowed sums

VIDEO_ORDERS = "trade_no string, title string, money int, user_id int, create_time timestamp"


def run_window_revenue(spark: SparkSession, input_path: str, output_path: str, checkpoint: str,
                       size: str = "5 seconds", slide: str | None = None,
                       keys: tuple[str, ...] = ("title",), delay: str = "10 seconds") -> None:
    """Revenue per key and tumbling (or sliding) window of course orders, on a stream.

    Each window is written once the watermark passes its end.  With no keys
    the windows cover all orders together.
    """
    orders = read_stream(spark, input_path, VIDEO_ORDERS).filter(F.col("create_time").isNotNull())
    for key in keys:
        orders = orders.filter(F.col(key).isNotNull())
    window = F.window("create_time", size, slide) if slide else F.window("create_time", size)
    sums = (orders.withWatermark("create_time", delay)
            .groupBy(*keys, window.alias("w"))
            .agg(F.sum(F.col("money").cast("long")).alias("revenue"),
                 F.count(F.lit(1)).alias("orders")))
    out = sums.select(*keys, F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "revenue", "orders")
    run_available(out.writeStream.format("parquet").outputMode("append")
                  .option("path", output_path), checkpoint)


# ------------------------------------------------------------- cogroup

def run_window_cogroup(spark: SparkSession, input_path: str, output_path: str, checkpoint: str,
                       size: str = "10 seconds", delay: str = "10 seconds") -> None:
    """Per user and tumbling window, the products carted and bought, on a stream.

    Carts and buys form one tagged stream grouped by user and window; each
    window is written once the watermark passes it, with the products of
    each side in seq order (an empty array when a side has none).
    """
    rows = (read_stream(spark, input_path, BEHAVIOR_ROWS)
            .filter(F.col("behavior").isin("cart", "buy") & F.col("timestamp").isNotNull())
            .select("user_id", "seq", "product_id", "behavior",
                    F.timestamp_seconds("timestamp").alias("event_time"))
            .withWatermark("event_time", delay))

    def side(name: str):
        items = F.array_sort(F.collect_list(F.when(
            F.col("behavior") == name, F.struct(F.col("seq").alias("o"),
                                                F.col("product_id").alias("v")))))
        return F.transform(items, lambda e: e["v"])

    grouped = rows.groupBy("user_id", F.window("event_time", size).alias("w")).agg(
        side("cart").alias("cart_products"), side("buy").alias("buy_products"))
    out = grouped.select("user_id", F.col("w.start").alias("window_start"), "cart_products",
                         "buy_products")
    run_available(out.writeStream.format("parquet").outputMode("append")
                  .option("path", output_path), checkpoint)


def run_window_first_order(spark: SparkSession, input_path: str, output_path: str,
                           checkpoint: str, size: str = "5 seconds",
                           delay: str = "10 seconds") -> None:
    """Per title and window, summed money with the other fields of the window's first order."""
    orders = (read_stream(spark, input_path, VIDEO_ORDERS)
              .filter(F.col("title").isNotNull() & F.col("create_time").isNotNull())
              .withWatermark("create_time", delay))
    first = F.min_by(F.struct("trade_no", "user_id", "create_time"),
                     F.struct("create_time", "trade_no")).alias("_first")
    grouped = orders.groupBy("title", F.window("create_time", size).alias("w")).agg(
        F.sum(F.col("money").cast("long")).alias("money"), first)
    out = grouped.select("title", F.col("w.start").alias("window_start"), "_first.trade_no",
                         "money", "_first.user_id", "_first.create_time")
    run_available(out.writeStream.format("parquet").outputMode("append")
                  .option("path", output_path), checkpoint)


def run_window_amounts(spark: SparkSession, input_path: str, output_path: str, checkpoint: str,
                       size: str = "10 seconds", delay: str = "10 seconds") -> None:
    """Each closed window of all orders handed whole to a function: sorted amounts and their sum."""
    orders = (read_stream(spark, input_path, VIDEO_ORDERS)
              .filter(F.col("create_time").isNotNull())
              .withWatermark("create_time", delay))
    grouped = orders.groupBy(F.window("create_time", size).alias("w")).agg(
        F.collect_list(F.struct("money")).alias("_rows"))
    out = grouped.select(F.col("w.start").alias("window_start"), *amounts_and_total(F.col("_rows")))
    run_available(out.writeStream.format("parquet").outputMode("append")
                  .option("path", output_path), checkpoint)


# ------------------------------------------------------------- processing time

def run_processing_time_counts(spark: SparkSession, input_path: str, output_path: str,
                               checkpoint: str, size: str = "5 seconds") -> None:
    """Rows per behaviour in windows of the wall-clock time they are processed.

    Every row of a micro-batch gets that batch's processing time, so counts
    depend on when batches run; each micro-batch writes its updated windows
    to its own batch partition (:func:`latest_values` gives the totals).
    """
    rows = read_stream(spark, input_path, BEHAVIOR_ROWS).withColumn(
        "arrival", F.current_timestamp())
    counts = rows.groupBy(F.window("arrival", size).alias("w"), "behavior").agg(
        F.count(F.lit(1)).alias("rows"))
    out = counts.select("behavior", F.col("w.start").alias("window_start"), "rows")
    run_available(out.writeStream.outputMode("update")
                  .foreachBatch(batch_partition_writer(output_path)), checkpoint)


# ------------------------------------------------------------- session join

def run_session_join(spark: SparkSession, input_path: str, output_dir: str, checkpoint: str,
                     gap_seconds: int = 10, delay_seconds: int = 10,
                     max_files: int | None = None) -> None:
    """Pair carts and buys of a user that fall in one session, as rows arrive.

    Sessions are formed over carts and buys together.  Each micro-batch adds
    its rows to the rows of still-open sessions saved by the previous batch,
    forms the sessions again, writes every cart-buy pair of the sessions that
    have closed (the last row is more than the gap, plus the delay, behind
    the high mark of event time) to ``pairs/batch_id=<id>``, and saves the
    rows of the open sessions as its snapshot.  A row arriving after its
    session closed starts a new session.
    """
    prepare(spark)
    open_path = os.path.join(output_dir, "state", "open")
    mark_path = os.path.join(output_dir, "state", "mark")
    snapshots = RunSnapshots()

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        snapshots.prune(session, batch_id)
        wanted = F.col("behavior").isin("cart", "buy") & F.col("timestamp").isNotNull()
        rows = batch.filter(wanted).select("user_id", "seq", "product_id", "behavior",
                                           F.col("timestamp").alias("t"))
        previous_open = latest_snapshot(session, open_path, before=batch_id)
        if previous_open is not None:
            rows = rows.unionByName(previous_open)
        rows = rows.persist()
        try:
            previous_mark = latest_snapshot(session, mark_path, before=batch_id)
            mark = previous_mark.first()["mark"] if previous_mark is not None else None
            batch_max = rows.agg(F.max("t").alias("m")).first()["m"]
            marks = [m for m in (mark, batch_max) if m is not None]
            new_mark = max(marks) if marks else None
            starts = session_starts(rows.select("user_id", "t").distinct(), ["user_id"], "t",
                                    gap_seconds)
            tagged = rows.join(starts, ["user_id", "t"])
            last = tagged.groupBy("user_id", "session_start").agg(F.max("t").alias("_last"))
            tagged = tagged.join(last, ["user_id", "session_start"])
            if new_mark is None:
                closed = F.lit(False)
            else:
                # A row exactly one gap later still belongs to the session.
                closed = F.col("_last") + gap_seconds < F.lit(new_mark - delay_seconds)
            done = tagged.filter(closed)
            carts = done.filter(F.col("behavior") == "cart").select(
                "user_id", "session_start", F.col("seq").alias("cart_seq"),
                F.col("product_id").alias("cart_product_id"))
            buys = done.filter(F.col("behavior") == "buy").select(
                "user_id", "session_start", F.col("seq").alias("buy_seq"),
                F.col("product_id").alias("buy_product_id"))
            pairs = carts.join(buys, ["user_id", "session_start"]).select(
                "user_id", "cart_seq", "buy_seq", "cart_product_id", "buy_product_id",
                F.timestamp_seconds("session_start").alias("session_start"))
            batch_partition_writer(os.path.join(output_dir, "pairs"))(pairs, batch_id)
            open_version = os.path.join(open_path, f"version={batch_id:012d}")
            mark_version = os.path.join(mark_path, f"version={batch_id:012d}")
            tagged.filter(~closed).select("user_id", "seq", "product_id", "behavior", "t") \
                .write.mode("overwrite").parquet(open_version)
            session.createDataFrame([(new_mark,)], "mark long").write.mode("overwrite") \
                .parquet(mark_version)
            snapshots.wrote(batch_id, open_version)
            snapshots.wrote(batch_id, mark_version)
        finally:
            rows.unpersist()

    stream = read_stream(spark, input_path, BEHAVIOR_ROWS, max_files)
    run_available(stream.writeStream.foreachBatch(process), checkpoint)
