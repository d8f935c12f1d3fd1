"""Windows, rankings and time-bounded joins on small hand-checked inputs."""

from pyspark.sql import functions as F

from tideline.operators.joins import (
    interval_pairs,
    session_pairs,
    window_cogroup,
    window_pairs,
)
from tideline.operators.ranking import top_n, top_n_report
from tideline.operators.sessions import session_starts, sessions
from tideline.operators.windows import pane_sums, sliding, tumbling

LEFT = [("a", 1, 1), ("a", 2, 7), ("b", 3, 2), ("a", 4, 30)]
RIGHT = [("a", 10, 6), ("a", 20, 12), ("c", 30, 3)]


def _sides(spark):
    schema = "k string, v long, t long"
    return spark.createDataFrame(LEFT, schema), spark.createDataFrame(RIGHT, schema)


def test_tumbling_and_sliding_joins(spark):
    left, right = _sides(spark)
    tumbling_rows = sorted((r.window_start, r.l_v, r.r_v)
                           for r in window_pairs(left, right, "k", "t", 10).collect())
    assert tumbling_rows == [(0, 1, 10), (0, 2, 10)]
    sliding_rows = sorted((r.window_start, r.l_v, r.r_v)
                          for r in window_pairs(left, right, "k", "t", 10, 5).collect())
    assert sliding_rows == [(0, 1, 10), (0, 2, 10), (5, 2, 10), (5, 2, 20)]
    left_rows = sorted((r.window_start, r.l_v, r.r_v)
                       for r in window_pairs(left, right, "k", "t", 10, how="left").collect())
    assert left_rows == [(0, 1, 10), (0, 2, 10), (0, 3, None), (30, 4, None)]


def test_session_and_interval_joins(spark):
    left, right = _sides(spark)
    sess = sorted((r.l_v, r.r_v) for r in session_pairs(left, right, "k", "t", 10).collect())
    assert sess == [(1, 10), (1, 20), (2, 10), (2, 20)]
    other = right.withColumnRenamed("v", "w")
    assert sess == sorted((r.l_v, r.r_w) for r in session_pairs(left, other, "k", "t", 10).collect())
    interval = sorted((r.l_v, r.r_v) for r in interval_pairs(left, right, "k", "t", -5, 5).collect())
    assert interval == [(1, 10), (2, 10), (2, 20)]


def test_cogroup_keeps_empty_sides_and_null_elements(spark):
    left = spark.createDataFrame([(1, 1, 5, 100), (1, 3, None, 101), (2, 5, 7, 102)],
                                 "k long, t long, p long, seq long")
    right = spark.createDataFrame([(1, 4, 9, 50), (3, 1, 8, 51)], "k long, t long, p long, seq long")
    got = sorted((r.k, r.window_start, r.left_values, r.right_values)
                 for r in window_cogroup(left, right, "k", "t", 10, "seq", "p").collect())
    assert got == [(1, 0, [5, None], [9]), (2, 0, [7], []), (3, 0, [], [8])]


def test_window_aggregates(spark):
    df = spark.createDataFrame([(10, 0), (20, 4), (5, 5)], "v long, s long") \
        .withColumn("ts", F.timestamp_seconds("s"))
    five = sorted((r.window_start.second, r.total, r.mean) for r in tumbling(
        df, "ts", "5 seconds", [], [F.sum("v").alias("total"), F.avg("v").alias("mean")]).collect())
    assert five == [(0, 30, 15.0), (5, 5, 5.0)]
    slid = sorted((int(r.window_start.timestamp()), r.total) for r in sliding(
        df, "ts", "10 seconds", "5 seconds", [], {"total": F.col("v")}).collect())
    assert slid == [(-5, 30), (0, 35), (5, 5)]
    ten = tumbling(df, "ts", "10 seconds", [], [F.sum("v").alias("total")]).collect()
    assert [r.total for r in ten] == [35]


def test_pane_sums_skip_closed_windows(spark):
    df = spark.createDataFrame([(1, 1, 0), (1, 2, 2)], "k long, t long, skip int")
    out = pane_sums(df, F.col("t") * 1_000_000, ["k"], {"n": F.lit(1)}, "10 seconds",
                    "5 seconds", with_late_offset=F.col("skip"))
    got = sorted((r.window_end // 1_000_000, r.n) for r in out.collect())
    assert got == [(5, 1), (10, 1)]


def test_pane_sums_as_stretches_of_equal_windows(spark):
    rows = [("a", 1, 0), ("a", 2, 0), ("a", 7, 0), ("a", 40, 0), ("a", 41, 2), ("a", 42, 3), ("b", -3, 0), (None, 8, 1)]
    df = spark.createDataFrame(rows, "k string, t long, skip int")

    def sums(**form):
        return pane_sums(df, F.col("t"), ["k"], {"n": F.lit(1)}, "15 seconds", "5 seconds",
                         with_late_offset=F.col("skip"), ticks=1, **form)

    stretches = [(r.k, r.window_end, r.last_end, r.n) for r in sums(stretches=True).collect()]
    assert sorted(x[1:] for x in stretches if x[0] == "a") == [
        (5, 5, 2), (10, 15, 3), (20, 20, 1), (45, 50, 1), (55, 55, 2)]
    each = sorted((str(k), end, n) for k, first, last, n in stretches for end in range(first, last + 1, 5))
    assert each == sorted((str(r.k), r.window_end, r.n) for r in sums().collect())


def test_top_n_ties_and_report(spark):
    rows = [("a", 1), ("a", 2), ("b", 3), ("c", 7)]
    df = spark.createDataFrame(rows, "item string, s long")
    counts = (df.withColumn("ts", F.timestamp_seconds("s"))
              .groupBy(F.window("ts", "10 seconds", "5 seconds").alias("w"), "item").count()
              .select(F.unix_millis("w.end").alias("window_end"), "item", "count"))
    ranked = top_n(counts, ["window_end"], [F.col("count").desc(), F.col("item")], 2).collect()
    got = sorted((r.window_end // 1000, r.rank, r.item, r["count"]) for r in ranked)
    assert got == [(5, 1, "a", 2), (5, 2, "b", 1), (10, 1, "a", 2), (10, 2, "b", 1),
                   (15, 1, "c", 1)]
    ranking = spark.createDataFrame([(300_000, 2, 8, 1), (300_000, 1, 7, 4)],
                                    "window_end long, rank int, product_id long, views long")
    report = top_n_report(ranking).first().report
    assert report == ("=" * 40 + "\n窗口结束时间：1970-01-01 00:05:00\n"
                      "No.1 商品ID：7 浏览量：4\nNo.2 商品ID：8 浏览量：1\n" + "=" * 40 + "\n")


def test_sessions_merge_at_exactly_the_gap(spark):
    df = spark.createDataFrame([(1, 0), (1, 5), (1, 11), (1, 11), (2, 3)], "u long, t long")
    got = sorted(tuple(r) for r in sessions(df, ["u"], "t", 5, rows_per_block=1).collect())
    assert got == [(1, 0, 5, 2), (1, 11, 11, 2), (2, 3, 3, 1)]


def test_sessions_match_a_model_across_block_sizes(spark):
    import random
    rnd = random.Random(7)
    rows = [(rnd.randint(1, 3), rnd.randint(0, 200)) for _ in range(150)]
    df = spark.createDataFrame(rows, "u long, t long")
    want = set()
    for u in {r[0] for r in rows}:
        times = sorted(t for uu, t in rows if uu == u)
        start, last, n = times[0], times[0], 0
        for t in times:
            if t - last > 5:
                want.add((u, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        want.add((u, start, last, n))
    for block in (1, 7, 1000):
        got = {tuple(r) for r in sessions(df, ["u"], "t", 5, rows_per_block=block).collect()}
        assert got == want


def test_sessions_of_rows_that_share_times(spark):
    rows = [(k, i, (i * i * 7919) % 6000 // 3 * 3) for k in (1, 2) for i in range(1200 if k == 1 else 9)]
    df = spark.createDataFrame(rows, "k long, v long, t long")
    want = set()
    for k in (1, 2):
        start = last = None
        for t, v in sorted((t, v) for key, v, t in rows if key == k):
            start = t if last is None or t - last > 4 else start
            last = t
            want.add((k, v, t, start))
    for size in (20, 10_000):
        got = [tuple(r) for r in session_starts(df, ["k"], "t", 4, rows_per_block=size).collect()]
        assert len(got) == len(rows) and set(got) == want


def test_sessions_leave_a_bounded_number_of_rows_in_each_task(spark):
    df = spark.range(20_000).selectExpr("id % 1000 as k", "id * 10 as t")
    for found in (session_starts(df, ["k"], "t", 4, rows_per_block=500), sessions(df, ["k"], "t", 4, rows_per_block=500)):
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 20_000 and max(sizes) < 1500
