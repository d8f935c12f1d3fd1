"""Inputs at the edge of what the jobs accept: feeds with one outcome or none, far times, large keys."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tideline.operators.udf import keyed_process
from tideline.operators.windows import sliding
from tideline.plans import behavior
from tideline.sources.lines import read_lines, write_lines

GOOD, BAD = "1,2,3,pv,100", "x,2,3,pv,100"


def test_times_far_from_the_rest(spark, tmp_path):
    lines = spark.createDataFrame([(1, "f", "1,2,3,pv,1700000000000000"), (2, "f", "1,2,3,pv,9223372036854775807")],
                                  "line_id long, file_name string, value string")
    lines.write.parquet(os.path.join(tmp_path, "lines"))
    out = behavior.run_hot_products(spark, os.path.join(tmp_path, "lines"), os.path.join(tmp_path, "out"),
                                    size="10 minutes", slide="5 minutes")
    found = spark.read.parquet(out["rankings"])
    assert sorted(r.window_end for r in found.collect()) == [1700000000000100000, 1700000000000400000]
    last = spark.sql("select timestamp'9999-12-31 23:59:59.999999' as t, 'a' as k")
    starts = sliding(last, "t", "10 seconds", "5 seconds", ["k"], {"n": F.lit(1)}).select(F.unix_seconds("window_start"))
    assert sorted(r[0] for r in starts.collect()) == [253402300790, 253402300795]


def test_ranking_of_a_log_with_odd_rows(spark, tmp_path):
    far = 1_700_000_000_000_000
    rows = [(1, 7, "pv", 100), (1, 7, "pv", 100), (2, 8, "pv", 100), (3, 9, "pv", 3_599), (4, 6, "pv", 3_600),
            (5, 6, "pv", 7_300), (6, 5, "pv", -1), (7, 5, "pv", far), (8, 4, "PV", 100), (9, 4, None, 100),
            (10, None, "pv", 100), (11, 4, "pv", None), (12, 4, "pv", 2**63 - 1), (13, 3, "pv", 1_000)]
    spark.createDataFrame(rows, "seq long, product_id long, behavior string, timestamp long").write.parquet(
        os.path.join(tmp_path, "user_behavior.parquet"))
    views = Counter((t // 300 * 300 + k * 300, p) for _, p, b, t in rows if b == "pv" and None not in (p, t) and t <= far
                    for k in range(1, 13))
    expected = [(end * 1000, rank, p, n) for end in {end for end, _ in views} for rank, (n, p) in enumerate(
        sorted(((n, p) for (e, p), n in views.items() if e == end), key=lambda x: (-x[0], x[1]))[:3], 1)]
    folder = str(tmp_path)
    assert sorted(tuple(r) for r in behavior.window_top_n(spark, folder).collect()) == sorted(expected)
    reports = {r.window_end: r.report for r in behavior.top_n_report_query(spark, folder).collect()}
    assert sorted(reports) == sorted({end for end, *_ in expected})
    assert all(reports[end].count(f"No.{rank} 商品ID：{p} 浏览量：{n}\n") == 1 for end, rank, p, n in expected)


def test_neighbouring_64_bit_keys_keep_their_own_state(spark):
    rows = [(2**60 + k % 2, k, 0.5) for k in range(6)]
    df = spark.createDataFrame(rows, "key long, seq long, x double")

    def total(key, chunk, state):
        state = (state or 0) + len(chunk)
        return chunk.assign(n=state)[["key", "n"]].tail(1), state

    found = keyed_process(df, ["key"], ["seq"], total, "key long, n long").groupBy("key").agg(F.max("n")).collect()
    assert sorted(map(tuple, found)) == [(2**60, 3), (2**60 + 1, 3)]


def test_empty_file_name_comes_back(spark, tmp_path):
    rows = [("", "a"), ("f 1", "b"), (None, "c")]
    path = os.path.join(tmp_path, "text")
    write_lines(spark.createDataFrame(rows, "file_name string, value string"), path, group="file_name")
    assert {(r.file_name, r.value) for r in read_lines(spark, path, group="file_name").collect()} == set(rows)


def test_next_views_and_returning_users(spark, tmp_path):
    schema = "seq long, user_id long, product_id long, category_id long, behavior string, timestamp long"
    day = 86_400
    rows = [(1, 1, 10, 1, "pv", 0), (2, 1, 10, 1, "pv", 1), (3, 1, 20, 1, "pv", 2), (3, 1, 20, 1, "pv", 2),
            (4, 1, 30, 1, "pv", 8), (5, 2, 10, 1, "pv", day), (6, 2, 30, 1, "pv", day + 5), (7, 2, 20, 1, "buy", 3 * day),
            (8, 1, None, 1, None, 3 * day), (9, 3, 10, 1, "pv", None)]
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(tmp_path, "user_behavior.parquet"))
    moves = behavior.next_viewed(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, moves)) == [(10, 1, 20, 1), (10, 2, 30, 1)]
    days = behavior.user_retention(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, days)) == [(0, 0, 1, 1), (0, 3, 1, 1), (day, 0, 1, 1), (day, 2, 1, 1)]
