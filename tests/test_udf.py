"""Caller-function operators on small inputs, including keys spanning Arrow batches."""

import pandas as pd
from pyspark.sql import functions as F

from tideline.operators import udf


def _running_max(key, rows, state):
    best = state
    out = []
    for seq, v in zip(rows["seq"], rows["v"]):
        best = v if best is None else max(best, v)
        out.append((key[0], seq, best))
    return pd.DataFrame(out, columns=["k", "seq", "best"]), best


def test_keyed_process_carries_state_across_batches(spark):
    rows = [(k, i, (i * 7919) % 23) for k in (1, 2, 3) for i in range(40)]
    df = spark.createDataFrame(rows, "k long, seq long, v long")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = sorted(tuple(r) for r in
                     udf.keyed_process(df, ["k"], ["seq"], _running_max,
                                       "k long, seq long, best long").collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = []
    for k in (1, 2, 3):
        best = None
        for _, seq, v in sorted(r for r in rows if r[0] == k):
            best = v if best is None else max(best, v)
            want.append((k, seq, best))
    assert got == sorted(want)


def _mean(df, keys):
    return udf.aggregate_values(
        df, keys, ["v"], "n long, s long",
        lambda index: pd.DataFrame({"n": 0, "s": 0}, index=index),
        lambda acc, row: pd.DataFrame({"n": acc["n"] + 1, "s": acc["s"] + row["v"]}),
        lambda a, b: a + b, lambda n, s: s / n, "mean")


def test_reduce_and_aggregate_match_builtins(spark):
    big = 2**60 + 1  # a float would round it
    rows = [(k, v) for k in range(5) for v in range(k * 3)] + [(9, None), (None, 4), (None, 5), (big, big), (big, 1)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(4)
    known = df.filter("v IS NOT NULL")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        reduced = [(r.k, r.total) for r in udf.reduce_values(df, ["k"], "v", lambda a, b: a + b, "total").collect()]
        largest = [(r.k, r.top) for r in udf.reduce_values(
            df, ["k"], "v", lambda a, b: a.where(a > b, b), "top").collect()]
        averaged = [(r.k, r.mean) for r in _mean(known, ["k"]).collect()]
        assert _mean(known.limit(0), ["k"]).collect() == []
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for got, want in ((reduced, F.sum("v")), (largest, F.max("v")), (averaged, F.avg("v"))):
        expected = [tuple(r) for r in known.groupBy("k").agg(want).collect()]
        assert len(got) == len(expected) and set(got) == set(expected)


def test_flat_map_and_setup_map(spark):
    df = spark.createDataFrame([(1, "a,b"), (2, ""), (3, ",")], "seq long, value string")

    def explode_tokens(batch):
        rows = [(s, t) for s, v in zip(batch["seq"], batch["value"]) for t in v.split(",") if t]
        return pd.DataFrame(rows, columns=["seq", "token"])

    got = sorted(tuple(r) for r in udf.flat_map(df, explode_tokens, "seq long, token string")
                 .collect())
    assert got == [(1, "a"), (1, "b")]

    calls = []

    def setup():
        calls.append(1)
        return {1: "one"}

    def lookup(batch, names):
        return pd.DataFrame({"seq": batch["seq"], "name": [names.get(s, "") for s in batch["seq"]]})

    named = sorted(tuple(r) for r in udf.map_with_setup(df, setup, lookup, "seq long, name string")
                   .collect())
    assert named == [(1, "one"), (2, ""), (3, "")]
