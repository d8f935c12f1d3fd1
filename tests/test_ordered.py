"""Ordered per-key operators against small Python models, across block sizes."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tideline.operators.pairing import pair_in_order, waiting_rows
from tideline.operators.scan import BLOCK, ordered_scan, plan_blocks, with_blocks

KEYED = [(1, 1, 3), (2, 1, 5), (3, 1, 7), (4, 2, 4), (5, 2, 2), (6, 2, 5)]


def _model_pairs(seq_sides):
    """The consume-once state machine, row by row."""
    waiting, pairs = None, []
    for seq, side in seq_sides:
        if waiting is not None and waiting[1] != side:
            pairs.append((waiting[0], seq))
            waiting = None
        else:
            waiting = (seq, side)
    return pairs, waiting


def test_pairing_reference_example(spark):
    rows = [(1, 0, "L"), (1, 1, "L"), (1, 2, "R"), (1, 3, "R"), (1, 4, "L"), (1, 5, "R")]
    df = spark.createDataFrame(rows, "k long, seq long, side string").withColumn("p", F.col("seq"))
    got = sorted((r.earlier, r.later) for r in pair_in_order(df, ["k"], "seq", "side", "p").collect())
    assert got == [(1, 2), (3, 4)]
    left = waiting_rows(df, ["k"], "seq", "side", "p").collect()
    assert [(r.side, r.p) for r in left] == [("R", 5)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.sampled_from("LR")), min_size=1, max_size=40),
       st.sampled_from([1, 3, 1000]))
def test_pairing_matches_state_machine(spark, events, block):
    rows = [(k, i * 10, side) for i, (k, side) in enumerate(events)]
    df = spark.createDataFrame(rows, "k long, seq long, side string").withColumn("p", F.col("seq"))
    got = sorted((r.k, r.earlier, r.later) for r in
                 pair_in_order(df, ["k"], "seq", "side", "p", rows_per_block=block).collect())
    want, waiting = [], {}
    for k in {r[0] for r in rows}:
        pairs, w = _model_pairs([(s, side) for kk, s, side in rows if kk == k])
        want += [(k, a, b) for a, b in pairs]
        if w:
            waiting[k] = w
    assert got == sorted(want)
    left = {r.k: (r.p, r.side) for r in
            waiting_rows(df, ["k"], "seq", "side", "p", rows_per_block=block).collect()}
    assert left == waiting


@settings(max_examples=6, deadline=None)
@given(st.integers(0, 10_000), st.sampled_from([1, 4, 50]))
def test_scan_matches_brute_force(spark, seed, block):
    rnd = random.Random(seed)
    rows = []
    for i in range(rnd.randint(1, 80)):
        row = (rnd.choice([1, 1, 1, 2, 3]), i * rnd.randint(1, 9) + i, rnd.randint(-5, 9))
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row)  # a replay: same seq, same values
    df = spark.createDataFrame(rows, "k long, seq long, v long")
    out = ordered_scan(df, ["k"], [F.col("seq")], F.col("seq"), count="n", sums={"s": F.col("v")},
                       maxes={"m": F.col("v")}, previous={"p": F.col("seq")},
                       strict_maxes={"x": F.col("v")}, rows_per_block=block).collect()
    got = sorted((r.k, r.seq, r.v, r.n, r.s, r.m, r.p, r.x) for r in out)
    want = []
    for k in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: r[1])
        s, m = 0, None
        for i, (_, seq, v) in enumerate(mine):
            s += v
            m = v if m is None else max(m, v)
            earlier = [r[2] for r in mine if r[1] < seq]
            want.append((k, seq, v, i + 1, s, m, mine[i - 1][1] if i else None,
                         max(earlier) if earlier else None))
    assert got == sorted(want)


def test_scan_keeps_rows_with_null_order(spark):
    df = spark.createDataFrame([(1, None, 5), (1, 10, 1), (1, 20, 2)], "k long, seq long, v long")
    got = sorted((r.seq is None, r.n) for r in
                 ordered_scan(df, ["k"], [F.col("seq")], F.col("seq"), count="n",
                              rows_per_block=1).collect())
    assert got == [(False, 2), (False, 3), (True, 1)]


def test_far_values_leave_blocks_balanced(spark):
    rows = spark.range(20_000).select(F.lit(1).alias("k"), F.when(F.col("id") == 0, 2**62).otherwise(F.col("id")).alias("t"))
    blocks = plan_blocks(rows, [], F.col("t"), rows_per_block=2000)
    sizes = [r["count"] for r in with_blocks(rows, [], F.col("t"), blocks).groupBy(BLOCK).count().collect()]
    assert len(sizes) == 10 and max(sizes) < 2500


def test_only_keys_with_many_rows_are_cut(spark):
    rows = spark.range(10_000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), F.col("id").alias("t"))
    placed = with_blocks(rows, ["k"], F.col("t"), plan_blocks(rows, ["k"], F.col("t"), rows_per_block=1000))
    blocks = {r.k == 0: r.n for r in placed.groupBy(F.when(F.col("k") == 0, 0).otherwise(1).alias("k")).agg(
        F.count_distinct(BLOCK).alias("n")).collect()}
    assert blocks == {True: 10, False: 1}
