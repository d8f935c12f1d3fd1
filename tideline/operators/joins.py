"""Joins bounded by key and time, and dimension lookups.

Times are long columns (epoch seconds or micros).  Every join is an equi-join
on the key plus a time bucket, so rows are only compared with rows of the
same key that are close in time; a hot key is spread over its buckets and
Spark's adaptive skew handling can split what remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators.sessions import session_starts


def lookup(fact: DataFrame, dim: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join each fact row to its dimension row, keeping every fact row.

    ``dim`` must hold at most one row per key.  Spark broadcasts it if its
    size in bytes is below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    return fact.join(dim, key, how)


def window_pairs(left: DataFrame, right: DataFrame, key: str, t: str, size: int,
                 slide: int | None = None, how: str = "inner") -> DataFrame:
    """Pairs of left and right rows with the same key and window.

    Windows are ``size`` long, start every ``slide`` (default: tumbling) and
    are epoch aligned and half-open, in the unit of ``t``.  A pair appears
    once per window the two rows share.  Columns of each side are prefixed
    with ``l_`` and ``r_``; ``window_start`` is added.
    """
    slide = slide or size

    def windows(df: DataFrame, prefix: str) -> DataFrame:
        last = F.floor(F.col(t) / slide)  # the latest window start index
        first = F.floor((F.col(t) - size) / slide) + 1
        starts = F.sequence(first.cast("long") * slide, last.cast("long") * slide, F.lit(slide))
        return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in df.columns],
                         F.explode(starts).alias("window_start"))

    lw, rw = windows(left, "l_"), windows(right, "r_")
    cond = [F.col(f"l_{key}") == F.col(f"r_{key}"), lw["window_start"] == rw["window_start"]]
    joined = lw.join(rw, cond, how)
    return joined.select(*[c for c in lw.columns if c != "window_start"],
                         *[c for c in rw.columns if c != "window_start"],
                         lw["window_start"].alias("window_start"))


def interval_pairs(left: DataFrame, right: DataFrame, key: str, t: str,
                   lower: int, upper: int) -> DataFrame:
    """Pairs with ``l.t + lower <= r.t <= l.t + upper`` (both bounds included).

    Right rows are bucketed by ``t`` with buckets as wide as the interval;
    each left row is sent to the few buckets its interval touches, so a pair
    is found in exactly one bucket.
    """
    width = max(1, upper - lower)
    rb = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns],
                      F.floor(F.col(t) / width).cast("long").alias("_bucket"))
    buckets = F.sequence(F.floor((F.col(t) + lower) / width).cast("long"),
                         F.floor((F.col(t) + upper) / width).cast("long"))
    lb = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns],
                     F.explode(buckets).alias("_bucket"))
    cond = [lb[f"l_{key}"] == rb[f"r_{key}"], lb["_bucket"] == rb["_bucket"],
            rb[f"r_{t}"] >= lb[f"l_{t}"] + lower, rb[f"r_{t}"] <= lb[f"l_{t}"] + upper]
    joined = lb.join(rb, cond, "inner")
    return joined.select(*[f"l_{c}" for c in left.columns], *[f"r_{c}" for c in right.columns])


def session_pairs(left: DataFrame, right: DataFrame, key: str, t: str, gap: int) -> DataFrame:
    """Pairs of left and right rows of the same key in one session.

    Sessions are formed over both sides together: each row covers
    ``[t, t + gap)`` and touching spans merge.  Adds ``session_start``.
    Sides that are parts of one table are read once by :func:`session_pairs_within`.
    """
    both = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False)), allowMissingColumns=True)
    pairs = session_pairs_within(both, "_left", key, t, gap)
    return pairs.select(*[f"l_{c}" for c in left.columns], *[f"r_{c}" for c in right.columns], "session_start")


def session_pairs_within(rows: DataFrame, is_left: str, key: str, t: str, gap: int) -> DataFrame:
    """:func:`session_pairs` of the rows of one table whose ``is_left`` is true, and those where it is false.

    Every row gets its session once.  Both sides of the join then read the same
    shuffled rows.
    """
    placed = session_starts(rows.filter(F.col(t).isNotNull()), [key], t, gap)
    columns = [c for c in rows.columns if c != is_left]

    def side(prefix: str, wanted: Column) -> DataFrame:
        return placed.filter(wanted).select(*[F.col(c).alias(f"{prefix}{c}") for c in columns],
                                            F.col("session_start").alias(f"_{prefix}start"))

    ls, rs = side("l_", F.col(is_left)), side("r_", ~F.col(is_left))
    joined = ls.join(rs, [ls[f"l_{key}"] == rs[f"r_{key}"], ls["_l_start"] == rs["_r_start"]])
    return joined.withColumnRenamed("_l_start", "session_start").drop("_r_start")


def window_cogroup(left: DataFrame, right: DataFrame, key: str, t: str, size: int,
                   order: str, value: str) -> DataFrame:
    """Per key and tumbling window, both sides' values in ``order``.

    Returns ``key, window_start, left_values, right_values``; a side with no
    rows gives an empty array and null values stay as null elements.
    """
    def tag(df: DataFrame, side: int) -> DataFrame:
        return df.select(key, (F.floor(F.col(t) / size) * size).cast("long").alias("window_start"),
                         F.lit(side).alias("_side"),
                         F.struct(F.col(order).alias("o"), F.col(value).alias("v")).alias("_e"))

    both = tag(left, 0).unionByName(tag(right, 1))

    def side_values(side: int) -> Column:
        items = F.array_sort(F.collect_list(F.when(F.col("_side") == side, F.col("_e"))))
        return F.transform(items, lambda e: e["v"])

    return both.groupBy(key, "window_start").agg(side_values(0).alias("left_values"),
                                                 side_values(1).alias("right_values"))
