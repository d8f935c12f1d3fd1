"""Ordered per-key running values that stay parallel on hot keys.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one
task, so a key holding a third of the data would be sorted and scanned by a
single task.  ``ordered_scan`` cuts the rows of such keys into *blocks* of
consecutive order values:

1. one aggregate finds the keys with very many rows (a frequent-items sketch)
   and cut points that leave about equally many rows between them (a quantile
   sketch), so a few far values do not put all rows in one block;
2. running values are computed inside each ``(key, block)`` by a window; all
   other keys are one block, and for them this is the whole work;
3. for the cut keys, a summary per block (count, sums, maxima, last row) is
   combined across earlier blocks and joined to the rows; it has one row per
   block, however many keys and rows there are.

All running values are exact, whatever the sketches find.  Keys must be non-null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 1 << 20
MIN_ROWS_PER_BLOCK = 1 << 12
BLOCK = "_blk"

#: Most blocks that one key is cut into.
MOST_BLOCKS = 1000
#: Most keys that are cut, and keys that the sketch follows to find them.  A key
#: with more than about one in 7,500 rows is always found.
MOST_CUT_KEYS = 1000
FOLLOWED_KEYS = 10_000


@dataclass(frozen=True)
class Blocks:
    """Cut points of the order, and hashes of the keys to cut (None: there is no key).

    Dealt to ``tasks`` tasks, the rows leave about one block's share in each.
    """

    cuts: tuple[float, ...]
    cut_keys: tuple[int, ...] | None
    tasks: int = 1

    @property
    def needed(self) -> bool:
        return bool(self.cuts) and self.cut_keys != ()


def plan_blocks(df: DataFrame, keys: list[str], block_on: Column, rows_per_block: int = ROWS_PER_BLOCK) -> Blocks:
    """Choose which keys are cut into blocks, and where.

    Blocks hold about ``rows_per_block`` rows, and fewer on small inputs so
    that there are at least two blocks per core.
    """
    shares = [i / MOST_BLOCKS for i in range(1, MOST_BLOCKS)]
    aggs = [F.count(F.lit(1)).alias("n"), F.percentile_approx(block_on, shares, 10_000).alias("cuts")]
    if keys:
        aggs.append(F.call_function("approx_top_k", F.xxhash64(*keys), F.lit(MOST_CUT_KEYS),
                                    F.lit(FOLLOWED_KEYS)).alias("keys"))
    row = df.agg(*aggs).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    target = min(rows_per_block, max(MIN_ROWS_PER_BLOCK, row["n"] // (2 * cores)))
    if row["n"] <= target or not row["cuts"]:
        return Blocks((), None if not keys else ())
    tasks = -(-row["n"] // target)
    every = max(1, target * MOST_BLOCKS // row["n"])
    cuts = tuple(sorted({float(c) for c in row["cuts"][every - 1::every]}))
    if not keys:
        return Blocks(cuts, None, tasks)
    return Blocks(cuts, tuple(sorted(k["item"] for k in row["keys"] if k["count"] > target)), tasks)


def with_blocks(df: DataFrame, keys: list[str], block_on: Column, blocks: Blocks) -> DataFrame:
    """Add the block of each row: 0 for keys that are not cut, else from 1, nulls first."""
    if not blocks.needed:
        return df.withColumn(BLOCK, F.lit(0).cast("long"))
    bucketizer = Bucketizer(splits=[float("-inf"), *blocks.cuts, float("inf")], inputCol="_at", outputCol="_bucket")
    placed = bucketizer.transform(df.withColumn("_at", F.coalesce(block_on.cast("double"), F.lit(0.0))))
    block = F.when(block_on.isNull(), F.lit(1)).otherwise(F.col("_bucket") + 2).cast("long")
    if blocks.cut_keys is not None:
        block = F.when(F.xxhash64(*keys).isin(*blocks.cut_keys), block).otherwise(F.lit(0).cast("long"))
    return placed.withColumn(BLOCK, block).drop("_at", "_bucket")


def join_blocks(rows: DataFrame, keys: list[str], prefix: DataFrame) -> DataFrame:
    """``rows`` with what ``prefix`` says about their block; nulls for keys that are not cut."""
    named = prefix.withColumnsRenamed({c: f"_k_{c}" for c in [*keys, BLOCK]})
    cond = [F.col(c) == F.col(f"_k_{c}") for c in [*keys, BLOCK]]
    return rows.join(named, cond, "left").drop(*[f"_k_{c}" for c in [*keys, BLOCK]])


def _combine_sum(before: Column, local: Column) -> Column:
    return (F.when(before.isNull(), local).when(local.isNull(), before)
            .otherwise(before + local))


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    block_on: Column,
    *,
    count: str | None = None,
    sums: dict[str, Column] | None = None,
    maxes: dict[str, Column] | None = None,
    previous: dict[str, Column] | None = None,
    strict_maxes: dict[str, Column] | None = None,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add running values per key in ``order``.

    ``block_on`` is a long column that never decreases along ``order`` (for
    example the first order column).  Outputs, all per key:

    * ``count``: 1-based position of the row;
    * ``sums``/``maxes``: running sum/max up to and including the row;
    * ``previous``: the expression's value on the previous row (null first);
    * ``strict_maxes``: max over rows whose ``block_on`` is strictly smaller
      (rows tied with the current one are excluded).
    """
    sums, maxes = sums or {}, maxes or {}
    previous, strict_maxes = previous or {}, strict_maxes or {}
    blocks = plan_blocks(df, keys, block_on, rows_per_block)
    base = with_blocks(df, keys, block_on, blocks)
    block_key = [*keys, BLOCK]
    w = Window.partitionBy(*block_key).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    strictly_before = (Window.partitionBy(*block_key).orderBy(block_on)
                       .rangeBetween(Window.unboundedPreceding, -1))

    local = [F.row_number().over(w).alias("_l_n")]
    local += [F.sum(e).over(upto).alias(f"_l_s_{n}") for n, e in sums.items()]
    local += [F.max(e).over(upto).alias(f"_l_m_{n}") for n, e in maxes.items()]
    local += [F.lag(e).over(w).alias(f"_l_p_{n}") for n, e in previous.items()]
    local += [F.max(e).over(strictly_before).alias(f"_l_x_{n}") for n, e in strict_maxes.items()]
    rows = base.select("*", *local)
    if not blocks.needed:
        out = [F.col("_l_n").cast("long").alias(count)] if count else []
        out += [F.col(f"_l_{kind}_{n}").alias(n) for kind, names in (
            ("s", sums), ("m", maxes), ("p", previous), ("x", strict_maxes)) for n in names]
        return rows.select(*df.columns, BLOCK, *out)

    order_struct = F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)])

    # The summary reads the input again with a map-side partial aggregate: a
    # second scan of a few columns and a tiny shuffle cost less than sorting
    # and windowing the full rows a second time.
    summary = base.filter(F.col(BLOCK) > 0).groupBy(*block_key).agg(
        F.count(F.lit(1)).alias("_b_n"),
        *[F.sum(e).alias(f"_b_s_{n}") for n, e in sums.items()],
        *[F.max(e).alias(f"_b_m_{n}") for n, e in maxes.items()],
        *[F.max_by(e, order_struct).alias(f"_b_p_{n}") for n, e in previous.items()],
        *[F.max(e).alias(f"_b_x_{n}") for n, e in strict_maxes.items()],
    )
    wb = Window.partitionBy(*keys).orderBy(BLOCK)
    earlier = wb.rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(
        *block_key,
        F.coalesce(F.sum("_b_n").over(earlier), F.lit(0)).alias("_p_n"),
        *[F.sum(f"_b_s_{n}").over(earlier).alias(f"_p_s_{n}") for n in sums],
        *[F.max(f"_b_m_{n}").over(earlier).alias(f"_p_m_{n}") for n in maxes],
        *[F.lag(f"_b_p_{n}").over(wb).alias(f"_p_p_{n}") for n in previous],
        *[F.max(f"_b_x_{n}").over(earlier).alias(f"_p_x_{n}") for n in strict_maxes],
    )
    joined = join_blocks(rows, keys, prefix)

    out = []
    if count:
        out.append((F.coalesce("_p_n", F.lit(0)) + F.col("_l_n")).alias(count))
    out += [_combine_sum(F.col(f"_p_s_{n}"), F.col(f"_l_s_{n}")).alias(n) for n in sums]
    out += [F.greatest(F.col(f"_p_m_{n}"), F.col(f"_l_m_{n}")).alias(n) for n in maxes]
    out += [F.when(F.col("_l_n") == 1, F.col(f"_p_p_{n}")).otherwise(F.col(f"_l_p_{n}")).alias(n)
            for n in previous]
    out += [F.greatest(F.col(f"_p_x_{n}"), F.col(f"_l_x_{n}")).alias(n) for n in strict_maxes]
    return joined.select(*df.columns, BLOCK, *out)
