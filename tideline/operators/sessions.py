"""Gap-based sessions per key without gathering a key into one task.

A time starts a session when the key's previous time is more than ``gap``
earlier (times exactly ``gap`` apart share a session).  The session of a time
is the latest start at or before it.  Both steps are ordered scans, and a hot
key is still split across tasks.  The rows are dealt to as many tasks as their
number asks for, so the memory of a task does not grow with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.scan import BLOCK, ROWS_PER_BLOCK, Blocks, join_blocks, plan_blocks, with_blocks


def _dealt(rows: DataFrame, keys: list[str], t: str, blocks: Blocks) -> DataFrame:
    """``rows`` with their block, each block of a key in one of ``blocks.tasks`` tasks."""
    by = [*keys, BLOCK] if blocks.needed else keys
    return with_blocks(rows, keys, F.col(t), blocks).repartition(blocks.tasks, *by)


def session_starts(points: DataFrame, keys: list[str], t: str, gap: int,
                   rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add ``session_start`` to rows that have ``keys`` and ``t`` (a long time, not null).

    A window finds the starts of each key.  The times of keys with very many
    are cut into blocks of consecutive values first; there, the first time of
    a block looks at the latest time of the key's earlier blocks, taken with the
    latest start before the block from a small per-block summary.
    """
    blocks = plan_blocks(points, keys, F.col(t), rows_per_block)
    return _starts(_dealt(points, keys, t, blocks), keys, t, gap, blocks).select(*points.columns, "session_start")


def _starts(base: DataFrame, keys: list[str], t: str, gap: int, blocks: Blocks) -> DataFrame:
    """:func:`session_starts` of rows that have their block."""
    w = Window.partitionBy(*keys, BLOCK).orderBy(t)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stepped = base.withColumn("_l_prev", F.lag(t).over(w))
    # The first time of a key that is not cut always starts a session.
    starts = F.col(t) - F.col("_l_prev") > gap
    rows = stepped.withColumn("_l_start", F.max(F.when(
        starts | (F.col("_l_prev").isNull() & (F.col(BLOCK) == 0)), F.col(t))).over(upto))

    if not blocks.needed:
        return rows.select(*base.columns, F.col("_l_start").alias("session_start"))

    summary = rows.filter(F.col(BLOCK) > 0).groupBy(*keys, BLOCK).agg(
        F.min(t).alias("_b_first"), F.max(t).alias("_b_last"), F.max("_l_start").alias("_b_start"))
    wb = Window.partitionBy(*keys).orderBy(BLOCK)
    earlier = wb.rowsBetween(Window.unboundedPreceding, -1)
    before = summary.select(*keys, BLOCK, "_b_first", "_b_start",
                            F.max("_b_last").over(earlier).alias("_p_last"))
    first_starts = F.col("_p_last").isNull() | (F.col("_b_first") - F.col("_p_last") > gap)
    block_start = F.greatest(F.col("_b_start"), F.when(first_starts, F.col("_b_first")))
    prefix = before.select(
        *keys, BLOCK,
        F.when(first_starts, F.col("_b_first")).alias("_p_first_start"),
        F.max(block_start).over(earlier).alias("_p_run"))

    joined = join_blocks(rows, keys, prefix)
    start = F.greatest(F.col("_p_run"), F.col("_p_first_start"), F.col("_l_start"))
    return joined.select(*base.columns, start.alias("session_start"))


def sessions(df: DataFrame, keys: list[str], t: str, gap: int,
             rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """One row per session: ``keys, session_start, last, events`` (long times)."""
    # Most rows have a time of their own, so combining equal times before the
    # shuffle would only hold a task's whole input in memory.
    rows = df.select(*keys, t)
    blocks = plan_blocks(rows, keys, F.col(t), rows_per_block)
    points = _dealt(rows, keys, t, blocks).groupBy(*keys, BLOCK, t).agg(F.count(F.lit(1)).alias("_n"))
    return _starts(points, keys, t, gap, blocks).groupBy(*keys, "session_start").agg(
        F.max(t).alias("last"), F.sum("_n").alias("events"))
