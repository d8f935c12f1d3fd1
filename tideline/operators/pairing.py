"""One-to-one pairing of two interleaved feeds in arrival order.

Per key, rows arrive in order.  A row pairs with the waiting row of the
other side and both are consumed; otherwise it waits, replacing any waiting
row of its own side; nothing expires.

Batch form without per-key state: split the key's sequence into *runs* that
start at its first row and wherever a row has the same side as the row
before it.  Inside a run sides alternate, and the state machine pairs rows
``(0, 1), (2, 3), ...`` of the run, so a row at an odd offset from its run's
start pairs with the row just before it, and the key's last row is still
waiting exactly when its offset is even.  The positions, previous rows and
run starts come from ordered scans, so a hot key stays parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators.scan import BLOCK, ROWS_PER_BLOCK, join_blocks, plan_blocks, with_blocks


def _with_offsets(tagged: DataFrame, keys: list[str], order: str, side: str, payload: str,
                  rows_per_block: int) -> DataFrame:
    """Add ``_pos`` (position in the key), ``_offset`` (from the run start) and ``_prev``.

    A *reset* is a row whose side repeats the previous row's side (or the
    key's first row); a run starts at each reset.  One pass of windows over
    ``(key, block)`` gives positions, previous rows and the latest reset
    inside the block.  For keys that are cut into blocks, a summary per block,
    combined over the key's earlier blocks, gives what the block's first rows
    need from before it.
    """
    blocks = plan_blocks(tagged, keys, F.col(order), rows_per_block)
    base = with_blocks(tagged, keys, F.col(order), blocks)
    w = Window.partitionBy(*keys, BLOCK).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stepped = base.select("*", F.row_number().over(w).alias("_l_n"),
                          F.lag(side).over(w).alias("_l_prev_side"),
                          F.lag(payload).over(w).alias("_l_prev"))
    rows = stepped.withColumn(
        "_l_reset", F.max(F.when(F.col("_l_prev_side") == F.col(side), F.col("_l_n"))).over(upto))

    if not blocks.needed:
        return rows.select(*tagged.columns, F.col("_l_n").cast("long").alias("_pos"),
                           (F.col("_l_n") - F.coalesce("_l_reset", F.lit(1))).alias("_offset"),
                           F.col("_l_prev").alias("_prev"))

    summary = rows.filter(F.col(BLOCK) > 0).groupBy(*keys, BLOCK).agg(
        F.count(F.lit(1)).alias("_b_n"),
        F.min_by(side, order).alias("_b_first"),
        F.max_by(side, order).alias("_b_last"),
        F.max_by(payload, order).alias("_b_last_payload"),
        F.max("_l_reset").alias("_b_reset"))
    wb = Window.partitionBy(*keys).orderBy(BLOCK)
    earlier = wb.rowsBetween(Window.unboundedPreceding, -1)
    before = summary.select(
        *keys, BLOCK, "_b_first", "_b_reset",
        F.coalesce(F.sum("_b_n").over(earlier), F.lit(0)).alias("_p_n"),
        F.lag("_b_last").over(wb).alias("_p_last_side"),
        F.lag("_b_last_payload").over(wb).alias("_p_last"))
    first_resets = F.col("_p_last_side").isNull() | (F.col("_b_first") == F.col("_p_last_side"))
    block_reset = F.greatest(F.col("_p_n") + F.col("_b_reset"),
                             F.when(first_resets, F.col("_p_n") + 1))
    prefix = before.select(
        *keys, BLOCK, "_p_n", "_p_last_side", "_p_last", first_resets.alias("_p_first_resets"),
        F.max(block_reset).over(earlier).alias("_p_run"))

    joined = join_blocks(rows, keys, prefix)
    first = F.col("_l_n") == 1
    before_block = F.coalesce("_p_n", F.lit(0))
    pos = before_block + F.col("_l_n")
    run_start = F.greatest(F.col("_p_run"),
                           F.when(F.coalesce("_p_first_resets", F.lit(True)), before_block + 1),
                           before_block + F.col("_l_reset"))
    return joined.select(
        *tagged.columns, pos.alias("_pos"), (pos - run_start).alias("_offset"),
        F.when(first, F.col("_p_last")).otherwise(F.col("_l_prev")).alias("_prev"))


def pair_in_order(tagged: DataFrame, keys: list[str], order: str, side: str, payload: str,
                  rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Matched pairs: ``keys, earlier, later, later_side``.

    ``tagged`` holds both feeds with a ``side`` label and a ``payload``
    column; ``earlier`` and ``later`` are the payloads of the two rows of a
    pair in arrival order.
    """
    rows = _with_offsets(tagged, keys, order, side, payload, rows_per_block)
    return rows.filter(F.col("_offset") % 2 == 1).select(
        *keys, F.col("_prev").alias("earlier"), F.col(payload).alias("later"),
        F.col(side).alias("later_side"))


def waiting_rows(tagged: DataFrame, keys: list[str], order: str, side: str, payload: str,
                 rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """The row still waiting per key after all input: ``keys, side, payload``."""
    rows = _with_offsets(tagged, keys, order, side, payload, rows_per_block)
    last = rows.groupBy(*keys).agg(
        F.max_by(F.struct(F.col(side).alias("side"), F.col(payload).alias("payload"),
                          F.col("_offset").alias("offset")), F.col("_pos")).alias("_last"))
    return last.filter(F.col("_last.offset") % 2 == 0).select(
        *keys, F.col("_last.side").alias(side), F.col("_last.payload").alias(payload))
