"""Event-time window aggregates.

Windows are epoch-aligned and half-open, ``[start, end)``, like Spark's
``window``.  Tumbling windows need no fan-out.  Sliding windows with a size
that is a whole number of slides are computed from *panes*: rows are first
aggregated per key and slide-long pane (a map-side combined aggregate that
shrinks the data), and only those partial results are fanned out to the
``size / slide`` windows that contain each pane.  Spark's own sliding
``window`` instead expands every input row before aggregating.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000}


def duration_micros(duration: str) -> int:
    """Parse ``"10 seconds"``, ``"5 minutes"`` or ``"1 hour"`` to microseconds."""
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    return int(amount) * MICROS[unit]


def tumbling(df: DataFrame, time_col: str, size: str, keys: list[str],
             aggs: list[Column]) -> DataFrame:
    """Aggregate per key and tumbling window; adds ``window_start``/``window_end``."""
    out = df.groupBy(*keys, F.window(F.col(time_col), size).alias("_w")).agg(*aggs)
    measures = [c for c in out.columns if c not in keys and c != "_w"]
    return out.select(*keys, F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"), *measures)


def pane_sums(df: DataFrame, time: Column, keys: list[str], values: dict[str, Column],
              size: str, slide: str, with_late_offset: Column | None = None, ticks: int = 1_000_000,
              stretches: bool = False) -> DataFrame:
    """Additive sliding aggregates computed from slide-long panes.

    ``values`` maps output names to per-row numbers that are summed (use
    ``F.lit(1)`` to count).  Returns ``keys``, ``window_end`` (in
    the unit of ``time``) and the sums, one row per key and window with rows.

    ``time`` counts ``ticks`` per second, by default microseconds.

    ``with_late_offset`` optionally gives, per row, how many of the row's
    windows (those closing first) must not count it; the pane aggregate is
    then also keyed by that number so late rows still combine map-side.

    With ``stretches``, successive windows of a key that hold the same panes
    share one row, from ``window_end`` to ``last_end``.  Sums are then carried
    from window to window, so ``values`` must be whole numbers and never null.
    """
    size_us, slide_us = (duration_micros(d) * ticks // 1_000_000 for d in (size, slide))
    if size_us % slide_us:
        raise ValueError("pane aggregation needs a size that is a multiple of the slide")
    per = size_us // slide_us
    # A pane is named by its start, in whole numbers: a quotient would lose far times.
    pane = time - F.pmod(time, F.lit(slide_us))
    skip = (with_late_offset if with_late_offset is not None else F.lit(0)).cast("int")
    panes = (df.select(*keys, pane.alias("_pane"), skip.alias("_skip"),
                       *[v.alias(n) for n, v in values.items()])
             .groupBy(*keys, "_pane", "_skip")
             .agg(*[F.sum(n).alias(n) for n in values]))
    if keys:
        # A key's panes are at most one per slide of the time span, however
        # many rows it has, so hashing the panes by key is safe from skew; the
        # per-window sums below then need no shuffle of the fanned-out rows.
        # The count is explicit so that adaptive execution does not merge these
        # small partitions and leave the fan-out to a few tasks.
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        panes = panes.repartition(parts, *keys)
    if stretches:
        return _stretches(panes.filter(F.col("_skip") < per), keys, list(values), size_us, slide_us)
    # A pane p lies in the windows ending at p + (1 + i) * slide, i = 0..per-1;
    # the window that closes first is i = 0, so skipping s windows keeps i >= s.
    fanned = panes.filter(F.col("_skip") < per).select(
        *keys,
        F.explode(F.sequence(F.col("_skip"), F.lit(per - 1))).alias("_i"),
        "_pane", *values.keys())
    return (fanned.groupBy(*keys, (F.col("_pane") + (1 + F.col("_i")) * F.lit(slide_us).cast("long"))
                           .alias("window_end"))
            .agg(*[F.sum(n).alias(n) for n in values]))


def _stretches(panes: DataFrame, keys: list[str], values: list[str], size: int, slide: int) -> DataFrame:
    """The sums of each key's windows, one row for successive windows with the same panes.

    A pane adds its values at the first window that counts it and takes them
    back after the last, so a running total over these steps gives each sum.
    """
    first = F.col("_pane") + (1 + F.col("_skip")) * F.lit(slide).cast("long")
    steps = panes.select(*keys, F.inline(F.array(
        F.struct(first.alias("window_end"), F.lit(1).alias("_panes"), *values),
        F.struct((F.col("_pane") + size + slide).alias("window_end"), F.lit(-1).alias("_panes"),
                 *[(-F.col(n)).alias(n) for n in values]))))
    in_order = Window.partitionBy(*keys).orderBy("window_end")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = steps.select(*keys, "window_end",
                          (F.lead("window_end").over(in_order) - slide).alias("last_end"),
                          *[F.sum(n).over(so_far).alias(n) for n in ["_panes", *values]])
    # Of several steps at one window, only the last has the whole total.
    return totals.filter((F.col("_panes") > 0) & (F.col("last_end") >= F.col("window_end"))).drop("_panes")


def sliding(df: DataFrame, time_col: str, size: str, slide: str, keys: list[str],
            values: dict[str, Column]) -> DataFrame:
    """Additive sliding aggregates over a timestamp column.

    Adds ``window_start`` and ``window_end`` as timestamps.
    """
    size_us = duration_micros(size)
    out = pane_sums(df, F.unix_micros(F.col(time_col)), keys, values, size, slide)
    return out.select(
        *keys,
        F.timestamp_micros(F.col("window_end") - size_us).alias("window_start"),
        F.timestamp_micros("window_end").alias("window_end"),
        *values.keys())
