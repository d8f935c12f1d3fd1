"""Top-N per group and the text report of a ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.functions.time import format_utc_millis


def top_n(df: DataFrame, group: list[str], order: list[Column], n: int,
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``, numbered from 1.

    ``order`` must break ties so the choice is deterministic.  Filtering a
    ``row_number`` lets Spark plan a ``WindowGroupLimit``: each task keeps only
    its local top ``n`` per group before the shuffle, so a group with millions
    of candidates sends at most ``n`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= n))


# Text of the ranking report: a rule of 40 '=' signs, the header label
# "window end time:" and the per-rank labels "product ID:" and "views:".
# The colons are FULLWIDTH COLON (U+FF1A).
REPORT_RULE = "=" * 40
REPORT_HEADER = "窗口结束时间："
REPORT_PRODUCT = "商品ID："
REPORT_VIEWS = "浏览量："


def top_n_report(ranked: DataFrame, window_end_ms: str = "window_end", rank_col: str = "rank",
                 item_col: str = "product_id", value_col: str = "views") -> DataFrame:
    """One text block per window from a ranking with at most N rows per window.

    Lines: the rule, the header with the window end as ``yyyy-MM-dd HH:mm:ss``
    in UTC, ``No.<rank> <product label><id> <views label><n>`` per rank, and the
    rule again; every line ends with a newline.
    """
    line = F.format_string(f"No.%d {REPORT_PRODUCT}%d {REPORT_VIEWS}%d\n",
                           F.col(rank_col), F.col(item_col), F.col(value_col))
    grouped = ranked.groupBy(window_end_ms).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("l"))))
        .alias("_lines"))
    body = F.array_join(F.transform("_lines", lambda x: x["l"]), "")
    report = F.concat(
        F.lit(REPORT_RULE + "\n" + REPORT_HEADER),
        format_utc_millis(F.col(window_end_ms)), F.lit("\n"),
        body,
        F.lit(REPORT_RULE + "\n"),
    )
    return grouped.select(F.col(window_end_ms).alias("window_end"), report.alias("report"))
