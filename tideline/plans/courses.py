"""Jobs over course purchases (``video_orders``): revenue per time window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.ordered import running_sum
from tideline.operators.ranking import top_n
from tideline.operators.udf import window_apply
from tideline.operators.windows import sliding, tumbling
from tideline.session import prepare, table

TOP_TITLES = 3


def orders(spark: SparkSession, folder: str) -> DataFrame:
    """The course orders table."""
    prepare(spark)
    return table(spark, folder, "video_orders")


def timed(df: DataFrame) -> DataFrame:
    """Orders with a purchase time."""
    return df.filter(F.col("create_time").isNotNull())


def titled(df: DataFrame) -> DataFrame:
    """Orders with a purchase time and a title."""
    return timed(df).filter(F.col("title").isNotNull())


def revenue() -> Column:
    """Sum of money as a 64-bit integer."""
    return F.sum(F.col("money").cast("long")).alias("revenue")


def tumbling_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per title and 5 second window."""
    return tumbling(titled(orders(spark, folder)), "create_time", "5 seconds", ["title"],
                    [revenue()])


def sliding_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per title over 10 second windows every 5 seconds."""
    return sliding(titled(orders(spark, folder)), "create_time", "10 seconds", "5 seconds",
                   ["title"], {"revenue": F.col("money").cast("long")})


def window_sum_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Summed money per title and 5 s window; other fields from its first order."""
    first = F.min_by(F.struct("trade_no", "user_id", "create_time"),
                     F.struct("create_time", "trade_no")).alias("_first")
    out = tumbling(titled(orders(spark, folder)), "create_time", "5 seconds", ["title"],
                   [F.sum(F.col("money").cast("long")).alias("money"), first])
    return out.select("title", "window_start", "_first.trade_no", "money", "_first.user_id",
                      "_first.create_time")


def window_all_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Total money of all orders per 10 second window."""
    return tumbling(timed(orders(spark, folder)), "create_time", "10 seconds", [],
                    [F.sum(F.col("money").cast("long")).alias("total")]) \
        .select("window_start", "total")


def window_all_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Order count and mean amount of all orders per 5 second window."""
    return tumbling(timed(orders(spark, folder)), "create_time", "5 seconds", [],
                    [F.count(F.lit(1)).alias("orders"), F.avg("money").alias("avg_money")]) \
        .select("window_start", "orders", "avg_money")


def amounts_and_total(rows: Column) -> list[Column]:
    """A whole-window function: the sorted amounts and their sum."""
    amounts = F.array_sort(F.transform(rows, lambda r: r["money"]))
    total = F.aggregate(amounts, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long"))
    return [amounts.alias("amounts"), total.alias("total")]


def window_all_process(spark: SparkSession, folder: str) -> DataFrame:
    """Each 10 s window's orders handed whole to one function."""
    return window_apply(timed(orders(spark, folder)), "create_time", "10 seconds", [],
                        ["money"], amounts_and_total).select("window_start", "amounts", "total")


def title_top_n_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-revenue titles per hour, ties by title."""
    hourly = tumbling(titled(orders(spark, folder)), "create_time", "1 hour", ["title"],
                      [revenue()])
    ranked = top_n(hourly, ["window_start"], [F.col("revenue").desc(), F.col("title")],
                   TOP_TITLES)
    return ranked.select("window_start", "rank", "title", "revenue")


def user_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """For every order, the buyer's spend so far (by time, then trade number)."""
    spent = running_sum(timed(orders(spark, folder)).withColumn("_m", F.col("money").cast("long")),
                        ["user_id"], ["create_time", "trade_no"], "_m", "spent",
                        block_on=F.unix_micros("create_time"))
    return spent.select("trade_no", "user_id", "create_time", "money", "spent")
