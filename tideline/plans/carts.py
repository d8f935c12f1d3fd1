"""Joins of carts and buys in the behaviour log, per user and time.

Carts are rows with behaviour exactly ``cart``, buys those with ``buy``, both
with a time; replayed rows take part each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.time import has_time
from tideline.operators.joins import (
    interval_pairs,
    session_pairs_within,
    window_cogroup,
    window_pairs,
)
from tideline.operators.pairing import pair_in_order, waiting_rows
from tideline.session import prepare, table

WINDOW_SECONDS = 10
SLIDE_SECONDS = 5
SESSION_GAP_SECONDS = 10
INTERVAL_SECONDS = 5

PAIR_COLUMNS = ["user_id", "cart_seq", "buy_seq", "cart_product_id", "buy_product_id"]


def _side(spark: SparkSession, folder: str, behavior: str) -> DataFrame:
    prepare(spark)
    return (table(spark, folder, "user_behavior")
            .filter((F.col("behavior") == behavior) & has_time("timestamp"))
            .select("user_id", "seq", "product_id", F.col("timestamp").alias("t")))


def carts(spark: SparkSession, folder: str) -> DataFrame:
    """Cart rows with a time: ``user_id, seq, product_id, t``."""
    return _side(spark, folder, "cart")


def buys(spark: SparkSession, folder: str) -> DataFrame:
    """Buy rows with a time: ``user_id, seq, product_id, t``."""
    return _side(spark, folder, "buy")


def _pair_columns(pairs: DataFrame) -> list:
    return [F.col("l_user_id").alias("user_id"), F.col("l_seq").alias("cart_seq"),
            F.col("r_seq").alias("buy_seq"), F.col("l_product_id").alias("cart_product_id"),
            F.col("r_product_id").alias("buy_product_id")]


def tumbling_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every cart and buy of a user in the same 10 s window."""
    pairs = window_pairs(carts(spark, folder), buys(spark, folder), "user_id", "t", WINDOW_SECONDS)
    return pairs.select(*_pair_columns(pairs), F.timestamp_seconds("window_start")
                        .alias("window_start"))


def sliding_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cart-buy pairs once per shared 10 s window starting every 5 s."""
    pairs = window_pairs(carts(spark, folder), buys(spark, folder), "user_id", "t",
                         WINDOW_SECONDS, SLIDE_SECONDS)
    return pairs.select(*_pair_columns(pairs), F.timestamp_seconds("window_start")
                        .alias("window_start"))


def window_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each cart with the buys of its 10 s window, or one row with no buy."""
    pairs = window_pairs(carts(spark, folder), buys(spark, folder), "user_id", "t",
                         WINDOW_SECONDS, how="left")
    return pairs.select(*_pair_columns(pairs), F.timestamp_seconds("window_start")
                        .alias("window_start"))


def interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cart-buy pairs of a user at most 5 s apart, either way."""
    pairs = interval_pairs(carts(spark, folder), buys(spark, folder), "user_id", "t",
                           -INTERVAL_SECONDS, INTERVAL_SECONDS)
    return pairs.select(*_pair_columns(pairs), F.col("l_t").alias("cart_time"),
                        F.col("r_t").alias("buy_time"))


def session_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cart-buy pairs in one activity session (10 s gap) of the user."""
    prepare(spark)
    rows = (table(spark, folder, "user_behavior")
            .filter(F.col("behavior").isin("cart", "buy") & has_time("timestamp"))
            .select("user_id", "seq", "product_id", F.col("timestamp").alias("t"),
                    (F.col("behavior") == "cart").alias("is_cart")))
    pairs = session_pairs_within(rows, "is_cart", "user_id", "t", SESSION_GAP_SECONDS)
    return pairs.select(*_pair_columns(pairs), F.timestamp_seconds("session_start")
                        .alias("session_start"))


def window_cogroup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and 10 s window, the products carted and bought, in seq order."""
    grouped = window_cogroup(carts(spark, folder), buys(spark, folder), "user_id", "t",
                             WINDOW_SECONDS, "seq", "product_id")
    return grouped.select("user_id", F.timestamp_seconds("window_start").alias("window_start"),
                          F.col("left_values").alias("cart_products"),
                          F.col("right_values").alias("buy_products"))


def pair_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each buy matched one to one with the waiting cart of the same user and product."""
    prepare(spark)
    rows = (table(spark, folder, "user_behavior")
            .filter(F.col("behavior").isin("cart", "buy") & F.col("product_id").isNotNull())
            .select("user_id", "product_id", "seq", "behavior"))
    pairs = pair_in_order(rows.withColumn("_payload", F.col("seq")),
                          ["user_id", "product_id"], "seq", "behavior", "_payload")
    is_buy_later = F.col("later_side") == "buy"
    return pairs.select(
        "user_id", "product_id",
        F.when(is_buy_later, F.col("earlier")).otherwise(F.col("later")).alias("cart_seq"),
        F.when(is_buy_later, F.col("later")).otherwise(F.col("earlier")).alias("buy_seq"))


def pair_join_waiting(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and product, the cart or buy still waiting after all input of the pair join."""
    prepare(spark)
    rows = (table(spark, folder, "user_behavior")
            .filter(F.col("behavior").isin("cart", "buy") & F.col("product_id").isNotNull())
            .select("user_id", "product_id", "seq", "behavior", F.col("seq").alias("_payload")))
    waiting = waiting_rows(rows, ["user_id", "product_id"], "seq", "behavior", "_payload")
    return waiting.select("user_id", "product_id", F.col("behavior").alias("side"),
                          F.col("_payload").alias("seq"))


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and UTC day, the products bought more than once.

    Only buys that found a cart in the pair join count, each once however often
    it was replayed.
    """
    prepare(spark)
    rows = (table(spark, folder, "user_behavior")
            .filter(F.col("behavior").isin("cart", "buy") & F.col("product_id").isNotNull())
            .select("user_id", "product_id", "seq", "behavior", F.struct("seq", "timestamp").alias("_payload")))
    pairs = pair_in_order(rows, ["user_id", "product_id"], "seq", "behavior", "_payload")
    buy = F.when(F.col("later_side") == "buy", F.col("later")).otherwise(F.col("earlier"))
    bought = pairs.select("user_id", "product_id", buy.alias("_buy")).filter("_buy.timestamp is not null").distinct()
    day = F.col("_buy.timestamp") - F.pmod("_buy.timestamp", F.lit(86_400))
    return (bought.groupBy("user_id", day.alias("day_start"), "product_id")
            .agg(F.count("*").alias("purchases")).filter("purchases >= 2"))
