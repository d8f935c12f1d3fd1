"""Order items and delivery records: ingestion and one-to-one pairing."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators.pairing import pair_in_order, waiting_rows
from tideline.session import scratch_path, table
from tideline.sources.ingest import (
    ORDER_DELIVERY,
    ORDER_ITEM,
    accepted_rows,
    parse_lines,
    write_ingested,
)

ITEM = "item"
DELIVERY = "delivery"
ITEM_COLUMNS = ["seq", "order_id", "product_name", "price"]
DELIVERY_COLUMNS = ["seq", "order_id", "time_stamp", "address"]


def parsed_items(lines: DataFrame) -> DataFrame:
    """Parse raw order item lines, keeping their arrival sequence."""
    return parse_lines(lines, ORDER_ITEM, keep=["seq"])


def parsed_deliveries(lines: DataFrame) -> DataFrame:
    """Parse raw delivery lines, keeping their arrival sequence."""
    return parse_lines(lines, ORDER_DELIVERY, keep=["seq"])


def ingest_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order items; rejected lines go to the quarantine beside them."""
    path = scratch_path(spark, "order_items")
    return accepted_rows(write_ingested(parsed_items(table(spark, folder, "item_lines")), path), ITEM_COLUMNS)


def ingest_order_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Typed delivery records; rejected lines go to the quarantine beside them."""
    path = scratch_path(spark, "order_deliveries")
    return accepted_rows(write_ingested(parsed_deliveries(table(spark, folder, "delivery_lines")), path), DELIVERY_COLUMNS)


def tagged_feeds(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Both typed feeds as one arrival sequence with a side and a payload."""
    no_item = F.lit(None).cast("struct<seq:bigint,product_name:string,price:double>")
    no_delivery = F.lit(None).cast("struct<seq:bigint,time_stamp:string,address:string>")
    i = items.select("order_id", "seq", F.lit(ITEM).alias("side"), F.struct(
        F.struct("seq", "product_name", "price").alias("item"),
        no_delivery.alias("delivery")).alias("payload"))
    d = deliveries.select("order_id", "seq", F.lit(DELIVERY).alias("side"), F.struct(
        no_item.alias("item"),
        F.struct("seq", "time_stamp", "address").alias("delivery")).alias("payload"))
    return i.unionByName(d)


def pair_orders(items: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per matched item and delivery."""
    pairs = pair_in_order(tagged_feeds(items, deliveries), ["order_id"], "seq", "side", "payload")
    item = F.coalesce(F.col("earlier.item"), F.col("later.item"))
    delivery = F.coalesce(F.col("earlier.delivery"), F.col("later.delivery"))
    return pairs.select("order_id", item.seq.alias("item_seq"), item.product_name.alias(
        "product_name"), item.price.alias("price"), delivery.seq.alias("delivery_seq"),
        delivery.time_stamp.alias("time_stamp"), delivery.address.alias("address"))


def run_order_pairing(spark: SparkSession, items_path: str, deliveries_path: str,
                      output_dir: str) -> dict:
    """Ingest both feeds (with quarantines) and write the matched pairs."""
    items_out = os.path.join(output_dir, "items")
    deliveries_out = os.path.join(output_dir, "deliveries")
    items = write_ingested(parsed_items(spark.read.parquet(items_path)), items_out)
    deliveries = write_ingested(parsed_deliveries(spark.read.parquet(deliveries_path)), deliveries_out)
    pairs_out = os.path.join(output_dir, "pairs")
    pair_orders(accepted_rows(items, ITEM_COLUMNS), accepted_rows(deliveries, DELIVERY_COLUMNS)) \
        .write.parquet(pairs_out)
    return {"items": items_out, "deliveries": deliveries_out, "pairs": pairs_out}


def order_pairing_of_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Items of finished feeds matched one to one with their delivery records in arrival order."""
    out = run_order_pairing(spark, os.path.join(folder, "item_lines.parquet"),
                            os.path.join(folder, "delivery_lines.parquet"),
                            scratch_path(spark, "order_pairing_of_tables"))
    return spark.read.parquet(out["pairs"])


def ingest_feeds(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Ingest both feeds once (quarantines written) and read the typed rows."""
    root = scratch_path(spark, name)
    items = write_ingested(parsed_items(table(spark, folder, "item_lines")), os.path.join(root, "items"))
    deliveries = write_ingested(parsed_deliveries(table(spark, folder, "delivery_lines")),
                                os.path.join(root, "deliveries"))
    return accepted_rows(items, ITEM_COLUMNS), accepted_rows(deliveries, DELIVERY_COLUMNS)


def order_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order of either feed: its items and their price, and its latest delivery.

    Rejected lines of both feeds go to quarantines.  Delivery rows with one
    ``seq`` are one delivery.  The overview is written as a table and read back.
    """
    items, deliveries = ingest_feeds(spark, folder, "order_overview")
    sold = items.groupBy("order_id").agg(F.count("*").alias("items"), F.sum("price").alias("total_price"))
    latest = F.max(F.struct("seq", "time_stamp", "address"))
    sent = (deliveries.groupBy("order_id", "seq").agg(F.max("time_stamp").alias("time_stamp"),
                                                      F.max("address").alias("address"))
            .groupBy("order_id").agg(F.count("*").alias("deliveries"), latest.alias("last")))
    overview = sold.join(sent, "order_id", "full").select(
        "order_id", F.coalesce("items", F.lit(0)).alias("items"),
        F.coalesce("total_price", F.lit(0.0)).alias("total_price"),
        F.coalesce("deliveries", F.lit(0)).alias("deliveries"), "last.time_stamp", "last.address")
    path = scratch_path(spark, "order_overview")
    overview.write.parquet(path)
    return spark.read.parquet(path)


def unmatched_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, the item or delivery row still waiting after all input."""
    items, deliveries = ingest_feeds(spark, folder, "unmatched_order_rows")
    tagged = tagged_feeds(items, deliveries).withColumn("_seq", F.col("seq"))
    waiting = waiting_rows(tagged, ["order_id"], "seq", "side", "_seq")
    return waiting.select("order_id", "side", F.col("_seq").alias("seq"))
