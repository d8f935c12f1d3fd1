"""Connected components of a link table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.jobs import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has two columns ``a`` and ``b`` of one type; direction, repeats
    and links of an id with itself do not matter.  Returns ``id`` and ``root``,
    one row per id that is linked with another and is not itself the smallest
    of its component.

    Each pass hangs every id under the smallest of its neighbours, first the
    larger neighbours and then the smaller ones.  Passes repeat until nothing
    changes, which takes about the logarithm of the longest chain of links.
    Minima are partial aggregates and joins may be split by Spark, so an id
    with very many links does not end in one task.
    """
    spark: SparkSession = links.sparkSession
    edges = stored(_down(links), "links")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = _down(larger)
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
        )).alias("e")).select("e.*")
        edges = stored(_down(smaller), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now


def _down(links: DataFrame) -> DataFrame:
    """Distinct links, each from the larger id to the smaller."""
    return links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
