"""Move as few bytes as possible between shards to reach new capacities.

Only sizes per shard and block reach the driver.  A minimum-cost flow over the
shards says how many bytes go from which shard to which; documents follow by
their place in a fixed order inside their old shard.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.jobs import prepare_texts, stored
from tideline.session import table

#: Parts that one size class of one old shard is summed in.
PARTS = 32


def transfers(old: Sequence[int], new: Sequence[int], costs: Sequence[Sequence[int]] | None = None) -> list[list[int]]:
    """Bytes to send from each old shard to each new one at the lowest cost.

    ``costs`` is the price of a byte for each way; by default it is free to stay
    in the shard of the same number and costs 1 to move.  Successive cheapest
    paths give the minimum; both sides must have equal sums.
    """
    if sum(old) != sum(new):
        raise ValueError("old and new sizes differ in their sums")
    rows, columns = len(old), len(new)
    price = costs or [[int(i != j) for j in range(columns)] for i in range(rows)]
    flow = [[0] * columns for _ in old]
    supply, demand = list(old), list(new)
    level = [0] * (rows + columns)  # keeps reduced prices non-negative
    while any(supply):
        far = [0 if i < rows and supply[i] else float("inf") for i in range(rows + columns)]
        came: dict[int, int] = {}
        queue = [(0, i) for i in range(rows) if supply[i]]
        while queue:
            distance, at = heapq.heappop(queue)
            if distance > far[at]:
                continue
            if at < rows:
                steps = [(rows + j, price[at][j]) for j in range(columns)]
            else:
                steps = [(i, -price[i][at - rows]) for i in range(rows) if flow[i][at - rows]]
            for to, cost in steps:
                reached = distance + cost + level[at] - level[to]
                if reached < far[to]:
                    far[to], came[to] = reached, at
                    heapq.heappush(queue, (reached, to))
        end = min((rows + j for j in range(columns) if demand[j]), key=lambda k: far[k])
        level = [x + min(f, far[end]) for x, f in zip(level, far, strict=True)]
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        ways = list(zip(path[1:], path, strict=False))
        amount = min(supply[path[-1]], demand[end - rows],
                     *(flow[to][at - rows] for at, to in ways if at >= rows))
        for at, to in ways:
            if at < rows:
                flow[at][to - rows] += amount
            else:
                flow[to][at - rows] -= amount
        supply[path[-1]] -= amount
        demand[end - rows] -= amount
    return flow


def even(total: int, shards: int) -> list[int]:
    """Capacities that differ by one at most."""
    return [total // shards + (k < total % shards) for k in range(shards)]


def reshard(docs: DataFrame, shards: int, old: str = "old_shard", size: str = "size",
            costs: Sequence[Sequence[int]] | None = None) -> DataFrame:
    """``docs`` with ``shard``, where every shard gets an equal share of the bytes.

    ``old`` holds shard numbers from 0; null counts as 0.  Inside an old shard
    the largest documents come first and stay, so that small ones lie where a
    share ends.  A shard misses its share by no more than the documents at the
    ends of its parts.
    """
    placed = docs.withColumns({
        "_old": F.coalesce(F.col(old), F.lit(0)).cast("int"),
        "_class": F.ceil(F.log2(F.col(size).cast("double")) * 4).cast("int"),
        "_part": F.pmod(F.xxhash64("doc_id", size), F.lit(PARTS)).cast("int")})
    key = ["_old", "_class", "_part"]
    blocks = sorted(placed.groupBy(*key).agg(F.sum(size)).collect(), key=lambda b: (b[0], -b[1], b[2]))
    totals = [0] * (1 + max((b[0] for b in blocks), default=0))
    starts = []
    for shard, kind, part, amount in blocks:
        starts.append((shard, kind, part, totals[shard]))
        totals[shard] += amount
    parts = []
    for shard, row in enumerate(transfers(totals, even(sum(totals), shards), costs)):
        done = 0
        # What stays is the beginning, where the largest documents lie.
        for to in sorted((j for j, n in enumerate(row) if n), key=lambda j: j != shard):
            parts.append((shard, done, to))
            done += row[to]
    spark = docs.sparkSession
    offsets = spark.createDataFrame(starts, "_old int, _class int, _part int, _start long")
    ways = (spark.createDataFrame(parts, "_old int, at long, shard int").groupBy("_old")
            .agg(F.sort_array(F.collect_list(F.struct("at", "shard"))).alias("_ways")))
    before = F.sum(size).over(_window(key, F.desc(size), "doc_id")) - F.col(size)
    middle = F.col("_start") + F.col("_before") + F.col(size) / 2
    target = F.element_at(F.filter("_ways", lambda w: w["at"] <= middle), -1)["shard"]
    return (placed.join(F.broadcast(offsets), key).withColumn("_before", before).join(F.broadcast(ways), "_old")
            .withColumn("shard", target).drop(*key, "_start", "_before", "_ways"))


def number_slots(docs: DataFrame, shard: str = "shard") -> DataFrame:
    """``docs`` with ``slot``, a number from 0 without gaps inside each shard."""
    placed = docs.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(8 * PARTS)).cast("int"))
    counts = sorted(placed.groupBy(shard, "_part").count().collect())
    starts, total, last = [], 0, None
    for own, part, count in counts:
        total = total if own == last else 0
        starts.append((own, part, total))
        total, last = total + count, own
    offsets = docs.sparkSession.createDataFrame(starts, f"{shard} int, _part int, _start long")
    return (placed.join(F.broadcast(offsets), [shard, "_part"])
            .withColumn("slot", F.col("_start") + F.row_number().over(_window([shard, "_part"], "doc_id")) - 1)
            .drop("_part", "_start"))


def _window(keys: list[str], *order: Column | str):
    from pyspark.sql import Window

    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rewrite_shards(docs: DataFrame, path: str) -> list[int]:
    """Write the files of the shards that gain or lose documents; returns their numbers.

    ``docs`` has ``old_shard`` and ``shard`` on each row, as ``reshard`` leaves
    them, so ids may be null or repeated.  Each shard written is a folder
    ``shard=<n>`` below ``path``; the files of all others stay valid.
    """
    # Documents that tie in size and id could be dealt otherwise when computed again.
    placed = stored(docs, "placed")
    moved = placed.where("old_shard is distinct from shard")
    changed = sorted(r[0] for r in moved.select(F.explode(F.array("old_shard", "shard")).alias("s"))
                     .where("s is not null").distinct().collect())
    kept = placed.where(F.col("shard").isin(changed)).drop("old_shard")
    kept.write.partitionBy("shard").parquet(os.path.join(path, ""), mode="errorifexists")
    return changed


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Put all documents into ``shards`` of nearly equal bytes, starting from shards by source.

    The size of a document is its text in UTF-8 plus 1; a null text has no
    bytes.  A second pass evens out what whole documents left over in the
    first; it moves only a few small ones.  Documents with equal texts are not
    kept together, since one large group could not fit a shard.
    """
    raw = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    sized = stored(docs.select(
        "doc_id", (F.length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(shards)).cast("int").alias("old_shard")),
        "sizes")
    first = stored(reshard(sized, shards).withColumnRenamed("shard", "near"), "shards")
    return number_slots(stored(reshard(first, shards, "near").drop("near"), "shards"))


def balanced_shards_query(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table in 16 shards of nearly equal bytes."""
    prepare_texts(spark)
    return balanced_shards(table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard")
