"""Near-duplicate documents: sketches, banding and exact verification.

Documents are linked when their sets of five-word shingles overlap in at least
the given percentage of their union.  The steps:

1. Every document gets a similarity sketch of 128 coordinates
   (:func:`~tideline.llm.shingles.fast_sketch`).  Documents with equal sets
   form a class and go on as one.
2. The sketch is cut into 32 bands of 4 coordinates.  Two documents at 75 %
   overlap share a band with a probability of 0.999995.
3. Within a band's bucket, sketches are compared.  Documents whose sketches
   agree in 56 % of the coordinates may be linked, and fall in one group.  A
   true link at 75 % fails this once in several million times.
4. Inside each group, the full shingle sets decide.  A group of any size is
   handled in bounded tasks (see :func:`_verified`).

No step writes all pairs of a group: every comparison task writes at most one
link for each document and for each pair of parts that the link joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tideline.llm.graph import components
from tideline.llm.shingles import BINS, fast_sketch, mix, shingle_set, similar
from tideline.llm.jobs import lean, prepare_texts, stored
from tideline.session import table

#: Coordinates in a band.
BAND = 4
#: Share of equal coordinates from which two sketches may belong to a link.
#: At 75 % overlap the share has a mean of 0.75 and a deviation of 0.038.
MAY_LINK = 0.56
#: Documents that one comparison task holds in memory.
HELD = 1000

_SKETCH = "id long, n_shingles long, content binary, bands array<long>, bins binary"
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def near_duplicates(docs: DataFrame, percent: int = 75, held: int = HELD) -> DataFrame:
    """The group of near-duplicates of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    for each row ``doc_id``, ``n_shingles`` (size of its set), ``component_id``
    (the smallest ``doc_id`` reachable over links, its own included) and
    ``kept``, true for that smallest one.

    A text without words, or a null text, has an empty set and no links.  A
    text under five words is a single shingle.  A row without ``doc_id`` cannot
    be named by others: it stays alone, with a null ``component_id``, and is
    kept.  Rows that repeat a ``doc_id`` count as one document.
    """
    rows = stored(docs.select(F.col("doc_id").alias("id"), "text").mapInArrow(lean(_sketched), _SKETCH), "sketches")
    named = rows.where("id is not null and n_shingles > 0")
    classes = named.groupBy("content").agg(F.min("id").alias("first"))
    firsts = named.join(classes, "content").where("id = first").select("id", "bands", "bins")
    groups = stored(_groups(firsts, held), "groups")
    links = _verified(docs, groups, percent, held)
    roots = components(links).select(F.col("id").alias("first"), "root")
    found = rows.select("id", "n_shingles", "content").join(classes, "content", "left").join(roots, "first", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("root", "first")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        (F.col("id").isNull() | (component == F.col("id"))).alias("kept"))


def near_duplicates_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table, at 75 % overlap."""
    prepare_texts(spark)
    return near_duplicates(table(spark, folder, "documents"))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` without the documents whose group has one with a smaller id."""
    gone = near_duplicates(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, contents, bands, bins = [], [], [], []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            items = shingle_set(text)
            sizes.append(len(items))
            contents.append(xxh3_128_digest(items.tobytes()))
            if not len(items):
                bands.append([])
                bins.append(b"")
                continue
            sketch = fast_sketch(items)
            keys = np.arange(BINS // BAND, dtype=np.uint64)
            for column in sketch.reshape(-1, BAND).T:
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
            bands.append(keys.view(np.int64))
            bins.append(sketch.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(bins, pa.binary())],
            names=["id", "n_shingles", "content", "bands", "bins"])


def _groups(firsts: DataFrame, held: int) -> DataFrame:
    """``id`` and ``group`` of the documents that may have links.

    A group is closed: no link leaves it.  In a bucket beyond ``held``
    documents, all of them join the group of the smallest without a comparison.
    """
    banded = firsts.select("id", F.explode("bands").alias("band"))
    busy = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("id").alias("low")).where("n > 1")
    shared = banded.join(busy, "band")
    large = shared.where(F.col("n") > held).select(F.col("id").alias("a"), F.col("low").alias("b"))
    small = (shared.where(F.col("n") <= held).select("id", "band").join(firsts.select("id", "bins"), "id")
             .repartition("band").sortWithinPartitions("band").mapInArrow(lean(_alike), "a long, b long"))
    roots = components(large.union(small))
    return roots.select("id", F.col("root").alias("group")).union(
        roots.select(F.col("root").alias("id"), F.col("root").alias("group")).distinct())


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the documents of each bucket whose sketches are alike."""
    band, held = None, None
    for batch in batches:
        out = []
        for key, doc, bins in zip(*(batch.column(c).to_pylist() for c in ("band", "id", "bins")), strict=True):
            if key != band:
                band, held = key, _Held()
            held.meet(doc, np.frombuffer(bins, np.uint8), None, out, True)
        yield _links(out)


class _Held:
    """Documents of one task, with the parts that the links found so far join."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.sets: list[np.ndarray | None] = []
        self.bins = np.empty((16, BINS), np.uint8)
        self.part = np.empty(16, np.int64)

    def meet(self, doc: int, bins: np.ndarray, close, out: list, hold: bool) -> None:
        """Link ``doc`` with one held document of each part it belongs to.

        ``close`` confirms a link with the held document at a position; None
        takes sketches that are alike as enough.
        """
        count = len(self.ids)
        part = self.part[:count]
        same = np.count_nonzero(self.bins[:count] == bins, axis=1)
        own = -1
        for at in np.flatnonzero(same >= MAY_LINK * BINS):
            if part[at] == own or close is not None and not close(self.sets[at]):
                continue
            if doc != self.ids[at]:
                out.append((doc, self.ids[at]))
            if own < 0:
                own = int(part[at])
            else:
                part[part == part[at]] = own
        if hold:
            if count == len(self.part):
                self.bins = np.concatenate((self.bins, np.empty_like(self.bins)))
                self.part = np.concatenate((self.part, np.empty_like(self.part)))
            self.ids.append(doc)
            self.bins[count] = bins
            self.part[count] = count if own < 0 else own


def _links(found: list) -> pa.RecordBatch:
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], schema=_LINKS)


def _verified(docs: DataFrame, groups: DataFrame, percent: int, held: int) -> DataFrame:
    """Links confirmed on full shingle sets that connect all linked documents.

    A group of up to ``held`` documents is one task.  In a larger group, all
    documents first meet the group's smallest one, over several tasks.  Only
    those it does not link are then held, in blocks, against the whole group.
    """
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(groups.select("id"), "id", "left_semi")
    sets = stored(texts.mapInArrow(lean(_as_sets), "id long, items binary"), "shingles")
    sized = groups.join(groups.groupBy("group").agg(F.count("*").alias("n")), "group")
    large = stored(sized.where(F.col("n") > held)
                   .withColumn("blocks", F.ceil(F.col("n") / held).cast("int"))
                   .withColumn("block", F.pmod(F.hash("id"), F.col("blocks"))), "large-groups")

    first = large.where("id = group").select("group", "id", F.lit(0).alias("row"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("hold"))
    others = large.where("id != group").select("group", "id", F.lit(0).alias("row"), "block", F.lit(False).alias("hold"))
    by_first = stored(_confirm(first.union(others), sets, percent), "links")

    apart = large.join(by_first.select(F.col("a").alias("id")), "id", "left_anti").where("id != group")
    rows = apart.groupBy("group").agg(F.ceil(F.count("*") / held).cast("int").alias("rows"))
    apart = apart.join(rows, "group").select(
        "group", "id", F.pmod(F.hash("id"), F.col("rows")).alias("row"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("hold"))
    against = large.join(rows, "group").select(
        "group", "id", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), "block", F.lit(False).alias("hold"))
    small = sized.where(F.col("n") <= held).select(
        "group", "id", F.lit(0).alias("row"), F.lit(0).alias("block"), F.lit(True).alias("hold"))
    return by_first.union(_confirm(small.union(apart).union(against), sets, percent))


def _as_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = [shingle_set(x).tobytes() for x in batch.column("text").cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(items, pa.binary())], names=["id", "items"])


def _confirm(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within each (group, row, block): held documents come first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, held = None, None
        for batch in batches:
            out = []
            columns = [batch.column(c).to_pylist() for c in ("group", "row", "block", "id", "hold", "items")]
            for *key, doc, hold, raw in zip(*columns, strict=True):
                if key != task:
                    task, held = key, _Held()
                items = np.frombuffer(raw, np.uint64)
                if not len(items):
                    continue
                bins = fast_sketch(items).astype(np.uint8)
                held.meet(doc, bins, lambda other, own=items: similar(own, other, percent), out, hold)
                if hold:
                    held.sets.append(items)
            yield _links(out)

    keys = ["group", "row", "block"]
    return (members.join(sets, "id").repartition(*keys)
            .sortWithinPartitions(*keys, F.desc("hold")).mapInArrow(lean(run), "a long, b long"))
