"""Near-duplicate vectors: spherical k-means cells and blocked cosine products."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.graph import components
from tideline.llm.jobs import prepare_texts, stored
from tideline.session import table

#: Cosine from which two vectors are linked.
COSINE = 0.98
#: Vectors that k-means is fitted on, over all labels, and vectors per cell it aims at.
SAMPLE, CELL = 20_000, 4_000
#: Vectors of a cell that one task holds.
HELD = 1_000

_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])


def spherical_kmeans(units: np.ndarray, cells: int, steps: int = 12) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors by cosine."""
    centres = units[np.random.default_rng(0).choice(len(units), cells, replace=False)]
    for _ in range(steps):
        home = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, units)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 1e-12, sums / np.maximum(sizes, 1e-12), centres)
    return centres


def near_vectors(vectors: DataFrame, cosine: float = COSINE, cell: int = CELL, held: int = HELD) -> DataFrame:
    """Links and groups of the vectors of each label.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``.  Returns per row
    ``vec_id``, ``n_links`` (vectors of the same label at ``cosine`` or above),
    ``component_id`` (the smallest ``vec_id`` reachable over links) and
    ``kept``, true for that smallest one.  A row has no links if its vector or
    label is null, or if the vector is zero or holds a null, NaN or infinity.

    No link is lost at a border between cells: a vector also visits every cell
    whose border it is near enough to have a link across.
    """
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
              & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
              & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("embedding"))
    classes = stored(rows.where("embedding is not null").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")
    placed = stored(classes.mapInArrow(
        _placer(_centres(classes, cell), cosine),
        "first long, copies long, embedding array<double>, group string, home boolean"), "cells")
    blocks = placed.where("home").groupBy("group").agg(F.ceil(F.count("*") / held).cast("int").alias("blocks"))
    sized = placed.join(F.broadcast(blocks), "group")
    holding = sized.where("home").withColumn("block", F.pmod(F.hash("first"), F.col("blocks"))).withColumn("hold", F.lit(True))
    meeting = sized.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("hold", F.lit(False))
    found = stored(holding.unionByName(meeting).drop("blocks", "home").repartition("group", "block")
                   .sortWithinPartitions("group", "block", F.desc("hold"))
                   .mapInArrow(_comparer(cosine), "a long, b long, n long"), "links")
    roots = components(found.where("b is not null").select("a", "b")).select(F.col("id").alias("first"), "root")
    counts = found.where("b is null").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    result = classes.drop("copies").join(counts, "first").join(roots, "first", "left")
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("root", "first", "vec_id"))
    return rows.join(result, ["label", "embedding"], "left").select(
        "vec_id", (F.coalesce("n", F.lit(1)) - 1).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def _centres(classes: DataFrame, cell: int) -> dict[tuple[int, int], np.ndarray]:
    """k-means centres by label and vector length, from a bounded sample."""
    key = ["label", F.size("embedding").alias("length")]
    sizes = {(r[0], r[1]): r[2] for r in classes.groupBy(*key).count().collect()}
    share = min(1.0, SAMPLE / max(1, sum(sizes.values())))
    sample = defaultdict(list)
    for label, embedding in classes.select("label", "embedding").sample(share, seed=1).toLocalIterator():
        sample[label, len(embedding)].append(embedding)
    out = {}
    for own, vectors in sample.items():
        wanted = min(-(-sizes[own] // cell), -(-len(vectors) // 8))
        if wanted > 1:
            out[own] = spherical_kmeans(_units(vectors), wanted)
    return out


def _units(vectors: list) -> np.ndarray:
    wide = np.array(vectors, np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _placer(centres: dict[tuple[int, int], np.ndarray], cosine: float):
    """Unit vectors with the cell they belong to and the cells they visit."""
    reach = math.sqrt(1 - cosine * cosine) + 1e-9

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            groups = defaultdict(list)
            columns = [batch.column(c).to_pylist() for c in ("label", "embedding", "first", "copies")]
            for label, vector, first, copies in zip(*columns, strict=True):
                groups[label, len(vector)].append((vector, first, copies))
            for (label, length), members in groups.items():
                units = _units([m[0] for m in members])
                middle = centres.get((label, length), units[:1])
                near = units @ middle.T
                home = np.argmax(near, axis=1)
                between = np.linalg.norm(middle[home][:, None] - middle[None], axis=2)
                visits = near[np.arange(len(units)), home][:, None] - near <= reach * between + 1e-12
                for row, at in zip(*np.nonzero(visits), strict=True):
                    out.append((members[row][1], members[row][2], units[row], f"{label}/{length}/{at}", at == home[row]))
            first, copies, vectors, names, homes = zip(*out, strict=True) if out else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(first, pa.int64()), pa.array(copies, pa.int64()), pa.array(vectors, pa.list_(pa.float64())),
                 pa.array(names, pa.string()), pa.array([bool(h) for h in homes], pa.bool_())],
                names=["first", "copies", "embedding", "group", "home"])

    return run


def _comparer(cosine: float):
    """Counts and links of the held vectors of each block with all of their cell.

    A vector is linked to one held vector of each part that its links join, so
    links stay as few as vectors.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, units, part, counts = None, [], [], None, None

        def ended() -> list:
            return [(i, None, int(n)) for i, n in zip(ids, counts, strict=True)] if counts is not None else []

        for batch in batches:
            out: list[tuple] = []
            names = batch.column("group").to_pylist()
            keys = list(zip(names, batch.column("block").to_pylist(), batch.column("hold").to_pylist(), strict=True))
            firsts, copies = (batch.column(c).to_numpy() for c in ("first", "copies"))
            vectors = batch.column("embedding")
            start = 0
            while start < len(keys):
                stop = start + 1
                while stop < min(len(keys), start + 1000) and keys[stop] == keys[start]:
                    stop += 1
                if keys[start][:2] != task:
                    out += ended()
                    task, ids, units, part, counts = keys[start][:2], [], [], None, None
                chunk = np.array(vectors.slice(start, stop - start).to_pylist())
                if keys[start][2]:
                    ids += firsts[start:stop].tolist()
                    units.append(chunk)
                elif ids:
                    if counts is None:
                        units, part, counts = np.concatenate(units), np.arange(len(ids)), np.zeros(len(ids), np.int64)
                    linked = chunk @ units.T >= cosine
                    counts += copies[start:stop] @ linked
                    for row in np.flatnonzero(linked.sum(axis=1) > 1 - np.isin(firsts[start:stop], ids, invert=True)):
                        at = np.flatnonzero(linked[row])
                        parts, one = np.unique(part[at], return_index=True)
                        out += [(int(firsts[start + row]), ids[at[k]], None) for k in one]
                        part[np.isin(part, parts)] = parts[0]
                start = stop
            yield _found(out)
        yield _found(ended())

    return run


def _found(rows: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)], schema=_LINKS)


def near_vectors_query(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table within each label."""
    prepare_texts(spark)
    return near_vectors(table(spark, folder, "embeddings"))
