"""Pack token ids of documents into sequences of one length for training."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tideline.llm.bpe import VOCABULARY
from tideline.llm.ranked import RankedVocabulary
from tideline.llm.jobs import prepare_texts
from tideline.session import table

#: Ids in a packed sequence.
LENGTH = 2048
#: Ids that a task packs together; more would fill the last sequences better.
TOGETHER = 2_000_000

_PACKED = ("tokens binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
           "doc_ids array<long>, doc_offsets array<int>")


class Capacities:
    """A segment tree over free room: finds the open sequence that a piece fits best."""

    def __init__(self, length: int) -> None:
        self.size = 1 << length.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """The sequence with the least room of ``needed`` or more, and that room."""
        at = needed + self.size
        while not self.count[at]:
            while at & 1:  # a right child: nothing larger below this parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.size
        self._change(room, -1)
        return self.open[room].pop(), room

    def _change(self, room: int, by: int) -> None:
        at = room + self.size
        while at:
            self.count[at] += by
            at >>= 1


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Numbers of the pieces in each sequence: largest first, each where it fits best."""
    rooms, out = Capacities(length), []
    for piece in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        found = rooms.take(sizes[piece])
        if found is None:
            found = len(out), length
            out.append([])
        sequence, room = found
        out[sequence].append(piece)
        if room > sizes[piece]:
            rooms.add(room - sizes[piece], sequence)
    return out


class Packer:
    """Collects the ids of documents and gives them back as packed sequences."""

    def __init__(self, length: int, pad: int, together: int) -> None:
        self.length, self.pad, self.together = length, pad, together
        self.pieces: list[tuple[int, int, np.ndarray]] = []
        self.held = 0

    def add(self, doc: int, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.pieces += [(doc, at, ids[at:at + self.length].copy()) for at in range(0, len(ids), self.length)]
        self.held += len(ids)
        if self.held >= self.together:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        yield from _sequences(self.pieces, self.length, self.pad)
        self.pieces, self.held = [], 0


def pack(encoded: DataFrame, length: int = LENGTH, pad: int = 0, together: int = TOGETHER) -> DataFrame:
    """Sequences of ``length`` ids from the ``token_ids`` of each ``doc_id``.

    A document longer than a sequence is cut into pieces; every id ends up in
    one sequence, and ``doc_ids`` and ``doc_offsets`` say where each piece came
    from.  ``tokens`` holds little-endian 32-bit ids, filled up with ``pad``
    after ``n_tokens``.  ``cu_seqlens`` are cumulative piece lengths from 0, and
    ``position_resets`` the places where positions start again at 0.  Documents
    without ids are in no sequence.  An empty table gives none.  A null
    ``doc_id`` stays null in ``doc_ids``, and rows that repeat one are packed each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, pad, together)
        for batch in batches:
            docs, lists = batch.column("doc_id").to_pylist(), batch.column("token_ids")
            values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            for row, doc in enumerate(docs):
                yield from packer.add(doc, values[offsets[row]:offsets[row + 1]])
        yield from packer.rest()

    return encoded.select("doc_id", "token_ids").mapInArrow(run, _PACKED)


def pack_texts(docs: DataFrame, vocabulary: RankedVocabulary, length: int = LENGTH, pad: int = 0,
               together: int = TOGETHER) -> DataFrame:
    """:func:`pack` for the ids of whole texts, encoded and packed in one pass.

    ``docs`` needs ``doc_id`` and ``text``; null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, pad, together)
        for batch in batches:
            for doc, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                yield from packer.add(doc.as_py(), shared.value.encode(text.as_py() or ""))
        yield from packer.rest()

    return docs.select("doc_id", "text").mapInArrow(run, _PACKED)


def _sequences(pieces: list, length: int, pad: int) -> Iterator[pa.RecordBatch]:
    packed = best_fit([len(p[2]) for p in pieces], length)
    for start in range(0, len(packed), 500):
        part = packed[start:start + 500]
        matrix = np.full((len(part), length), pad, "<i4")
        ends = []
        for row, members in zip(matrix, part, strict=True):
            edges = np.cumsum([0, *(len(pieces[k][2]) for k in members)])
            row[:edges[-1]] = np.concatenate([pieces[k][2] for k in members])
            ends.append(edges)
        yield pa.RecordBatch.from_arrays([
            pa.array([row.tobytes() for row in matrix], pa.binary()),
            pa.array([e[-1] for e in ends], pa.int32()),
            pa.array(ends, pa.list_(pa.int32())),
            pa.array([e[:-1] for e in ends], pa.list_(pa.int32())),
            pa.array([[pieces[k][0] for k in m] for m in part], pa.list_(pa.int64())),
            pa.array([[pieces[k][1] for k in m] for m in part], pa.list_(pa.int32())),
        ], names=["tokens", "n_tokens", "cu_seqlens", "position_resets", "doc_ids", "doc_offsets"])


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table as packed training sequences."""
    prepare_texts(spark)
    vocabulary = RankedVocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pack_texts(table(spark, folder, "documents"), vocabulary)
