"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes.  Places where a token of each ends divide a
text into groups.  Most groups hold one token of each side with the same bytes,
and an array from the ids of one vocabulary to those of the other names them:
such groups are counted in a vector as long as the vocabulary.  Only the pairs of
the other groups are shuffled to be counted.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tideline.llm.jobs import lean, prepare_texts, stored
from tideline.llm.ranked import RankedVocabulary
from tideline.session import table

FIRST = "byte_bpe_50k.json"
SECOND = "piece_bpe_32k.model"
#: Bytes of text that a task encodes at once; a longer text goes alone.
TOGETHER = 1 << 20
#: Pairs that hold at least one in so many links; there can be no more of them.
COMMON = 1 << 18
#: Links that a task counts together before it passes sums on.
COUNTED = 4_000_000


class ByteLevelTokens:
    """A byte-level vocabulary in the format of the tokenizers library.

    If its merges stand in the order of their ids, tiktoken gives the same ids
    and is used, since it takes a third of the time.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.source = file.read()
        self._load()

    def _load(self) -> None:
        self.tokenizer = Tokenizer.from_str(self.source)
        # Strings of special tokens inside a text are text.
        self.tokenizer.encode_special_tokens = True
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
        self.pieces = [b""] * self.tokenizer.get_vocab_size()
        for token, number in self.tokenizer.get_vocab().items():
            known = all(x in letters for x in token)
            self.pieces[number] = bytes(letters[x] for x in token) if known else token.encode()
        self.ranked = self._ranked(json.loads(self.source))

    def _ranked(self, parts: dict) -> RankedVocabulary | None:
        model, split = parts["model"], parts["pre_tokenizer"]
        merged = ["".join(x.split(" ") if isinstance(x, str) else x) for x in model["merges"]]
        numbers = [model["vocab"][x] for x in merged]
        plain = split == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        if not plain or parts["normalizer"] or model.get("ignore_merges") or numbers != list(range(256, 256 + len(merged))):
            return None
        return RankedVocabulary({self.pieces[k]: k for k in range(256 + len(merged))})

    def __getstate__(self) -> str:
        return self.source

    def __setstate__(self, source: str) -> None:
        self.source = source
        self._load()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text with a space before it."""
        if self.ranked:
            return [self.ranked.encode(" " + x).astype(np.int64) for x in texts]
        found = self.tokenizer.encode_batch_fast([" " + x for x in texts], add_special_tokens=False)
        return [np.array(x.ids, np.int64) for x in found]


class SentencePieces:
    """A vocabulary in the format of the sentencepiece library, which adds the space itself."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as file:
            self.source = file.read()
        self._load()

    def _load(self) -> None:
        self.tokenizer = SentencePieceProcessor(model_proto=self.source)
        names = self.tokenizer.id_to_piece(list(range(self.tokenizer.get_piece_size())))
        self.pieces = [bytes([int(x[3:5], 16)]) if self.tokenizer.is_byte(k) else x.replace("▁", " ").encode()
                       for k, x in enumerate(names)]

    def __getstate__(self) -> bytes:
        return self.source

    def __setstate__(self, source: bytes) -> None:
        self.source = source
        self._load()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x, np.int64) for x in self.tokenizer.encode(texts, num_threads=1)]


def same_bytes(first: list[bytes], second: list[bytes]) -> np.ndarray:
    """For each piece of ``first``, the lowest number of an equal one in ``second``, or -1."""
    numbers: dict[bytes, int] = {}
    for number, piece in enumerate(second):
        numbers.setdefault(piece, number)
    return np.array([numbers.get(x, -1) for x in first], np.int64)


@dataclass
class PairCounts:
    """Counts of some pairs of ids, and the highest count that each second id has."""

    codes: np.ndarray
    counts: np.ndarray
    highest: np.ndarray

    def find(self, codes: np.ndarray) -> np.ndarray:
        """The count of each pair; 0 for those not held."""
        if not len(self.codes):
            return np.zeros(len(codes), np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.counts[at], 0)


_ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
            "plain array<int>, odd_a array<int>, odd_b array<int>")


def align(docs: DataFrame, first, second) -> DataFrame:
    """The token groups of every text, under the tokenizers ``first`` (a) and ``second`` (b).

    ``docs`` needs ``doc_id`` and ``text``.  Returns one row per row of
    ``docs``: ``doc_id``; ``n_a`` and ``n_b``, tokens of each side; ``n_groups``;
    ``n_links``, pairs of tokens that share bytes; ``groups_sha256``, the digest of the
    groups written as ``a1,a2|b1;a3|b2,b3``; ``plain``, the first ids of groups
    of two tokens with the same bytes; and ``odd_a`` and ``odd_b``, the linked
    ids of all other groups.  A text that is null or empty, or that a tokenizer
    does not give back byte by byte, has no tokens and an empty digest.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, second))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        aligner = _Aligner(*shared.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            start = held = 0
            for stop, text in enumerate(texts):
                if held and held + len(text or "") > TOGETHER:
                    yield aligner.rows(batch.column("doc_id").slice(start, stop - start), texts[start:stop])
                    start, held = stop, 0
                held += len(text or "")
            if texts:
                yield aligner.rows(batch.column("doc_id").slice(start), texts[start:])

    return docs.select("doc_id", "text").mapInArrow(lean(run), _ALIGNED)


class _Aligner:
    def __init__(self, first, second) -> None:
        self.first, self.second = first, second
        self.pieces = [pa.array(t.pieces, pa.binary()) for t in (first, second)]
        self.sizes = [np.array([len(x) for x in t.pieces], np.int64) for t in (first, second)]
        self.same = same_bytes(first.pieces, second.pieces)
        # Every id as text, with what may follow it.
        count = len(first.pieces), len(second.pieces)
        self.names = pa.array([b"%d%b" % (k, end) for n, ends in zip(count, ((b",", b"|"), (b",", b";")), strict=True)
                               for end in ends for k in range(n)], pa.binary())

    def rows(self, docs: pa.Array, texts: list[str | None]) -> pa.RecordBatch:
        texts = [x or "" for x in texts]
        a, b = self.first.encode(texts), self.second.encode(texts)
        for k, text in enumerate(texts):
            if not (text and self._exact(text, a[k], 0) and self._exact(text, b[k], 1)):
                a[k] = b[k] = np.empty(0, np.int64)
        n_a, n_b = (np.array([len(x) for x in side], np.int64) for side in (a, b))
        a, b = np.concatenate(a), np.concatenate(b)
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        ends = np.sort(np.concatenate((end_a, end_b)), kind="stable")
        twice = np.concatenate((ends[1:] == ends[:-1], [False] * bool(len(ends))))
        common, ends = ends[twice], ends[~twice]
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        doc_ends = np.concatenate(([0], end_a))[np.cumsum(n_a)]
        n_groups = np.diff(np.searchsorted(common, doc_ends, "right"), prepend=0)

        # Every stretch between two token ends lies in one token of each side: a link.
        link_a, link_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        in_group = np.searchsorted(common, ends)
        alone = np.bincount(in_group, minlength=len(common))[in_group] == 1
        id_a, id_b = a[link_a], b[link_b]
        plain = alone & (self.same[id_a] == id_b)
        link_ends = np.searchsorted(ends, doc_ends, "right")

        def lists(values: np.ndarray, chosen: np.ndarray) -> pa.ListArray:
            edges = np.concatenate(([0], np.cumsum(chosen)))[np.concatenate(([0], link_ends))]
            return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values[chosen], pa.int32()))

        return pa.RecordBatch.from_arrays([
            docs, pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(np.diff(link_ends, prepend=0)),
            pa.array(self._written(a, b, group_a, group_b, n_a + n_b), pa.string()),
            lists(id_a, plain), lists(id_a, ~plain), lists(id_b, ~plain),
        ], names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "plain", "odd_a", "odd_b"])

    def _exact(self, text: str, ids: np.ndarray, side: int) -> bool:
        """Whether the pieces of ``ids`` are the text after a space."""
        raw = b" " + text.encode()
        if int(self.sizes[side][ids].sum()) != len(raw):
            return False
        joined = self.pieces[side].take(pa.array(ids)).buffers()[2]
        return joined.slice(0, len(raw)).equals(pa.py_buffer(raw))

    def _written(self, a, b, group_a, group_b, counts) -> list[str]:
        """Digests of the groups of each text: ids of both sides in one sequence, cut by text."""
        place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
        names = np.empty(len(a) + len(b), np.int64)
        names[place_a] = a + len(self.sizes[0]) * last_a
        names[place_b] = b + len(self.sizes[1]) * last_b + 2 * len(self.sizes[0])
        written = self.names.take(pa.array(names))
        edges = np.concatenate(([0], np.cumsum(pc.binary_length(written).to_numpy(zero_copy_only=False))))
        data = memoryview(written.buffers()[2]) if len(names) else b""
        ends = edges[np.concatenate(([0], np.cumsum(counts)))]
        return [hashlib.sha256(data[x:y - 1]).hexdigest() if y > x else ""
                for x, y in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]


def pair_counts(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """How many links hold each pair of ids: ``a``, ``b``, ``n``.  ``same`` as by :func:`same_bytes`."""
    shared = aligned.sparkSession.sparkContext.broadcast(same)

    def rows(codes: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(codes), 50_000):
            part = codes[at:at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array((part >> 32).astype(np.int32)), pa.array(
                (part & 0xFFFFFFFF).astype(np.int32)), pa.array(counts[at:at + 50_000])], names=["a", "b", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(shared.value), np.int64)
        codes, held = [], 0
        for batch in batches:
            vector += np.bincount(batch.column("plain").flatten().to_numpy(), minlength=len(vector))
            codes.append(_codes(batch))
            held += len(codes[-1])
            if held >= COUNTED:
                yield from rows(*np.unique(np.concatenate(codes), return_counts=True))
                codes, held = [], 0
        if codes:
            yield from rows(*np.unique(np.concatenate(codes), return_counts=True))
        seen = np.flatnonzero(vector)
        yield from rows(seen << 32 | shared.value[seen], vector[seen])

    counted = aligned.select("plain", "odd_a", "odd_b").mapInArrow(run, "a int, b int, n long")
    return counted.groupBy("a", "b").agg(F.sum("n").alias("n"))


def _codes(batch: pa.RecordBatch) -> np.ndarray:
    a, b = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("odd_a", "odd_b"))
    return a << 32 | b


def link_totals(docs: DataFrame, first, second, common: int = COMMON) -> DataFrame:
    """:func:`align` for every row of ``docs``, with what the corpus says of its links.

    Adds ``n_best``, the links whose pair is the most frequent one of its second
    id (ties included), and ``count_sum``, the counts of all its links added up.

    Pairs with at least one in ``common`` links, and those of equal bytes, are
    looked up in an array that the tasks hold; its size does not grow with the
    corpus.  The links of rarer pairs are joined, so no key of that join is hot.
    """
    same = same_bytes(first.pieces, second.pieces)
    aligned = stored(align(docs, first, second).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = stored(pair_counts(aligned, same), "pair-counts")

    top = counts.groupBy("b").agg(F.max("n").alias("n")).toArrow()
    highest = np.zeros(len(second.pieces), np.int64)
    highest[top.column("b").to_numpy()] = top.column("n").to_numpy()
    links = counts.agg(F.sum("n")).first()[0] or 0
    equal = docs.sparkSession.createDataFrame([(int(a), int(same[a])) for a in np.flatnonzero(same >= 0)], "a int, b int")
    frequent = F.col("n") * common >= links
    held = counts.where(frequent).union(counts.where(~frequent).join(equal, ["a", "b"], "left_semi")).toArrow()
    codes = held.column("a").to_numpy().astype(np.int64) << 32 | held.column("b").to_numpy()
    order = np.argsort(codes)
    known = PairCounts(codes[order], held.column("n").to_numpy()[order], highest)

    looked_up = stored(_looked_up(aligned, known, same), "link-counts")
    rare = looked_up.where(F.size("rare_a") > 0).select("row", F.explode(F.arrays_zip("rare_a", "rare_b")).alias("p"))
    rare = rare.select("row", F.col("p.rare_a").alias("a"), F.col("p.rare_b").alias("b"))
    best = docs.sparkSession.createDataFrame([(k, int(n)) for k, n in enumerate(highest) if n], "b int, highest long")
    joined = rare.join(counts.where(~frequent), ["a", "b"]).join(F.broadcast(best), "b")
    added = joined.groupBy("row").agg(F.count_if(F.col("n") == F.col("highest")).alias("more_best"), F.sum("n").alias("more_sum"))
    return looked_up.join(added, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"))


def _looked_up(aligned: DataFrame, known: PairCounts, same: np.ndarray) -> DataFrame:
    """Sums over the links with known counts; the pairs of the others stay as ``rare_a`` and ``rare_b``."""
    shared = aligned.sparkSession.sparkContext.broadcast((known, same))
    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, same = shared.value
        ids = np.arange(len(same), dtype=np.int64)
        plain_counts = known.find(ids << 32 | np.maximum(same, 0))
        plain_best = plain_counts == known.highest[np.maximum(same, 0)]
        for batch in batches:
            plain, codes = batch.column("plain").flatten().to_numpy(), _codes(batch)
            counts = known.find(codes)
            ends = [np.cumsum(pc.list_value_length(batch.column(c)).to_numpy()) for c in ("plain", "odd_a")]

            def summed(values: np.ndarray, stops: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(values)))[stops], prepend=0)

            odd_best = (counts == known.highest[codes & 0xFFFFFFFF]) & (counts > 0)
            rare = counts == 0
            edges = pa.array(np.concatenate(([0], np.cumsum(rare)))[np.concatenate(([0], ends[1]))], pa.int32())
            rare_codes = codes[rare]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in kept),
                pa.array(summed(plain_best[plain], ends[0]) + summed(odd_best, ends[1])),
                pa.array(summed(plain_counts[plain], ends[0]) + summed(counts, ends[1])),
                pa.ListArray.from_arrays(edges, pa.array(rare_codes >> 32, pa.int32())),
                pa.ListArray.from_arrays(edges, pa.array(rare_codes & 0xFFFFFFFF, pa.int32())),
            ], names=[*kept, "n_best", "count_sum", "rare_a", "rare_b"])

    return aligned.select(*kept, "plain", "odd_a", "odd_b").mapInArrow(
        run, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
             "n_best long, count_sum long, rare_a array<int>, rare_b array<int>")


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token groups and links of every document under two public vocabularies."""
    prepare_texts(spark)
    tokenizers = os.environ["TOKENIZER_DIR"]
    first, second = ByteLevelTokens(os.path.join(tokenizers, FIRST)), SentencePieces(os.path.join(tokenizers, SECOND))
    return link_totals(table(spark, folder, "documents"), first, second)
