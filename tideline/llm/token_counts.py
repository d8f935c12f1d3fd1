"""Token counts of documents that stay right under edits, without encoding anew.

A document keeps a segment tree over the token counts of its words.  An edit
encodes the words it touches, and those after them until the old word borders
hold again; then only the sums above the changed leaves are updated.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tideline.llm.bpe import PATTERN, VOCABULARY, Vocabulary, split_words
from tideline.llm.jobs import prepare_texts
from tideline.session import table

_SPLIT = regex.compile(PATTERN.removeprefix("(?U)"))


class CountTree:
    """Words of a text as leaves with their token counts, and sums above them."""

    def __init__(self, text: str, words: Sequence[str], counts: np.ndarray, count_words) -> None:
        self.text, self._count = text, count_words
        self.starts = np.concatenate(([0], np.cumsum([len(w) for w in words]))).astype(np.int64)
        self.size = 1 << max(0, len(words) - 1).bit_length()
        self.sums = np.zeros(2 * self.size, np.int64)
        self.sums[self.size:self.size + len(words)] = counts
        level = self.size
        while level > 1:
            level //= 2
            self.sums[level:2 * level] = self.sums[2 * level:4 * level].reshape(-1, 2).sum(axis=1)

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def edit(self, edits: Sequence[tuple[int, int, str]]) -> str:
        """Replace ``[start, stop)`` by a text for each edit; returns the new text.

        Edits are in order and do not overlap; places refer to the old text.
        The tree's total is that of the new text afterwards.  Apply all edits in
        one call: leaves keep their old places.
        """
        new, done, moved = [], 0, []
        shift = 0
        for start, stop, text in edits:
            new += [self.text[done:start], text]
            moved.append((start, stop, start + shift, start + shift + len(text)))
            shift += len(text) - (stop - start)
            done = stop
        whole = "".join([*new, self.text[done:]])
        at = 0
        while at < len(moved):
            start, _, begin, _ = moved[at]
            # A word can depend on the letter after it, so one that ends at the edit is split anew.
            first = max(0, int(np.searchsorted(self.starts[1:], start)))
            place = int(self.starts[min(first, len(self.starts) - 1)]) + begin - start
            words, last = [], len(self.starts) - 1
            for match in _SPLIT.finditer(whole, place):
                while at + 1 < len(moved) and moved[at + 1][2] <= match.end():
                    at += 1
                old = match.end() - moved[at][3] + moved[at][1]
                words.append(match[0])
                if match.end() > moved[at][3]:
                    border = int(np.searchsorted(self.starts, old))
                    if self.starts[border] == old:
                        last = border
                        break
            at += 1
            self._set(first, last, int(self._count(words).sum()) if words else 0)
        return whole

    def _set(self, first: int, last: int, count: int) -> None:
        """Give leaves ``first`` to ``last`` one common count and update the sums above."""
        first = min(first, self.size - 1)
        low, high = first + self.size, max(first + 1, last) + self.size
        self.sums[low:high] = 0
        self.sums[low] = count
        high -= 1
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[low:high + 1] = self.sums[2 * low:2 * high + 2].reshape(-1, 2).sum(axis=1)


def repeated_words(words: Sequence[str], keep: int = 2) -> list[tuple[int, int, str]]:
    """Edits that cut a word which follows itself more than ``keep`` times in a row."""
    edits, at, place = [], 0, 0
    while at < len(words):
        end = at + 1
        while end < len(words) and words[end] == words[at]:
            end += 1
        size = len(words[at])
        if end - at > keep:
            edits.append((place + keep * size, place + (end - at) * size, ""))
        place += (end - at) * size
        at = end
    return edits


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, find_edits=repeated_words) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_edits`` and ``n_tokens_edited``.

    ``find_edits`` gets the words of a text and returns its edits: character
    ranges of the text and what replaces them.  Null texts count as empty.
    Columns of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    added = ["n_tokens", "n_edits", "n_tokens_edited"]
    rest = docs.drop(*added, "_words")
    names = rest.columns

    def counts_of(words: pa.Array | Sequence[str]) -> np.ndarray:
        raw = words.cast(pa.binary()).to_pylist() if isinstance(words, pa.Array) else [w.encode() for w in words]
        sizes = np.array([len(w) for w in raw], np.int64)
        return shared.value.encode_words(np.frombuffer(b"".join(raw), np.uint8), sizes)[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("_words")
            coded = pc.dictionary_encode(lists.flatten())
            counts = counts_of(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
            at, out = 0, []
            for text, words in zip(batch.column("text").to_pylist(), lists.to_pylist(), strict=True):
                own = counts[at:at + len(words)]
                at += len(words)
                edits = find_edits(words)
                total = int(own.sum())
                edited = total
                if edits:
                    tree = CountTree(text, words, own, counts_of)
                    tree.edit(edits)
                    edited = tree.total
                out.append((total, len(edits), edited))
            columns = [pa.array([r[k] for r in out], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *columns], names=[*names, *added])

    schema = StructType([*rest.schema, *(StructField(n, LongType()) for n in added)])
    return rest.withColumn("_words", split_words(F.col("text"))).mapInArrow(run, schema)


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, before and after words repeated in a row are cut."""
    prepare_texts(spark)
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return count_tokens(table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
