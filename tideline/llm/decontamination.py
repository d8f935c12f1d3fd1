"""Find and cut benchmark passages in training text with an FM-index per shard.

Every task indexes its own documents, about a million words at a time, and
searches all benchmark windows in that index, so no text is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.jobs import lean, prepare_texts
from tideline.session import table

#: Words in a benchmark window.
WINDOW = 10
#: Words that one index holds; a longer document is indexed whole.
SHARD_WORDS = 1_000_000
#: Windows searched in one pass over the documents, which bounds the broadcast.
PASS_WINDOWS = 500_000
#: Every so many words, the index stores a position.
STEP = 8

#: Digits, letters and all bytes above ASCII are parts of words; A to Z are
#: lower-cased; the rest separates.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
               for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_WORDS).split()


class Phrases:
    """Distinct benchmark windows as word numbers, with the items that hold them.

    Word 0 stands for every word that no window has.
    """

    def __init__(self, found: dict[tuple[bytes, ...], set[int]]) -> None:
        self.items = [sorted(x) for x in found.values()]
        self.vocabulary: dict[bytes, int] = {}
        number = self.vocabulary.setdefault
        self.sizes = np.array([len(x) for x in found], np.int64)
        self.ids = np.zeros((len(found), WINDOW), np.int64)
        for row, phrase in zip(self.ids, found, strict=True):
            row[:len(phrase)] = [number(w, len(self.vocabulary) + 1) for w in phrase]


def benchmark_passes(benchmark: DataFrame, limit: int = PASS_WINDOWS) -> Iterator[Phrases]:
    """The windows of all items, at most ``limit`` and one item's more at a time."""
    found: dict[tuple[bytes, ...], set[int]] = {}
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        item_words = words(text.encode() if text else None)
        for at in range(max(1, len(item_words) - WINDOW + 1) if item_words else 0):
            holders = found.setdefault(tuple(item_words[at:at + WINDOW]), set())
            if item is not None:
                holders.add(item)
        if len(found) >= limit:
            yield Phrases(found)
            found = {}
    if found:
        yield Phrases(found)


class FmIndex:
    """Backward search and position lookup over a sequence of word numbers.

    ``text`` consists of runs of positive numbers, each followed by one 0.
    """

    def __init__(self, text: np.ndarray, symbols: int) -> None:
        size = len(text)
        order = self._suffixes(text)
        last = text[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))))
        # One level per bit: how many ones come before each place.
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for shift in reversed(range(max(1, int(symbols - 1).bit_length()))):
            bit = (last >> shift) & 1
            ones = np.concatenate(([0], np.cumsum(bit))).astype(np.int32)
            self.levels.append((shift, ones, size - int(ones[-1])))
            last = np.concatenate((last[bit == 0], last[bit == 1]))
        # A run's first word is always stored, so no walk leaves its run.
        starts = np.concatenate(([True], text[:-1] == 0))
        stored = (starts | (np.arange(size) % STEP == 0))[order]
        self.stored = np.concatenate(([0], np.cumsum(stored)))
        self.positions = order[stored]

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Suffix order by doubling; every 0 counts as a symbol of its own."""
        size = len(text)
        ends = text == 0
        rank = np.where(ends, np.cumsum(ends), text + int(ends.sum()))
        width = 1
        while True:
            after = np.zeros(size, np.int64)
            after[:-width] = rank[width:] + 1
            after[ends] = 0
            key = rank * (size + int(rank.max()) + 2) + after
            order = np.argsort(key, kind="stable")
            in_order = key[order]
            fresh = np.concatenate(([0], np.cumsum(in_order[1:] != in_order[:-1])))
            rank = np.empty(size, np.int64)
            rank[order] = fresh
            if fresh[-1] == size - 1 or width >= size:
                return order
            width *= 2

    def _rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How many of ``symbol`` precede ``place``."""
        start = np.zeros_like(place)
        for shift, ones, zeros in self.levels:
            bit = (symbol >> shift) & 1 == 1
            place = np.where(bit, zeros + ones[place], place - ones[place])
            start = np.where(bit, zeros + ones[start], start - ones[start])
        return place - start

    def _symbol(self, place: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(place)
        for _, ones, zeros in self.levels:
            bit = ones[place + 1] - ones[place]
            symbol = symbol * 2 + bit
            place = np.where(bit == 1, zeros + ones[place], place - ones[place])
        return symbol

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers of phrases and the text positions where each occurs."""
        rows = np.arange(len(phrases))
        low, high = np.zeros(len(rows), np.int64), np.full(len(rows), len(self.stored) - 1, np.int64)
        for back in range(1, WINDOW + 1):
            open_ = sizes[rows] >= back
            at = rows[open_]
            symbol = phrases[at, sizes[at] - back]
            low[open_] = self.before[symbol] + self._rank(symbol, low[open_])
            high[open_] = self.before[symbol] + self._rank(symbol, high[open_])
            alive = high > low
            rows, low, high = rows[alive], low[alive], high[alive]
        counts = high - low
        place = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))
        steps, position = np.zeros_like(place), np.empty_like(place)
        walking = np.arange(len(place))
        while len(walking):
            now = place[walking]
            known = self.stored[now + 1] > self.stored[now]
            position[walking[known]] = self.positions[self.stored[now[known]]] + steps[walking[known]]
            walking, now = walking[~known], now[~known]
            symbol = self._symbol(now)
            place[walking] = self.before[symbol] + self._rank(symbol, now)
            steps[walking] += 1
        return np.repeat(rows, counts), position


def find_hits(docs: list[np.ndarray], phrases: Phrases) -> list[tuple[list[tuple[int, int]], list[int]]]:
    """For each document, merged word spans that windows cover, and their items."""
    out: list[tuple[list, list]] = [([], []) for _ in docs]
    sizes = np.array([len(x) + 1 for x in docs], np.int64)
    ends = np.cumsum(sizes)
    text = np.zeros(int(ends[-1]) if len(docs) else 0, np.int64)
    for numbers, end in zip(docs, ends, strict=True):
        text[end - 1 - len(numbers):end - 1] = numbers
    # Runs of benchmark words that are shorter than every window cannot match.
    edges = np.flatnonzero(np.diff(np.concatenate(([0], text != 0, [0]))))
    starts, stops = edges[::2], edges[1::2]
    long_enough = stops - starts >= phrases.sizes.min()
    starts, stops = starts[long_enough], stops[long_enough]
    if not len(starts):
        return out
    lengths = stops - starts + 1
    kept = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(int(lengths.sum()))
    rows, at = FmIndex(text[kept], len(phrases.vocabulary) + 1).search(phrases.ids, phrases.sizes)
    at = kept[at]
    cover = np.zeros(len(text) + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + phrases.sizes[rows], -1)
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(cover) > 0, [0]))))
    for start, stop in zip(edges[::2], edges[1::2], strict=True):
        doc = int(np.searchsorted(ends, start, "right"))
        first = int(ends[doc] - sizes[doc])
        out[doc][0].append((int(start) - first, int(stop) - first))
    where = np.searchsorted(ends, at, "right")
    for doc, row in np.unique(np.stack((where, rows), 1), axis=0):
        out[doc][1].extend(phrases.items[row])
    return out


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


_HITS = "n_words long, spans array<struct<start:int,stop:int>>, items array<long>"


def contamination(docs: DataFrame, benchmark: DataFrame, cut: bool = False) -> DataFrame:
    """``docs`` with the benchmark passages found in each text.

    Adds ``n_words``; ``spans``, the merged word ranges ``[start, stop)`` inside
    any occurrence of a benchmark window; and ``items``, the sorted ``item_id``
    of every item with an occurring window.  A window is ten consecutive words
    of an item, or the whole item if it is shorter.  Texts and items that are
    null or have no words match nothing.  An item without ``item_id`` adds
    spans but is not named.  Columns of ``docs`` called like the added ones are
    replaced.  With ``cut``, the passages are also taken out of ``text``.
    """
    added = ["n_words", "spans", "items"]
    plain = docs.drop(*added)
    found = plain.select("*", F.lit(None).cast("long").alias("n_words"),
                         F.array().cast("array<struct<start:int,stop:int>>").alias("spans"),
                         F.array().cast("array<long>").alias("items"))
    passes = benchmark_passes(benchmark)
    phrases = next(passes, None)  # None: nothing to search for, but words are still counted
    while True:
        following = next(passes, None)
        shared = docs.sparkSession.sparkContext.broadcast(phrases)
        found = found.mapInArrow(lean(_finder(shared, cut and following is None)), found.schema)
        if following is None:
            break
        phrases = following
    return found


def _finder(shared, cut: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        number = phrases.vocabulary.get if phrases else None
        for batch in batches:
            counts, docs, hits, held = [], [], [], 0
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                own = words(text)
                counts.append(len(own))
                if not phrases:
                    hits.append(([], []))
                    continue
                docs.append(np.array([number(w, 0) for w in own], np.int64))
                held += len(own)
                if held >= SHARD_WORDS:
                    hits += find_hits(docs, phrases)
                    docs, held = [], 0
            if docs:
                hits += find_hits(docs, phrases)
            spans, items = [], []
            for (new, named), old, known in zip(hits, batch.column("spans").to_pylist(),
                                                batch.column("items").to_pylist(), strict=True):
                merged = _merged(new + [(x["start"], x["stop"]) for x in old])
                spans.append([{"start": a, "stop": b} for a, b in merged])
                items.append(sorted({*named, *known}))
            new = {"n_words": counts, "spans": spans, "items": items}
            if cut:
                texts = batch.column("text").to_pylist()
                new["text"] = [_cut(text, found) if found else text for text, found in zip(texts, spans, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema],
                schema=batch.schema)
    return run


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text.

    The cut takes the words of each span and what stands between them.  Other
    texts, nulls included, stay as they are.
    """
    return contamination(docs, benchmark, cut=True).select(docs.columns)


def _cut(text: str, spans: list[dict[str, int]]) -> str:
    raw = text.encode()
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_WORDS))]
    out, done = [], 0
    for span in spans:
        out.append(raw[done:places[span["start"]][0]])
        done = places[span["stop"] - 1][1]
    return b"".join([*out, raw[done:]]).decode()


def contamination_query(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in passages of the benchmark table."""
    prepare_texts(spark)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = contamination(docs, table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    names = F.concat_ws(",", F.array_sort(F.transform("items", lambda x: x.cast("string"))))
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))
