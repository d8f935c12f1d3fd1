"""Phrases whose words occur together more often than their parts suggest.

Frequent phrases are found by Toivonen's method.  A sample of the texts proposes
words and pairs that may be frequent.  A full pass counts those and their
negative border, the phrases all of whose parts were proposed.  A frequent
phrase of the border that the sample missed is a failure: it is proposed too,
and a further pass counts what this adds to the border, until nothing is missed.

These passes add up hashes of phrases, which are small to shuffle; two phrases
that share a hash can only make a rare phrase look frequent.  A last pass counts
the phrases found, by their words, so the result is exact.

Sets of phrases reach the tasks as bits of a fixed number.  Phrases that share a
bit with one of the set are counted as well, which costs time but changes no
count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tideline.llm.jobs import lean, prepare_texts, shuffles_removed, stored
from tideline.llm.shingles import mix
from tideline.session import table

#: Words of the longest phrase.
LONGEST = 3
#: Occurrences of a phrase that make it a candidate.
MINIMUM = 10
#: A phrase goes if a longer one around it has this percentage of its occurrences.
INSIDE = 50
#: Phrases returned for each language.
BEST = 2000
#: One in so many texts is in the sample.
SAMPLED = 5
#: Bytes of text that a task counts together; a longer piece is counted whole.
TOGETHER = 1 << 23
#: Bits of a phrase's hash.  Fewer make the shuffle smaller, and more rare phrases
#: look frequent until they are counted by their words.
HASH_BITS = 40
#: 64-bit words of the set of proposed phrases.
SLOTS = 1 << 20

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BLANK, _END, _WORD = range(3)
_KINDS = bytes(_BLANK if b in b" \t" else _END if b in b".,;:!?\n\v\f\r" else _WORD for b in range(256))
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


class PhraseSet:
    """Phrase hashes as bits; it may hold more than was put in, never less."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> np.uint64(8)) & np.uint64(len(self.bits) - 1)
        return (self.bits[slots] >> ((hashes >> np.uint64(2)) & np.uint64(63))) & np.uint64(1) == 1

    def joined(self, found: pa.Table, column: str) -> PhraseSet:
        bits = self.bits.copy()
        bits[found.column("slot").to_numpy()] |= found.column(column).to_numpy().view(np.uint64)
        return PhraseSet(bits)


def _as_bits(frequent: DataFrame, slots: int) -> pa.Table:
    """The ``hash`` column as bits, at most one row per slot: of words and pairs, and of all phrases.

    The lowest two bits of a hash are the number of words.
    """
    slot = F.shiftrightunsigned("hash", 8).bitwiseAND(F.lit(slots - 1))
    bit = F.expr("shiftleft(1L, cast(shiftrightunsigned(hash, 2) & 63 as int))")
    short = F.when(F.expr("hash & 3") < LONGEST, bit).otherwise(F.lit(0).cast("long"))
    return frequent.groupBy(slot.alias("slot")).agg(F.bit_or(short).alias("short"), F.bit_or(bit).alias("all")).toArrow()


def phrase_counts(docs: DataFrame, minimum: int = MINIMUM, sampled: int = SAMPLED, slots: int = SLOTS) -> DataFrame:
    """Every phrase of up to three words with ``minimum`` occurrences in its language.

    ``docs`` needs ``lang`` and ``text``.  Returns ``lang``, ``words``,
    ``phrase`` (joined by spaces) and ``n``; the row with ``words`` 0 holds the
    number of all words of the language.  A null ``lang`` counts as ``und``, and
    a null text has no words.  A to Z are lower-cased; no phrase reaches over a
    punctuation mark or line end.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    nothing = PhraseSet(np.zeros(slots, np.uint64))
    in_sample = F.col("text").isNotNull() & (F.pmod(F.xxhash64("text"), F.lit(sampled)) == 0)
    lowered = max(2, minimum // (2 * sampled))
    sample = _hash_counts(texts.where(in_sample), None, None).where(F.col("n") >= lowered)
    before, proposed, frequent = None, nothing.joined(_as_bits(sample, slots), "short"), nothing
    while True:
        found = _as_bits(_hash_counts(texts, proposed, before).where(F.col("n") >= minimum), slots)
        frequent = frequent.joined(found, "all")
        before, proposed = proposed, proposed.joined(found, "short")
        if (before.bits == proposed.bits).all():
            break
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in _together(batches):
            yield from _in_parts(Phrases(lang, data).named(shared.value))

    counted = texts.mapInArrow(lean(run), "lang string, words int, phrase string, n long")
    return counted.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= minimum) | (F.col("words") == 0))


def _hash_counts(texts: DataFrame, proposed: PhraseSet | None, before: PhraseSet | None) -> DataFrame:
    """Counts by hash, of the border of ``proposed`` without what the border of ``before`` had.

    Without ``proposed``, words and the pairs of repeated words are counted.
    """
    shared = texts.sparkSession.sparkContext.broadcast((proposed, before))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in _together(batches):
            yield from _in_parts(Phrases(lang, data).border(*shared.value))

    return texts.mapInArrow(lean(run), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts of each language, several at a time; a long one is cut where no phrase crosses."""
    waiting, held = defaultdict(list), 0

    def joined() -> Iterator[tuple[str, bytes]]:
        for lang, texts in waiting.items():
            data = b"\n".join(texts)
            kinds = data.translate(_KINDS) if len(data) > 2 * TOGETHER else b""
            start = 0
            while start < len(data):
                rest = len(data) - start
                stop = len(data) if rest <= 2 * TOGETHER else kinds.find(_END, start + TOGETHER) + 1 or len(data)
                yield lang, data[start:stop]
                start = stop

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            if text:
                waiting[lang].append(text)
                held += len(text)
            if held >= TOGETHER:
                yield from joined()
                waiting, held = defaultdict(list), 0
    yield from joined()


def _in_parts(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in found:
        for at in range(0, len(rows), 100_000):
            yield rows.slice(at, 100_000)


class Phrases:
    """The words of some text as numbers, and the hashes of its words and pairs."""

    def __init__(self, lang: str, data: bytes) -> None:
        self.lang = lang
        kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
        inside = kinds == _WORD
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
        starts = edges[::2]
        offsets = np.concatenate(([0], np.cumsum(edges[1::2] - starts))).astype(np.int32)
        letters = np.frombuffer(data.translate(_LOWER), np.uint8)[inside]
        coded = pc.dictionary_encode(pa.BinaryArray.from_buffers(
            pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]))
        self.words, self.ids = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        seed = xxh3_64_intdigest(lang.encode())
        self.hashes = self._sized(np.fromiter(
            (xxh3_64_intdigest(w, seed) for w in self.words.to_pylist()), np.uint64, len(self.words)), 1)
        piece = np.cumsum(kinds == _END, dtype=np.int32)[starts]
        self.follows = piece[1:] == piece[:-1]

    @staticmethod
    def _sized(hashes: np.ndarray, words: int) -> np.ndarray:
        return hashes & np.uint64((1 << HASH_BITS) - 4) | np.uint64(words)

    def _joined(self, first: np.ndarray, second: np.ndarray, words: int) -> np.ndarray:
        return self._sized(mix(first * _PLACES[0] + second * _PLACES[1]), words)

    def _pairs(self, among: np.ndarray) -> tuple[np.ndarray, ...]:
        """Places of pairs of the words ``among``; the different pairs; the number of each place's; counts."""
        at = np.flatnonzero(self.follows & among[self.ids[:-1]] & among[self.ids[1:]])
        return at, *np.unique(self.ids[at] * len(self.words) + self.ids[at + 1], return_inverse=True, return_counts=True)

    def border(self, proposed: PhraseSet | None, before: PhraseSet | None) -> Iterator[pa.RecordBatch]:
        """Hashes and counts of the phrases whose parts are all in ``proposed``, but not all in ``before``."""

        def rows(hashes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n)], names=["hash", "n"])

        counts = np.bincount(self.ids, minlength=len(self.words))
        if before is None:
            yield rows(self.hashes, counts)
        known = proposed.holds(self.hashes) if proposed else counts > 1
        at, pairs, number, n = self._pairs(known)
        first, second = pairs // max(1, len(self.words)), pairs % max(1, len(self.words))
        hashes = self._joined(self.hashes[first], self.hashes[second], 2)
        old_word = before.holds(self.hashes) if before else np.zeros(len(self.words), bool)
        old = old_word[first] & old_word[second]
        yield rows(hashes[~old], n[~old])
        if proposed is None:
            return
        known, old = proposed.holds(hashes), old & before.holds(hashes) if before else old
        chosen = (at[1:] == at[:-1] + 1) & known[number[:-1]] & known[number[1:]] & ~(old[number[:-1]] & old[number[1:]])
        triples = self._joined(hashes[number[:-1][chosen]], self.hashes[self.ids[at[1:][chosen] + 1]], 3)
        yield rows(*np.unique(triples, return_counts=True))

    def named(self, frequent: PhraseSet) -> Iterator[pa.RecordBatch]:
        """Counts of the phrases in ``frequent`` by their words, and of all words as the phrase without any."""

        def rows(words: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([self.lang] * len(n), pa.string()), pa.array(np.full(len(n), words, np.int32)),
                phrases.cast(pa.string()), pa.array(n)], names=["lang", "words", "phrase", "n"])

        yield rows(0, pa.array([b""]), np.array([len(self.ids)]))
        known = frequent.holds(self.hashes)
        chosen = np.flatnonzero(known)
        yield rows(1, self.words.take(pa.array(chosen)), np.bincount(self.ids, minlength=len(self.words))[chosen])
        at, pairs, number, n = self._pairs(known)
        first, second = pairs // max(1, len(self.words)), pairs % max(1, len(self.words))
        hashes = self._joined(self.hashes[first], self.hashes[second], 2)
        known = frequent.holds(hashes)
        chosen = np.flatnonzero(known)
        yield rows(2, self._texts(first[chosen], second[chosen]), n[chosen])
        # Where two frequent pairs overlap, and their triple is frequent too.
        chosen = np.flatnonzero((at[1:] == at[:-1] + 1) & known[number[:-1]] & known[number[1:]])
        pair, last = number[chosen], self.ids[at[chosen + 1] + 1]
        chosen = frequent.holds(self._joined(hashes[pair], self.hashes[last], 3))
        triples, n = np.unique(pair[chosen] * len(self.words) + last[chosen], return_counts=True)
        pair, last = triples // max(1, len(self.words)), triples % max(1, len(self.words))
        yield rows(3, self._texts(first[pair], second[pair], last), n)

    def _texts(self, *words: np.ndarray) -> pa.Array:
        return pc.binary_join_element_wise(*(self.words.take(pa.array(w)) for w in words), b" ")


def collocations(docs: DataFrame, best: int = BEST, minimum: int = MINIMUM, inside: int = INSIDE,
                 sampled: int = SAMPLED, slots: int = SLOTS) -> DataFrame:
    """The ``best`` phrases of two and three words of each language.

    A phrase with ``a`` occurrences is cut in two; parts with ``l`` and ``r``
    occurrences give ``floor(1000000 a a / (l r))``, and the lowest such score
    counts (of equal ones, the earliest cut).  A phrase is left out if a longer
    one around it has at least ``inside`` percent of its occurrences.  Returns
    ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words
    of the language) and ``score``.  Exact for counts up to 10**16.  Texts as in
    :func:`phrase_counts`; an empty table gives no rows.
    """
    with shuffles_removed(docs.sparkSession):
        counts = stored(phrase_counts(docs, minimum, sampled, slots), "phrase-counts")
    found = counts.where("words > 0")
    phrases = found.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    cuts = phrases.select("*", F.split("phrase", " ").alias("w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "words", "a", "k", F.array_join(F.slice("w", 1, F.col("k")), " ").alias("head"),
                       F.array_join(F.slice("w", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("tail"))
    heads = found.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = found.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    score = F.expr("(cast(a as decimal(38, 0)) * a * 1000000) div (cast(l as decimal(38, 0)) * r)")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = phrases.where("words > 2").select("lang", "a", F.split("phrase", " ").alias("w"), "words")
    within = longer.select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), "
        "start -> array_join(slice(w, start, size), ' '))))")).alias("phrase"))
    around = within.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < inside * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = counts.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_query(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents table."""
    prepare_texts(spark)
    return collocations(table(spark, folder, "documents"))
