"""Toxicity of texts from their highest-scoring passages.

Training compares how often words and word beginnings occur in labelled toxic
and clean texts.  Counts of the whole corpus serve as a Dirichlet prior, so a
rare word needs evidence before it weighs much.  A linear scan then finds every
passage whose weights add up to a maximum, and extreme-value statistics say how
likely such a passage is by chance in a text of that length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from struct import Struct
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from tideline.llm.jobs import lean, prepare_texts, stored
from tideline.session import table

#: Words and word beginnings are counted in this many hash buckets, which
#: bounds the model whatever the vocabulary.
BUCKETS = 1 << 19
#: Labelled documents that a model is fitted on at most.
LABELLED = 40_000
#: Weight of the corpus prior, as a share of the labelled words.
PRIOR = 0.01
#: Letters of the word beginnings that count as features beside whole words, ascending.
BEGINNINGS = (4, 5, 6)
#: A text is called toxic from this score.
THRESHOLD = 0.7

_PASSAGE = StructType([StructField("start", IntegerType()), StructField("stop", IntegerType()),
                       StructField("weight", DoubleType())])
_SCORED = StructType([StructField("score", DoubleType()), StructField("passages", ArrayType(_PASSAGE))])
_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
#: Whole words are hashed with this sign before them, which sets them apart from beginnings.
_WHOLE = crc32(b"=")
_PACKS = [Struct(f"={n}i").pack for n in range(len(BEGINNINGS) + 2)]


class Remembered(dict):
    """Results of a function of a word; emptied when it gets large."""

    def __init__(self, find, limit: int = 250_000) -> None:
        super().__init__()
        self.find, self.limit = find, limit

    def __missing__(self, word: str):
        if len(self) >= self.limit:
            self.clear()
        found = self[word] = self.find(word)
        return found


def features(word: str) -> tuple[int, ...]:
    """Buckets of a word and its beginnings, without case and punctuation around it."""
    plain = word.strip(_EDGES).lower()
    if not plain:
        return ()
    found = [crc32(plain.encode(), _WHOLE) % BUCKETS]
    for n in BEGINNINGS:
        if n > len(plain):
            break
        found.append(crc32(plain[:n].encode()) % BUCKETS)
    return tuple(found)


def packed_features(word: str) -> bytes:
    """The buckets of ``features`` as 32-bit integers, small to keep and quick to join."""
    found = features(word)
    return _PACKS[len(found)](*found)


def maximal_passages(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """Every passage ``(start, stop, sum)`` that no shift or extension improves.

    One pass in linear time: runs of positive weights are candidates, and a
    candidate joins earlier ones when that gives a higher sum.
    """
    sums = np.concatenate(([0.0], np.cumsum(weights)))
    edges = np.flatnonzero(np.diff(np.concatenate(([False], weights > 0, [False])).astype(np.int8)))
    found: list[list[float]] = []  # start, stop, sum before, sum after
    earlier: list[int] = []  # for each, the last candidate that begins lower, or -1
    for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        low, high = float(sums[start]), float(sums[stop])
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= low:
                at = earlier[at]
            if at < 0 or found[at][3] >= high:
                found.append([start, stop, low, high])
                earlier.append(at)
                break
            start, low = found[at][0], found[at][2]
            del found[at:], earlier[at:]
    return [(int(a), int(b), after - before) for a, b, before, after in found]


@dataclass
class ToxicityModel:
    """Word weights, the decay of chance passages, and a scale for the score."""

    weights: np.ndarray
    decay: float = 1.0
    slope: float = 1.0
    shift: float = 0.0

    def __post_init__(self) -> None:
        self._known = Remembered(self._weigh)

    def word_weights(self, text: str | None) -> np.ndarray:
        """The weight of each word; one that only repeats the word before it has none."""
        words = (text or "").split()
        out = np.fromiter(map(self._known.__getitem__, words), np.float64, len(words))
        for at in np.flatnonzero(out > 0):
            if at and words[at] == words[at - 1]:
                out[at] = 0.0
        return out

    def _weigh(self, word: str) -> float:
        return max(map(self.weights.item, features(word)), default=0.0)

    def evidence(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Nats by which the passages exceed chance, and the significant ones.

        The best passage of ``n`` clean words has a sum beyond ``s`` with a
        probability of about ``1 - exp(-n exp(-decay s))``.
        """
        weights = self.word_weights(text)
        if not len(weights):
            return 0.0, []
        chance = math.log(len(weights))
        # No passage outweighs all positive words together, give or take rounding.
        if self.decay * np.maximum(weights, 0).sum() < chance + 2.99:
            return 0.0, []
        significant = [p for p in maximal_passages(weights) if self.decay * p[2] > chance + 3]
        return sum(self.decay * p[2] - chance for p in significant), significant

    def score(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * evidence + self.shift))))


def fit(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``); rows with nulls are left out.

    At most about ``labelled`` labels are used, chosen by a hash of ``doc_id``.
    The prior counts the words of all ``docs``.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, labelled / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    corpus = _counts(docs.select("text", F.lit(0).alias("kind")))
    clean, toxic = _counts(texts.select("text", F.col("toxic").cast("int").alias("kind")), 2)
    model = ToxicityModel(_weights(corpus[0], clean, toxic))
    model.decay = _decay(model.weights, clean)
    # A labelled text is scored as if it had not been counted itself.
    without = [ToxicityModel(_weights(corpus[0], np.maximum(clean - 1, 0), toxic), model.decay),
               ToxicityModel(_weights(corpus[0], clean, np.maximum(toxic - 1, 0)), model.decay)]
    shared = docs.sparkSession.sparkContext.broadcast(without)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [shared.value[toxic].evidence(text)[0] for text, toxic in zip(
                batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(values, pa.float64())],
                                             names=["toxic", "evidence"])

    scored = texts.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(
        lean(run), "toxic int, evidence double").toPandas()
    model.slope, model.shift = _scale(np.minimum(scored["evidence"].to_numpy(), 30.0), scored["toxic"].to_numpy())
    return model


def _counts(texts: DataFrame, kinds: int = 1) -> np.ndarray:
    """Texts with each feature per ``kind`` and bucket; tasks send sums, not words.

    A text counts once, however often it repeats a word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((kinds, BUCKETS), np.int64)
        known = Remembered(packed_features)
        for batch in batches:
            for text, kind in zip(batch.column("text").to_pylist(), batch.column("kind").to_pylist(), strict=True):
                found = b"".join(map(known.__getitem__, set((text or "").split())))
                # A bucket that is named several times in one addition grows by one only.
                sums[kind][np.frombuffer(found, np.int32)] += 1
        sums = sums.reshape(-1)
        at = np.flatnonzero(sums)
        for start in range(0, len(at), 100_000):
            part = at[start:start + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(sums[part])], names=["at", "n"])

    out = np.zeros(kinds * BUCKETS, np.int64)
    found = texts.mapInArrow(lean(run), "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out[found.column("at").to_numpy()] = found.column("n").to_numpy()
    return out.reshape(kinds, BUCKETS)


def _weights(corpus: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Log-odds of toxic against clean with the corpus as prior, less their own uncertainty."""
    totals = max(1, toxic.sum()), max(1, clean.sum())
    prior = PRIOR * sum(totals) * corpus / max(1, corpus.sum()) + 0.5
    a, b = toxic + prior, clean + prior
    sure = np.log(a / totals[0]) - np.log(b / totals[1]) - 2 * np.sqrt(1 / a + 1 / b)
    return np.where(sure > 0.5, sure, -0.05).astype(np.float32)


def _decay(weights: np.ndarray, clean: np.ndarray) -> float:
    """The positive solution of ``sum(p exp(decay w)) = 1`` for words of clean texts."""
    share = (clean + 1e-9) / (clean + 1e-9).sum()
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        if float(share @ np.exp(np.minimum(middle * weights.astype(np.float64), 300))) > 1:
            high = middle
        else:
            low = middle
    return min(low, 5.0)


def _scale(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton steps with a slight pull to zero."""
    x = np.stack((evidence, np.ones_like(evidence)), 1)
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        grade = x.T @ (toxic - p) - 0.01 * at
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        at += np.clip(np.linalg.solve(curve, grade), -2, 2)
    return max(float(at[0]), 1e-3), float(at[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``passages``, the word ranges that count.

    Texts that are null or have no words get the score of a text without any
    toxic passage.  Columns of ``docs`` with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = docs.drop("score", "passages")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("weight", pa.float64())]))
        for batch in batches:
            scores, passages = [], []
            for text in batch.column("text").to_pylist():
                evidence, found = shared.value.evidence(text)
                scores.append(shared.value.score(min(evidence, 30.0)))
                passages.append([{"start": a, "stop": b, "weight": w} for a, b, w in found])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(passages, kind)],
                                             names=[*batch.schema.names, "score", "passages"])

    schema = StructType([*rest.schema, *_SCORED])
    return rest.mapInArrow(lean(run), schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a third of them."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out labels."""
    prepare_texts(spark)
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").select("doc_id", "toxic")
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
