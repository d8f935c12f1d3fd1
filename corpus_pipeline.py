"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes the session, the documents kept so far and the folder of the
other tables, and returns the documents that go on.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import bpe, decontamination, near_duplicates, surrogates, toxicity
from tideline.llm.jobs import prepare_texts, stored
from tideline.session import table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold, by a model fitted on the labels table."""
    prepare_texts(spark)
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.where(F.col("score") < toxicity.THRESHOLD).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    prepare_texts(spark)
    return near_duplicates.drop_near_duplicates(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages they share with the benchmark table."""
    prepare_texts(spark)
    return _recounted(decontamination.decontaminate(docs, table(spark, folder, "benchmark")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with surrogates for personal data, under ``$SURROGATE_KEY`` or a new random key."""
    prepare_texts(spark)
    return _recounted(surrogates.pseudonymize(docs, surrogates.secret_key()).select(docs.columns))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with ``token_ids``; their text is what the ids decode to."""
    prepare_texts(spark)
    vocabulary = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    decoded = bpe.encode_and_decode(docs, vocabulary)
    text = F.when(F.col("text").isNotNull(), F.col("decoded").cast("string"))
    return decoded.withColumn("text", text).select(*docs.columns, "token_ids")


def _recounted(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("benchmark_passages", cut_benchmarks),
    ("personal_data", replace_personal_data),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
