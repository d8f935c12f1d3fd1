"""Line and token operators for comma-separated word feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.functions.text import full_match, split_fields, with_prefix


def tokenize(lines: DataFrame, value: str = "value", keep: list[str] | None = None,
             sep: str = ",") -> DataFrame:
    """One row per token: ``keep`` columns, ``position`` (0-based) and ``token``.

    Tokens are kept exactly as written; trailing empty tokens are dropped.
    """
    keep = keep or []
    return lines.select(*keep, F.posexplode(split_fields(F.col(value), sep))
                        .alias("position", "token"))


def count_words(tokens: DataFrame, token: str = "token") -> DataFrame:
    """Occurrences per distinct token: ``word, count``."""
    return tokens.groupBy(F.col(token).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def keep_matching(lines: DataFrame, pattern: str, value: str = "value") -> DataFrame:
    """Lines whose whole value matches ``pattern``."""
    return lines.filter(full_match(F.col(value), pattern))


def prefix_lines(lines: DataFrame, prefix: str, value: str = "value",
                 keep: list[str] | None = None) -> DataFrame:
    """Each line with a literal prefix."""
    return lines.select(*(keep or []), with_prefix(F.col(value), prefix).alias(value))
