"""String expressions with the exact semantics the jobs need.

Spark's ``split`` keeps trailing empty tokens and its casts trim white space,
so the helpers below state the stricter rules explicitly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a line for the '.' of a full-line pattern:
# LF, CR, NEL, LINE SEPARATOR and PARAGRAPH SEPARATOR.
LINE_TERMINATORS = "\n\r\u0085\u2028\u2029"

# A plain base-10 integer: optional sign, ASCII digits only.
INT_PATTERN = r"\A[+-]?[0-9]+\z"

# A decimal number with optional fraction and exponent; the characters at or
# below U+0020 around it are allowed, as they are trimmed before parsing.
DECIMAL_CORE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
DECIMAL_PATTERN = r"\A[\x00-\x20]*(" + DECIMAL_CORE + r")[\x00-\x20]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str, sep: str = ",") -> Column:
    """Split at every ``sep`` and drop trailing empty fields.

    ``""`` gives ``[""]``; a value made only of separators gives ``[]``;
    inner and leading empty fields stay.
    """
    value = _col(value)
    quoted = re.escape(sep)
    stripped = F.regexp_replace(value, f"(?:{quoted})+\\z", "")
    return (
        F.when(value == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def is_int64(text: Column) -> Column:
    """True when ``text`` is a plain base-10 integer that fits in 64 bits."""
    return F.coalesce(text.rlike(INT_PATTERN) & text.try_cast("bigint").isNotNull(), F.lit(False))


def is_decimal(text: Column) -> Column:
    """True when ``text`` is a decimal number, white space around it allowed."""
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def to_double(text: Column) -> Column:
    """The decimal value of ``text``, or null when it is not a decimal number."""
    return F.when(is_decimal(text), F.regexp_extract(text, DECIMAL_PATTERN, 1).try_cast("double"))


def full_match(value: Column | str, pattern: str) -> Column:
    """True when the whole value matches ``pattern``.

    ``.`` never matches a line terminator, so a value holding one cannot match
    a pattern built from ``.``; Java's default regex mode already excludes the
    five terminators, and anchoring with ``\\A`` and ``\\z`` forbids partial
    matches.
    """
    return F.coalesce(_col(value).rlike(r"\A(?:" + pattern + r")\z"), F.lit(False))


def with_prefix(value: Column | str, prefix: str) -> Column:
    """Prepend a literal text; a null value renders as ``null``."""
    return F.concat(F.lit(prefix), F.coalesce(_col(value).cast("string"), F.lit("null")))
