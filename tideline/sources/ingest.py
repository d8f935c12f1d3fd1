"""Typed ingestion of comma-separated lines with a rejects table.

A line is split at every comma and trailing empty fields are dropped.  Each
declared field names its position and kind; a line is rejected when it is
empty (``blank``), has fewer fields than declared (``too_few_fields``), or a
numeric field fails its strict check (``bad_number``).  Fields past the last
declared one are ignored.  Parsing is a single projection, so it stays inside
whole-stage code generation and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.text import DECIMAL_CORE, is_decimal, is_int64, split_fields, to_double

BLANK = "blank"
TOO_FEW_FIELDS = "too_few_fields"
BAD_NUMBER = "bad_number"

ACCEPTED = "accepted"
REJECTED = "rejected"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "long", "int", "double" or "text"
    position: int  # 1-based field position in the line


@dataclass(frozen=True)
class LineSchema:
    fields: tuple[Field, ...]

    @property
    def min_fields(self) -> int:
        return max(f.position for f in self.fields)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


BEHAVIOR = LineSchema((
    Field("user_id", "long", 1),
    Field("product_id", "long", 2),
    Field("category_id", "long", 3),
    Field("behavior", "text", 4),
    Field("timestamp", "long", 5),
))

ORDER_ITEM = LineSchema((
    Field("order_id", "long", 1),
    Field("product_name", "text", 2),
    Field("price", "double", 3),
))

ORDER_DELIVERY = LineSchema((
    Field("order_id", "long", 1),
    Field("time_stamp", "text", 2),
    Field("address", "text", 3),
))


def _typed(text: Column, kind: str) -> tuple[Column, Column | None]:
    """Return the typed value and its validity check (None for text)."""
    if kind == "long":
        return text.try_cast("bigint"), is_int64(text)
    if kind == "int":
        return text.try_cast("int"), is_int64(text) & text.try_cast("int").isNotNull()
    if kind == "double":
        return to_double(text), is_decimal(text)
    return text, None


# Whole-field patterns per kind; none of them matches a comma.
FIELD_PATTERNS = {
    "long": r"[+-]?[0-9]+",
    "int": r"[+-]?[0-9]+",
    "double": r"[\x00-\x20]*" + DECIMAL_CORE + r"[\x00-\x20]*",
    "text": r"[^,]*",
}

# 19 digits in a row: the only way a well-formed integer field can overflow.
LONG_DIGIT_RUN = r"[0-9]{19}"


def accept_pattern(schema: LineSchema) -> str:
    """One regex over the whole line that holds exactly when the fields are well formed.

    Fields are matched in order up to the last declared position; anything
    after it is ignored.  When that last field may be empty, a lookahead
    requires some non-comma character from there on, since trailing empty
    fields do not count.  The 64-bit range of integers is checked apart.
    """
    by_position = {f.position: f for f in schema.fields}
    parts = []
    for position in range(1, schema.min_fields + 1):
        field = by_position.get(position)
        kind = field.kind if field else "text"
        pattern = FIELD_PATTERNS[kind]
        if position == schema.min_fields and kind == "text":
            pattern = r"(?=.*[^,])" + pattern
        parts.append(pattern)
    return r"(?s)\A" + ",".join(parts) + r"(?:,.*)?\z"


def parse_lines(df: DataFrame, schema: LineSchema, value_col: str = "value",
                keep: list[str] | None = None) -> DataFrame:
    """Parse every row of ``df``; adds the typed fields, ``reason`` and ``outcome``.

    ``keep`` lists input columns carried to the output (the raw value is
    always kept).  Typed fields are null on rejected rows.

    The line is split once into its own column and the fields are taken from
    it in a later projection; Catalyst keeps a projected value that later
    expressions use several times instead of repeating it, so the split runs
    once per line.  Whether a line is accepted is decided by one regex over
    the raw line (:func:`accept_pattern`), so a filter on ``outcome`` that
    Catalyst pushes below the projections stays cheap; the field-by-field
    checks run for the reason of rejected lines and for integers of 19 or
    more digits.
    """
    keep = list(keep or [])
    line = F.col(value_col)
    split = df.select(*keep, line.alias("_line"), split_fields(line).alias("_parts"))
    fields = split.select(
        *keep, "_line", F.size("_parts").alias("_n"),
        *[F.get("_parts", f.position - 1).alias(f"_f_{f.name}") for f in schema.fields])
    typed, checks = [], []
    for field in schema.fields:
        value, check = _typed(F.col(f"_f_{field.name}"), field.kind)
        typed.append(value.alias(f"_t_{field.name}"))
        if check is not None:
            checks.append(check)
    numbers_ok = F.lit(True)
    for check in checks:
        numbers_ok = numbers_ok & check
    reason = (
        F.when(F.col("_line") == "", F.lit(BLANK))
        .when(F.col("_n") < schema.min_fields, F.lit(TOO_FEW_FIELDS))
        .when(~numbers_ok, F.lit(BAD_NUMBER))
    )
    line = F.col("_line")
    well_formed = (line != "") & line.rlike(accept_pattern(schema))
    if checks:
        well_formed = well_formed & (~line.rlike(LONG_DIGIT_RUN) | numbers_ok)
    checked = fields.select(*keep, "_line", well_formed.alias("_ok"),
                            F.when(~well_formed, reason).alias("reason"), *typed)
    accepted = F.col("_ok")
    return checked.select(
        *keep,
        F.col("_line").alias(value_col),
        *[F.when(accepted, F.col(f"_t_{n}")).alias(n) for n in schema.names],
        "reason",
        F.when(accepted, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome"),
    )


def accepted_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The accepted rows of a parse, with the given columns."""
    return parsed.filter(F.col("outcome") == ACCEPTED).select(*columns)


def rejected_rows(parsed: DataFrame, columns: list[str]) -> DataFrame:
    """The rejected rows of a parse, with the given columns and the reason."""
    return parsed.filter(F.col("outcome") == REJECTED).select(*columns, "reason")


def write_ingested(parsed: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write accepted and rejected rows in one pass; returns all rows as written.

    One scan of the raw input feeds both the typed table
    (``outcome=accepted``) and the quarantine (``outcome=rejected``).  Either
    may be missing, as may both for an empty feed; the result then has no such
    rows.  A filter on ``outcome`` reads only that part.
    """
    parsed.write.mode(mode).partitionBy("outcome").parquet(path)
    return parsed.sparkSession.read.schema(parsed.schema).parquet(path)
