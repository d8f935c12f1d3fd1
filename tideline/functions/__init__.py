"""Column expressions shared by the operators; all run inside the JVM."""

from tideline.functions.text import (
    full_match,
    is_decimal,
    is_int64,
    split_fields,
    with_prefix,
)
from tideline.functions.time import format_utc_millis

__all__ = [
    "format_utc_millis",
    "full_match",
    "is_decimal",
    "is_int64",
    "split_fields",
    "with_prefix",
]
