"""Regex patterns and column expressions for parsing CSV records and fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "X'EFBBBF'"
SEPARATORS = ",;"


def _field_pattern(separator: str) -> str:
    return rf'(?:"(?:[^"]++|"")*+"?+)?+[^{separator}\r\n]*+'


def record_pattern(separator: str) -> str:
    """Return a regex matching a non-empty record, excluding its line terminator.

    A field is treated as quoted only if its first character is a quote.
    """
    field_regex = _field_pattern(separator)
    return rf"(?=[^\r\n]){field_regex}(?:{separator}{field_regex})*+"


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into an array of unquoted fields."""
    pattern = F.lit(f"{separator}({_field_pattern(separator)})")
    raw_fields = F.regexp_extract_all(F.concat(F.lit(separator), record), pattern)
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, separator)
    )
