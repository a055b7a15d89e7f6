"""Cleaning and parsing of raw strings: identifiers, numbers, codes and validity flags."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.rules import VALID_FLAG_WORDS

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
# Fast path: nearly all values match this pattern and need no trimming or overflow check.
_PLAIN_DECIMAL_PATTERN = r"\A[0-9]{1,18}+(?:\.[0-9]*+)?+\z"


def _to_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def identifier(text: Column | str) -> Column:
    """Trim an identifier, returning null if empty. Case and leading zeros are preserved."""
    return F.nullif(trimmed(text), F.lit(""))


def folded(text: Column | str) -> Column:
    """Trim and lowercase a string for case-insensitive name comparison."""
    return F.lower(trimmed(text))


def null_as_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def number(text: Column | str, allow_negative: bool = True) -> Column:
    """Parse an ASCII decimal string as a finite double, returning null if invalid.

    A plain cast would also accept ``1f``, ``0x1p3``, ``NaN`` and ``inf``.
    """
    text = _to_column(text)
    trimmed_text = trimmed(text)
    value = trimmed_text.try_cast("double")
    in_range = value.between(
        -sys.float_info.max if allow_negative else 0.0, sys.float_info.max
    )
    return F.when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast("double")).when(
        trimmed_text.rlike(_DECIMAL_PATTERN) & in_range, value
    )


def coordinate(text: Column | str) -> Column:
    """Parse a coordinate with ``number``, treating every comma as a decimal point."""
    return number(F.replace(text, F.lit(","), F.lit(".")))


def whole_number(text: Column | str) -> Column:
    """Trim and parse a string of only ASCII digits as an integer, returning null if invalid."""
    trimmed_text = trimmed(text)
    return F.when(trimmed_text.rlike(r"\A[0-9]++\z"), trimmed_text.try_cast("int"))


def pollutant_code(text: Column | str) -> Column:
    """Trim a code and strip the ``.0`` that spreadsheets append, returning null if empty."""
    return F.nullif(F.regexp_replace(trimmed(text), r"\.0\z", ""), F.lit(""))


def is_valid_flag(flag: Column | str) -> Column:
    """Return whether a flag means valid: a known word (case-insensitive) or a number in [1, 2)."""
    flag = _to_column(flag)
    # Cheapest checks first: the common "V" and "N" flags short-circuit; few others need trimming.
    is_valid_variant = (
        F.lower(flag).isin(*VALID_FLAG_WORDS)
        | (F.floor(number(flag)) == 1)
        | folded(flag).isin(*VALID_FLAG_WORDS)
    )
    return ((flag == "V") | ((flag != "N") & is_valid_variant)).eqNullSafe(True)


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise order NaN above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))
