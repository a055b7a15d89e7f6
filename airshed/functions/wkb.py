"""Encode and decode 2D points as Well-Known Binary (WKB) entirely within the JVM.

A point is 21 bytes: a byte-order flag, the geometry type 1 as four bytes, then x and y as
IEEE 754 doubles. Spark has no cast between a double and its raw bits, so doubles are encoded
and decoded with arithmetic on powers of two, which is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_POINT_BYTES = 21
_LITTLE_ENDIAN_POINT = "X'0101000000'"
_BIG_ENDIAN_POINT = "X'0000000001'"
_X_POSITION, _Y_POSITION = 6, 14

_FRACTION_BITS = 52
_EXPONENT_BIAS = 1023
_EXPONENT_MASK = 0x7FF
_MIN_EXPONENT = 1 - _EXPONENT_BIAS


def _byte_swap_sql(binary: str, position: int) -> str:
    """Build SQL that reverses the eight bytes starting at ``position``."""
    byte_exprs = (f"substring({binary}, {position + i}, 1)" for i in reversed(range(8)))
    return f"concat({', '.join(byte_exprs)})"


def _exponent(value: str) -> Column:
    """Return the binary exponent of a finite double, correcting ``log2`` off-by-one errors."""
    abs_value = f"abs({value})"
    estimate = f"floor(log2({abs_value}))"
    corrected = f"{estimate} - INT({abs_value} < pow(2, {estimate})) + INT({abs_value} >= pow(2, {estimate} + 1))"
    return F.expr(f"greatest({corrected}, {_MIN_EXPONENT})")


def _big_endian_word(value: str, exponent: str) -> Column:
    """Encode a finite double as eight big-endian bytes.

    The significand's leading bit carries into the exponent.
    """
    significand = (
        f"BIGINT(abs({value}) / pow(2, {exponent}) * pow(2, {_FRACTION_BITS}))"
    )
    magnitude = (
        f"shiftleft({exponent} - ({_MIN_EXPONENT}), {_FRACTION_BITS}) + {significand}"
    )
    sign = f"shiftleft(BIGINT({value} < 0 OR pow({value}, -1) < 0), 63)"
    return F.expr(f"unhex(lpad(hex(({magnitude}) | {sign}), 16, '0'))")


def with_wkb(df: DataFrame, x: str, y: str, geometry: str) -> DataFrame:
    """Add a ``geometry`` column encoding finite ``x`` and ``y`` as a little-endian WKB point."""
    exponent_cols = {"_x_exponent": _exponent(x), "_y_exponent": _exponent(y)}
    word_cols = {
        "_x_word": _big_endian_word(x, "_x_exponent"),
        "_y_word": _big_endian_word(y, "_y_exponent"),
    }
    coordinates_sql = ", ".join(_byte_swap_sql(name, 1) for name in word_cols)
    return (
        df.withColumns(exponent_cols)
        .withColumns(word_cols)
        .withColumn(
            geometry, F.expr(f"concat({_LITTLE_ENDIAN_POINT}, {coordinates_sql})")
        )
        .drop(*exponent_cols, *word_cols)
    )


def is_point(geometry: str) -> Column:
    """Return whether ``geometry`` is a 2D WKB point, in either byte order."""
    return F.expr(
        f"length({geometry}) = {_POINT_BYTES}"
        f" AND substring({geometry}, 1, 5) IN ({_LITTLE_ENDIAN_POINT}, {_BIG_ENDIAN_POINT})"
    )


def _read_double_bits(geometry: str, position: int) -> Column:
    """Read the 64 bits of the double at ``position`` in a WKB point as a signed integer."""
    word = (
        f"IF(substring({geometry}, 1, 1) = X'01', {_byte_swap_sql(geometry, position)},"
        f" substring({geometry}, {position}, 8))"
    )
    return F.when(is_point(geometry), F.expr(f"BIGINT(conv(hex({word}), 16, -10))"))


def _decode_finite_double(bits: str) -> Column:
    biased_exponent = f"(shiftright({bits}, {_FRACTION_BITS}) & {_EXPONENT_MASK})"
    leading_bit = 1 << _FRACTION_BITS
    significand = (
        f"(({bits} & {leading_bit - 1}) + IF({biased_exponent} > 0, {leading_bit}, 0))"
    )
    scale = (
        f"pow(2, greatest({biased_exponent}, 1) - {_EXPONENT_BIAS + _FRACTION_BITS})"
    )
    return F.expr(
        f"IF({biased_exponent} < {_EXPONENT_MASK}, IF({bits} < 0, -1D, 1D) * {significand} * {scale}, NULL)"
    )


def with_coordinates(df: DataFrame, geometry: str, x: str, y: str) -> DataFrame:
    """Decode a WKB point into ``x`` and ``y``; null for other geometry types, NaN or infinity."""
    bit_cols = {
        "_x_bits": _read_double_bits(geometry, _X_POSITION),
        "_y_bits": _read_double_bits(geometry, _Y_POSITION),
    }
    return (
        df.withColumns(bit_cols)
        .withColumns(
            {x: _decode_finite_double("_x_bits"), y: _decode_finite_double("_y_bits")}
        )
        .drop(*bit_cols)
    )
