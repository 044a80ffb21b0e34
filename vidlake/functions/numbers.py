"""Integer helpers and strict numeric string parsers that never raise on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    bit_xor,
    btrim,
    call_function,
    coalesce,
    lit,
    regexp_replace,
    when,
    xxhash64,
)

_INTEGER = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
# Rescaling a decimal takes time proportional to its exponent.
_HUGE_EXPONENT = r"[eE][+-]?0*[1-9][0-9]{4}"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with optional sign and surrounding spaces; return null if invalid."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def is_decimal(text: Column) -> Column:
    """Check whether a string is a decimal number. Unlike a cast to double, this rejects ``1d`` and ``NaN``."""
    return text.rlike(_DECIMAL)


def parse_whole_number(text: Column) -> Column:
    """Parse a decimal string losslessly as a 64-bit integer: ``7.0`` returns 7 and ``7.5`` returns null."""
    decimal_text = when(is_decimal(text) & ~text.rlike(_HUGE_EXPONENT), text)
    rounded = decimal_text.try_cast("decimal(38,0)").try_cast("bigint")
    is_lossless = _significant_digits(text) == _significant_digits(
        rounded.cast("string")
    )
    return coalesce(parse_integer(text), when(is_lossless, rounded))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, which stays exact beyond 2**53."""
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )


def set_fingerprint(id_column: str) -> Column:
    """Aggregate a group's distinct ids into a 128-bit hash, so sets can be compared without collecting them."""
    return array(*[bit_xor(xxhash64(lit(seed), id_column)) for seed in range(2)])


def _significant_digits(text: Column) -> Column:
    return btrim(regexp_replace(text, r"[eE].*|[^0-9]", ""), lit("0"))
