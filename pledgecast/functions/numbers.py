"""Numeric parsing that never raises on malformed text, and common arithmetic expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding spaces, an optional sign, then ASCII digits with at most one decimal point. Possessive
# quantifiers reject a long run of digits followed by invalid characters in linear time.
_PLAIN_NUMBER = r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]*+) *+\z"
_NONZERO_FRACTION = r"\.0*+[1-9]"


def is_plain_number(text: Column) -> Column:
    """Return whether ``text`` is a decimal number of any size, without exponent or separators."""
    return text.rlike(_PLAIN_NUMBER)


def has_fraction(number: Column) -> Column:
    """Return whether a plain decimal string has a nonzero fractional part."""
    return number.rlike(_NONZERO_FRACTION)


def lenient_integer(text: Column, dtype: str = "int") -> Column:
    """Parse the integer part of a decimal string; return null if invalid or it overflows ``dtype``.

    ``try_cast`` alone rejects ``'5000.0'``, and casting via ``double`` accepts ``'1e3'``.
    """
    integer_part = F.substring_index(F.trim(text), ".", 1)
    value = F.when(integer_part.isin("", "+", "-"), 0).otherwise(
        integer_part.try_cast(dtype)
    )
    return F.when(is_plain_number(text), value)


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of ``columns``, sensitive to values and duplicate rows."""
    row_hash = F.xxhash64(
        *[expr for name in columns for expr in (F.isnull(name), F.col(name))]
    )
    return F.sum(row_hash.cast("decimal(38)")).cast("string")


def sigmoid(margin: Column) -> Column:
    """Convert the log odds ``margin`` to a probability."""
    return 1 / (1 + F.exp(-margin))
