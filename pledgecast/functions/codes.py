"""Repair country and currency codes in rows whose values are shifted one column to the right."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In a shifted row, the country column contains this flag value from the preceding column.
SHIFT_MARKER = "False"
CURRENCY_LENGTH = 3


def is_shifted(country: Column, marker: str = SHIFT_MARKER) -> Column:
    """Return whether the country column equals the shift marker. Never returns null."""
    return country.eqNullSafe(marker)


def repaired_country(
    country: Column, currency: Column, marker: str = SHIFT_MARKER
) -> Column:
    """Return the country, reading it from the raw currency column for shifted rows."""
    return F.when(is_shifted(country, marker), currency).otherwise(country)


def repaired_currency(currency: Column, length: int = CURRENCY_LENGTH) -> Column:
    """Return the currency if it has the length of a currency code, otherwise null."""
    return F.when(F.length(currency) == length, currency)
