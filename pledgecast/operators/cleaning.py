"""Clean a raw campaign export into the model input table.

Every step is a projection or a filter, so cleaning needs no shuffle and also works on streaming
DataFrames. Columns that no step references pass through unchanged.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.functions.codes import repaired_country, repaired_currency
from pledgecast.functions.numbers import lenient_integer
from pledgecast.functions.text import join_texts
from pledgecast.functions.times import UTC, days_between, hours_between
from pledgecast.schema import (
    CATEGORY_FEATURES,
    INTEGER_COLUMNS,
    LABEL,
    LEAKING_COLUMNS,
    NUMERIC_FEATURES,
    TEXT,
    TEXT_COLUMNS,
    VALID_LABELS,
)

MISSING_NUMBER = -1
MISSING_TEXT = "unknown"

_NEARLY_CONSTANT_COLUMNS = ("disable_communication",)
_REPLACED_COLUMNS = ("country", "currency", "deadline", "created_at", "launched_at")


@dataclass(frozen=True)
class CleaningRules:
    """Per-export cleaning configuration, stored with the cleaned tables and models it produces."""

    text_columns: tuple[str, ...] = TEXT_COLUMNS
    time_zone: str = UTC
    missing_number: int = MISSING_NUMBER
    missing_text: str = MISSING_TEXT

    def to_json(self) -> str:
        """Serialize the rules to JSON."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "CleaningRules":
        """Deserialize rules from the output of ``to_json``."""
        fields = json.loads(text)
        return cls(tuple(fields.pop("text_columns")), **fields)


DEFAULT_RULES = CleaningRules()


def cast_integers(
    table: DataFrame, columns: Sequence[str] = INTEGER_COLUMNS, to: str = "int"
) -> DataFrame:
    """Cast ``columns`` to integers if present, truncating fractions and nulling invalid values."""
    return table.withColumns(
        {
            col: (
                lenient_integer(F.col(col), to)
                if dtype == "string"
                else F.col(col).try_cast(to)
            )
            for col, dtype in table.dtypes
            if col in columns
        }
    )


def is_valid_label(label: Column, allowed: Sequence[int] = VALID_LABELS) -> Column:
    """Check whether an integer label is in ``allowed``. The result is never null."""
    return label.isin(*allowed).eqNullSafe(True)


def keep_valid_labels(
    table: DataFrame, column: str = LABEL, allowed: Sequence[int] = VALID_LABELS
) -> DataFrame:
    """Filter to campaigns with an ``allowed`` label (by default, failed or succeeded)."""
    return table.where(F.col(column).isin(*allowed))


def repair_codes(table: DataFrame) -> DataFrame:
    """Add repaired ``country2`` and ``currency2`` columns, both derived from the raw codes."""
    country = F.col("country")
    currency = F.col("currency")
    return table.withColumns(
        {
            "country2": repaired_country(country, currency),
            "currency2": repaired_currency(currency),
        }
    )


def add_durations(table: DataFrame, time_zone: str = UTC) -> DataFrame:
    """Add campaign duration in days and preparation time in hours, from integer timestamps."""
    launched_at = F.col("launched_at")
    return table.withColumns(
        {
            "days_campaign": days_between(launched_at, F.col("deadline"), time_zone),
            "hours_prepa": hours_between(F.col("created_at"), launched_at),
        }
    )


def add_text(table: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Lowercase ``columns`` in place and concatenate them into ``text``."""
    lowercased_df = table.withColumns({name: F.lower(name) for name in columns})
    return lowercased_df.withColumn(TEXT, join_texts(columns))


def drop_unusable_columns(table: DataFrame) -> DataFrame:
    """Drop near-constant columns and columns that cause target leakage."""
    return table.drop(*_NEARLY_CONSTANT_COLUMNS, *LEAKING_COLUMNS)


def fill_numbers(
    table: DataFrame,
    columns: Sequence[str] = NUMERIC_FEATURES,
    value: int = MISSING_NUMBER,
) -> DataFrame:
    """Fill nulls and NaNs in numeric ``columns``, preserving their types."""
    return table.fillna(value, list(columns))


def fill_texts(
    table: DataFrame,
    columns: Sequence[str] = (*CATEGORY_FEATURES, TEXT),
    value: str = MISSING_TEXT,
) -> DataFrame:
    """Fill nulls in string ``columns``. Empty strings are left unchanged."""
    return table.fillna(value, list(columns))


def derive_features(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Cast, repair and derive columns without dropping rows or columns or filling nulls."""
    return (
        raw.transform(cast_integers)
        .transform(repair_codes)
        .transform(add_durations, rules.time_zone)
        .transform(add_text, rules.text_columns)
    )


def prepare_campaigns(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean all rows, labelled or not, for scoring."""
    return (
        raw.transform(drop_unusable_columns)
        .transform(derive_features, rules)
        .drop(*_REPLACED_COLUMNS)
        .transform(fill_numbers, value=rules.missing_number)
        .transform(fill_texts, value=rules.missing_text)
    )


def clean_campaigns(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Clean campaigns for training, keeping only rows with a valid label."""
    return keep_valid_labels(prepare_campaigns(raw, rules))
