"""Standard data quality reports for reviewing a raw campaign export before use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.functions.codes import SHIFT_MARKER
from pledgecast.operators import profiling
from pledgecast.operators.cleaning import cast_integers, is_valid_label
from pledgecast.schema import KEY, LABEL

_SUMMARY_COLUMNS = ("goal", "backers_count", LABEL)
_CATEGORICAL_COUNT_COLUMNS = ("disable_communication", "country", "currency")
_NUMERIC_COUNT_COLUMNS = ("state_changed_at", "backers_count")


def numeric_summary(raw: DataFrame) -> DataFrame:
    """Compute summary statistics for goal, backers and label to spot outliers and bad labels."""
    return profiling.describe(
        cast_integers(raw, _SUMMARY_COLUMNS), _SUMMARY_COLUMNS
    ).drop("n_missing")


def frequent_values(raw: DataFrame, k: int = 100) -> DataFrame:
    """Return the most frequent flags, codes, state change times and backer counts."""
    typed = cast_integers(raw, _NUMERIC_COUNT_COLUMNS)
    return profiling.most_frequent_per_column(
        typed, _CATEGORICAL_COUNT_COLUMNS + _NUMERIC_COUNT_COLUMNS, k
    )


def code_pairs(raw: DataFrame, k: int = 50) -> DataFrame:
    """Return the most frequent raw (country, currency) pairs to spot mismatched codes."""
    return profiling.most_frequent(raw, ["country", "currency"], k)


def find_shifted_rows(raw: DataFrame) -> DataFrame:
    """Return rows whose values are shifted one column to the right."""
    return raw.where(F.col("country") == SHIFT_MARKER)


def shifted_currencies(raw: DataFrame, k: int = 50) -> DataFrame:
    """Return the top currency values in shifted rows. The repair expects country codes here."""
    return profiling.most_frequent(find_shifted_rows(raw), ["currency"], k)


def distinct_deadlines(raw: DataFrame) -> DataFrame:
    """Return the distinct deadlines, in epoch seconds."""
    return profiling.distinct_values(cast_integers(raw, ["deadline"]), ["deadline"])


def class_balance(raw: DataFrame) -> DataFrame:
    """Count rows per label, including invalid labels that cleaning will drop."""
    distribution = profiling.value_distribution(cast_integers(raw, [LABEL]), LABEL)
    return distribution.withColumn("is_valid", is_valid_label(F.col(LABEL)))


def preview_goals(raw: DataFrame, n: int = 30) -> DataFrame:
    """Return a deterministic preview of goals and labels."""
    return profiling.preview(
        cast_integers(raw, ["goal", LABEL]), [KEY, "goal", LABEL], n
    )
