"""Individual cleaning steps, run in isolation to trace where a bad value is introduced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.functions.times import local_time_text
from pledgecast.operators import cleaning, export_reports
from pledgecast.plans import inputs
from pledgecast.schema import (
    CATEGORY_FEATURES,
    KEY,
    LABEL,
    NUMERIC_FEATURES,
    TEXT,
    TEXT_COLUMNS,
)

_TIME_COLUMNS = ("created_at", "launched_at", "deadline", "state_changed_at")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key and the raw goal, backer count and label, pruning all other columns."""
    return _load_raw_campaigns(spark, data_dir).select(
        KEY, "goal", "backers_count", LABEL
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop export columns that are uninformative or leak the label."""
    return cleaning.drop_unusable_columns(_load_raw_campaigns(spark, data_dir))


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived features before imputation, with missing values still null."""
    return _load_derived_features(spark, data_dir).select(
        KEY, *NUMERIC_FEATURES, *CATEGORY_FEATURES, TEXT
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full raw rows whose country is ``False``, which indicates shifted columns."""
    return export_reports.find_shifted_rows(_load_raw_campaigns(spark, data_dir))


def filter_valid_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and label of campaigns with a valid label (failed or succeeded)."""
    labels = cleaning.cast_integers(
        _load_raw_campaigns(spark, data_dir).select(KEY, LABEL)
    )
    return cleaning.keep_valid_labels(labels)


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing goals and durations with -1."""
    return cleaning.fill_numbers(
        _load_derived_features(spark, data_dir).select(KEY, *NUMERIC_FEATURES)
    )


def fill_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing categorical values and text with ``unknown``."""
    return cleaning.fill_texts(
        _load_derived_features(spark, data_dir).select(KEY, *CATEGORY_FEATURES, TEXT)
    )


def lowercase_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the name, description and keywords."""
    return cleaning.add_text(_load_raw_campaigns(spark, data_dir)).select(
        KEY, *TEXT_COLUMNS
    )


def concat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the three text columns; the result is null if any input is null."""
    return cleaning.add_text(_load_raw_campaigns(spark, data_dir)).select(KEY, TEXT)


def epoch_to_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the four epoch timestamp columns as UTC datetime strings."""
    formatted_cols = [
        local_time_text(F.col(name)).alias(name) for name in _TIME_COLUMNS
    ]
    return _load_timestamps(spark, data_dir).select(KEY, *formatted_cols)


def campaign_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the launch time, the deadline and their difference in UTC calendar days."""
    durations = cleaning.add_durations(_load_timestamps(spark, data_dir))
    return durations.select(KEY, "launched_at", "deadline", "days_campaign")


def preparation_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creation time, the launch time and their difference in hours."""
    durations = cleaning.add_durations(_load_timestamps(spark, data_dir))
    return durations.select(KEY, "created_at", "launched_at", "hours_prepa")


def repair_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw country and currency alongside the repaired country."""
    repaired = cleaning.repair_codes(_load_raw_campaigns(spark, data_dir))
    return repaired.select(KEY, "country", "currency", "country2")


def repair_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw currency alongside the repaired currency."""
    return cleaning.repair_codes(_load_raw_campaigns(spark, data_dir)).select(
        KEY, "currency", "currency2"
    )


def _load_raw_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.table(spark, data_dir, "campaigns")


def _load_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cast_integers(
        _load_raw_campaigns(spark, data_dir).select(KEY, *_TIME_COLUMNS)
    )


def _load_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.derive_features(drop_columns(spark, data_dir))
