"""Data profiling queries for the raw export and outcome summaries for the clean campaigns."""

from pyspark.sql import DataFrame, SparkSession

from pledgecast.operators import export_reports, outcomes, profiling
from pledgecast.operators.cleaning import clean_campaigns
from pledgecast.plans import inputs
from pledgecast.schema import CATEGORY_FEATURES, RAW_COLUMNS


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for goal, backer count and label before cleaning."""
    return export_reports.numeric_summary(inputs.table(spark, data_dir, "campaigns"))


def value_counts(
    spark: SparkSession, data_dir: str, column: str = "country"
) -> DataFrame:
    """Return the full frequency table of a raw column, including rare invalid values."""
    return profiling.value_counts(inputs.table(spark, data_dir, "campaigns"), [column])


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent values of each flag, code and post-launch column."""
    return export_reports.frequent_values(inputs.table(spark, data_dir, "campaigns"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per label before invalid labels are dropped."""
    return export_reports.class_balance(inputs.table(spark, data_dir, "campaigns"))


def pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent raw (country, currency) pairs."""
    return export_reports.code_pairs(inputs.table(spark, data_dir, "campaigns"))


def filtered_counts(
    spark: SparkSession, data_dir: str, column: str = "currency"
) -> DataFrame:
    """Return the full frequency table of a raw column for rows with shifted columns."""
    shifted = export_reports.find_shifted_rows(
        inputs.table(spark, data_dir, "campaigns")
    )
    return profiling.value_counts(shifted, [column])


def shifted_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent currency values in rows with shifted columns."""
    return export_reports.shifted_currencies(inputs.table(spark, data_dir, "campaigns"))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (country, currency) pairs in the cleaned model input."""
    return profiling.distinct_values(inputs.clean(spark, data_dir), CATEGORY_FEATURES)


def distinct_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct deadlines, with a single null for all unparseable values."""
    return export_reports.distinct_deadlines(inputs.table(spark, data_dir, "campaigns"))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, exact cardinality and maximum length for each raw string column."""
    return profiling.profile_completeness(
        inputs.table(spark, data_dir, "campaigns"), RAW_COLUMNS
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the goal and label of the 30 rows with the lowest project IDs."""
    return export_reports.preview_goals(inputs.table(spark, data_dir, "campaigns"))


def outcomes_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and successful campaigns per country after cleaning."""
    return outcomes.outcomes_by_country(inputs.clean(spark, data_dir))


def outcomes_by_creator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the campaign count and success rate for each creator."""
    return outcomes.outcomes_by_creator(inputs.clean(spark, data_dir))


def outcomes_by_launch_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate per launch month, to check for drift over time."""
    campaigns = inputs.with_launch_month(inputs.table(spark, data_dir, "campaigns"))
    return outcomes.success_rates(clean_campaigns(campaigns), "launch_month")


def describe_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise goal, duration and preparation time by currency and outcome."""
    return outcomes.describe_by_outcome(inputs.clean(spark, data_dir))
