"""Approximate profiling queries for tables too large for routine exact profiling."""

from pyspark.sql import DataFrame, SparkSession

from pledgecast.execution import repartition_for_cores
from pledgecast.operators import sketches
from pledgecast.operators.cleaning import clean_campaigns
from pledgecast.plans import inputs
from pledgecast.schema import EXPORT_COLUMNS, NUMERIC_FEATURES


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column."""
    return sketches.approx_distinct(
        inputs.table(spark, data_dir, "campaigns"), EXPORT_COLUMNS
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles that split each numeric feature into 32 equal-frequency bins."""
    return sketches.approx_quantiles(inputs.clean(spark, data_dir), NUMERIC_FEATURES)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent words at a 0.1% support threshold without counting every word."""
    return sketches.approx_frequent_words(
        repartition_for_cores(inputs.table(spark, data_dir, "text_lines"))
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct terms, to show when the vocabulary limit is hit."""
    campaigns = inputs.with_launch_month(
        repartition_for_cores(inputs.table(spark, data_dir, "campaigns"))
    )
    launched = clean_campaigns(campaigns).where("launch_month is not null")
    return sketches.approx_vocabulary_growth(launched, "launch_month")
