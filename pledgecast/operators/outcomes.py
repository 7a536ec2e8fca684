"""Success rates and outcome breakdowns for cleaned campaigns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.operators.cleaning import MISSING_NUMBER
from pledgecast.operators.profiling import describe, value_counts
from pledgecast.schema import KEY, LABEL, NUMERIC_FEATURES


def success_rates(campaigns: DataFrame, by: str, *extra_aggs: Column) -> DataFrame:
    """Compute row count, any ``extra_aggs``, success count and success rate per value of ``by``."""
    counts = campaigns.groupBy(by).agg(
        F.count("*").alias("n_rows"), *extra_aggs, F.sum(LABEL).alias("n_succeeded")
    )
    return counts.withColumn("success_rate", F.try_divide("n_succeeded", "n_rows"))


def outcomes_by_country(campaigns: DataFrame) -> DataFrame:
    """Count failed and successful campaigns per country."""
    return value_counts(campaigns, ["country2", LABEL])


def outcomes_by_creator(campaigns: DataFrame) -> DataFrame:
    """Compute the project count, country count and success rate for each creator.

    The distinct counts shuffle on both the creator and the counted value, so a skewed creator
    (such as an agency with a large share of the rows) is distributed across all tasks.
    """
    return success_rates(
        campaigns,
        "creator_id",
        F.count_distinct(KEY).alias("n_projects"),
        F.count_distinct("country2").alias("n_countries"),
    )


def describe_by_outcome(
    campaigns: DataFrame, sentinel: int = MISSING_NUMBER
) -> DataFrame:
    """Summarise numeric features per currency and outcome, treating ``sentinel`` as null."""
    masked = campaigns.withColumns(
        {col: F.nullif(col, F.lit(sentinel)) for col in NUMERIC_FEATURES}
    )
    statistics = describe(masked, NUMERIC_FEATURES, by=["currency2", LABEL])
    return statistics.withColumnRenamed("column_name", "feature")
