"""Loaders for the raw tables in a data directory and the derived views shared by queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast import schema
from pledgecast.execution import repartition_for_cores
from pledgecast.functions.numbers import lenient_integer
from pledgecast.functions.times import utc_month
from pledgecast.operators.cleaning import clean_campaigns, prepare_campaigns
from pledgecast.operators.splitting import TEST_SPLIT
from pledgecast.sources.files import read_parquet
from pledgecast.sources.line_tables import restore_csv, restore_text
from pledgecast.sources.scratch import create_scratch_folder

_SCHEMAS = {
    "campaigns": schema.CAMPAIGNS_SCHEMA,
    "live_campaigns": schema.LIVE_CAMPAIGNS_SCHEMA,
    "campaign_feed": schema.FEED_SCHEMA,
    "campaign_csv_lines": schema.LINES_SCHEMA,
    "text_lines": schema.LINES_SCHEMA,
    "documents": schema.DOCUMENTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path for table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table from ``data_dir`` with its predefined schema."""
    return read_parquet(spark, table_path(data_dir, name), _SCHEMAS[name])


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the ended campaigns."""
    return clean_campaigns(table(spark, data_dir, "campaigns"))


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the ended campaigns, repartitioned across all cores for text processing."""
    return clean_campaigns(repartition_for_cores(table(spark, data_dir, "campaigns")))


def training_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the ``corpus`` into training and test sets."""
    return TEST_SPLIT.split(corpus(spark, data_dir))


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training set."""
    return corpus(spark, data_dir).where(TEST_SPLIT.learns())


def live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the live campaigns."""
    return prepare_campaigns(table(spark, data_dir, "live_campaigns"))


def live_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the live campaigns, repartitioned across all cores for text processing."""
    return prepare_campaigns(
        repartition_for_cores(table(spark, data_dir, "live_campaigns"))
    )


def with_launch_month(raw: DataFrame) -> DataFrame:
    """Add the UTC launch month to raw campaigns before cleaning drops ``launched_at``."""
    return raw.withColumn(
        "launch_month", utc_month(lenient_integer(F.col("launched_at")))
    )


def csv_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived CSV export to a scratch directory and return its path."""
    export_dir = f"{create_scratch_folder(spark)}/export"
    restore_csv(table(spark, data_dir, "campaign_csv_lines"), export_dir)
    return export_dir


def text_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived text files to a scratch directory and return its path."""
    text_dir = f"{create_scratch_folder(spark)}/text"
    restore_text(table(spark, data_dir, "text_lines"), text_dir)
    return text_dir
