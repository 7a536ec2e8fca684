"""Queries that build the cleaned tables and audit the changes made by cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.functions.times import days_between, hours_between, local_time_text
from pledgecast.jobs.merge import CampaignTable
from pledgecast.operators import auditing, cleaning
from pledgecast.plans import inputs
from pledgecast.schema import INTEGER_COLUMNS, KEY, LABEL
from pledgecast.sources.files import write_parquet
from pledgecast.sources.scratch import create_scratch_folder


def clean_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned ended campaigns to Parquet and return them for features and models."""
    return write_parquet(
        inputs.clean(spark, data_dir), f"{create_scratch_folder(spark)}/clean"
    )


def clean_live_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean live campaigns for scoring, using the same transformations as ended campaigns."""
    return inputs.live(spark, data_dir)


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the seven numeric string columns to integers. Invalid values become null."""
    raw = inputs.table(spark, data_dir, "campaigns")
    return cleaning.cast_integers(raw.select(KEY, *INTEGER_COLUMNS))


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values preserved, truncated or nulled by the integer cast, per numeric column."""
    return auditing.audit_integer_casts(inputs.table(spark, data_dir, "campaigns"))


def repair_country_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a repaired country or currency, showing the old and new values."""
    repairs = auditing.find_code_repairs(inputs.table(spark, data_dir, "campaigns"))
    return repairs.select(KEY, "country", "currency", "country2", "currency2")


def campaign_durations(
    spark: SparkSession, data_dir: str, time_zone: str = "America/New_York"
) -> DataFrame:
    """Return local launch and deadline times, local and UTC day counts, and preparation hours."""
    created, launch, deadline = map(F.col, ("created_at", "launched_at", "deadline"))
    raw = inputs.table(spark, data_dir, "campaigns").select(
        KEY, created, launch, deadline
    )
    return cleaning.cast_integers(raw).select(
        KEY,
        local_time_text(launch, time_zone).alias("launched_local"),
        local_time_text(deadline, time_zone).alias("deadline_local"),
        days_between(launch, deadline, time_zone).alias("days_local"),
        days_between(launch, deadline).alias("days_utc"),
        hours_between(created, launch).alias("hours_prepa"),
    )


def invalid_label_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the full rows with invalid labels and list them with their rejection reasons."""
    rejected = auditing.find_invalid_labels(inputs.table(spark, data_dir, "campaigns"))
    quarantine = write_parquet(rejected, f"{create_scratch_folder(spark)}/quarantine")
    return quarantine.select(KEY, F.col(LABEL).alias("raw_status"), "reason", "shifted")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped, repaired or filled by each cleaning rule."""
    return auditing.cleaning_audit(inputs.table(spark, data_dir, "campaigns"))


def merge_campaign_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's corrections and new outcomes into the cleaned table and return it."""
    target = CampaignTable(spark, create_scratch_folder(spark))
    target.store(inputs.clean(spark, data_dir))
    target.merge(inputs.table(spark, data_dir, "campaign_feed"))
    return target.read()
