"""Ingestion queries that read, write and validate the export files."""

from pyspark.sql import DataFrame, SparkSession

from pledgecast.jobs.preprocess import preprocess
from pledgecast.operators import csv_lines, profiling
from pledgecast.operators.auditing import cleaning_audit
from pledgecast.plans import inputs
from pledgecast.schema import CSV_SCHEMA, EXPORT_COLUMNS
from pledgecast.sources import files
from pledgecast.sources.csv_records import STANDARD_DIALECT
from pledgecast.sources.line_tables import restore_multiline_csv
from pledgecast.sources.scratch import create_scratch_folder


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export as one record per line, keeping malformed and column-shifted rows."""
    return files.read_csv(spark, inputs.csv_files(spark, data_dir), CSV_SCHEMA)


def csv_scan_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export per RFC 4180, so embedded quotes and newlines do not shift columns."""
    export_dir = f"{create_scratch_folder(spark)}/export"
    restore_multiline_csv(
        inputs.table(spark, data_dir, "campaign_csv_lines"), export_dir
    )
    return files.read_csv(spark, export_dir, CSV_SCHEMA, dialect=STANDARD_DIALECT)


def csv_dialect_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cleaning audits for both CSV dialects to quantify rows lost to column shifts."""
    line_audit = cleaning_audit(csv_scan(spark, data_dir)).toDF(
        "measure", "line_dialect"
    )
    standard_audit = cleaning_audit(csv_scan_standard(spark, data_dir))
    return line_audit.join(
        standard_audit.toDF("measure", "standard_dialect"), "measure"
    )


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines with the wrong field count, recording their file and line number."""
    malformed = csv_lines.malformed_lines(
        inputs.table(spark, data_dir, "campaign_csv_lines")
    )
    return files.write_parquet(malformed, f"{create_scratch_folder(spark)}/quarantine")


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV export's row count, column count and inferred column types."""
    return profiling.table_profile(csv_scan(spark, data_dir))


def csv_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's schema to identify files that widen a column's type to string."""
    records = csv_lines.parse_lines(inputs.table(spark, data_dir, "campaign_csv_lines"))
    return profiling.infer_types(records, EXPORT_COLUMNS, by=["file_id"]).drop(
        "column_no"
    )


def preprocess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and clean the CSV export, and return the cleaned table as written."""
    export_dir = inputs.csv_files(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    return preprocess(
        spark,
        export_dir,
        f"{output_dir}/clean",
        f"{output_dir}/reports",
        schema=CSV_SCHEMA,
    )


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all lines from the text files, including blank lines."""
    return files.read_text(spark, inputs.text_files(spark, data_dir))


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw campaigns using the schema stored in their Parquet files."""
    return files.read_parquet(spark, inputs.table_path(data_dir, "campaigns"))


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV export to Parquet unchanged, enabling column pruning on later reads."""
    return files.write_parquet(
        csv_scan(spark, data_dir), f"{create_scratch_folder(spark)}/export"
    )
