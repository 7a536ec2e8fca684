"""Validate and parse archived CSV lines, keeping each result traceable to its file and line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.schema import CSV_SCHEMA, EXPORT_COLUMNS
from pledgecast.sources.csv_records import LINE_DIALECT, fields, is_blank
from pledgecast.sources.line_tables import filter_data_lines

# Matches from a field's opening quote to the next quote not escaped by a backslash, or end of line.
_QUOTED_FIELD_PATTERN = rf'"(?<![^,]"){LINE_DIALECT.quoted}"?'


def count_fields(line: Column) -> Column:
    """Count the fields in a line according to ``LINE_DIALECT``, including empty fields."""
    unquoted = F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "")
    return F.size(F.split(unquoted, ","))


def malformed_lines(
    lines_df: DataFrame, n_columns: int = len(EXPORT_COLUMNS)
) -> DataFrame:
    """Return the lines that lenient parsing would pad (``short``) or truncate (``long``)."""
    n_fields = F.col("n_fields")
    return (
        filter_data_lines(lines_df)
        .withColumn("n_fields", count_fields(F.col("line")))
        .where(n_fields != n_columns)
        .withColumn("problem", F.when(n_fields < n_columns, "short").otherwise("long"))
    )


def parse_lines(lines_df: DataFrame, schema: str = CSV_SCHEMA) -> DataFrame:
    """Parse non-blank data lines into ``schema`` columns, keeping ``file_id`` and ``line_no``."""
    records_df = filter_data_lines(lines_df).where(~is_blank(F.col("line")))
    return records_df.select(
        "file_id", "line_no", fields(F.col("line"), schema, LINE_DIALECT)
    )
