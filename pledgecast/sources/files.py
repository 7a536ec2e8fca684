"""Readers and writers for CSV, text and Parquet files."""

from types import MappingProxyType

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pledgecast.sources.csv_records import LINE_DIALECT, Dialect, fields, join_records

# Only the CSV source supports per-file headers. Setting all of its special characters to a carriage
# return, which never occurs within a line, makes it pass lines through unchanged.
WHOLE_LINE_OPTIONS = MappingProxyType(
    {
        **dict.fromkeys(("sep", "quote", "escape", "comment"), "\r"),
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    dialect: Dialect = LINE_DIALECT,
    header: bool = True,
    infer_types: bool = False,
) -> DataFrame:
    """Read the CSV files under ``path``, padding or truncating records of any width to the schema.

    A ``schema`` maps columns by position. Without one, names come from the header and all columns
    are strings, unless ``infer_types`` enables schema inference, which takes an extra pass.
    """
    if schema is None:
        multi_line = dialect.multi_line and infer_types
        probe = spark.read.options(escape=dialect.escape, multiLine=multi_line)
        probe_df = probe.csv(
            path, header=header, inferSchema=infer_types, recursiveFileLookup=True
        )
        schema = probe_df.schema.toDDL()
    reader = spark.read.option("recursiveFileLookup", True)
    if not dialect.multi_line:
        return read_csv_lines(reader, path, schema, dialect, header)
    lines = reader.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("piece"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )
    records = join_records(lines).where(~(F.col("is_header") & F.lit(header)))
    return records.select(fields(F.col("record"), schema, dialect))


def read_csv_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: str,
    dialect: Dialect = LINE_DIALECT,
    header: bool = True,
) -> DataFrame:
    """Read one record per non-blank line, in batch or streaming mode, without a shuffle."""
    lines = (
        reader.options(**WHOLE_LINE_OPTIONS, header=header)
        .schema("line string")
        .csv(path)
    )
    return lines.select(fields(F.col("line"), schema, dialect))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as one ``line`` per row, blank lines included."""
    return spark.read.text(path, recursiveFileLookup=True).toDF("line")


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, *, append: bool = False) -> DataFrame:
    """Write unpartitioned Parquet and return the table read back from ``path``.

    If ``path`` exists, the write fails without modifying it, unless ``append`` is set.
    """
    df.write.parquet(path, mode="append" if append else "errorifexists")
    return read_parquet(df.sparkSession, path, df.schema)
