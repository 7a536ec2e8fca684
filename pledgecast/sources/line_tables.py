"""Restore text and CSV files from a line table, ``(file_id, line_no, line)``.

Exports are archived in this format. Large archived files are restored as multiple part files, so
no single task has to write or read one in full.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.schema import EXPORT_COLUMNS
from pledgecast.sources.csv_records import join_records
from pledgecast.sources.files import WHOLE_LINE_OPTIONS

HEADER_LINE_NO = 1
LINES_PER_CHUNK = 100_000

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_NUMBER_BITS = 33


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and empty or space-only lines from archived CSV lines."""
    return _drop_headers(lines).where(F.trim("line") != "")


def restore_text(lines: DataFrame, path: str) -> None:
    """Write the lines as text files, in no particular order and without a shuffle."""
    lines.select("line").write.text(path)


def restore_csv(
    lines: DataFrame,
    path: str,
    columns: Sequence[str] = EXPORT_COLUMNS,
    partition_by: Sequence[str] = (),
) -> None:
    """Write single-line records as CSV files, each with a header, without a shuffle."""
    records = filter_data_lines(lines).select(
        *partition_by, F.col("line").alias(",".join(columns))
    )
    writer = records.write.options(
        **WHOLE_LINE_OPTIONS, emptyValue="", maxRecordsPerFile=0
    )
    writer.partitionBy(*partition_by).csv(path, header=True)


def restore_multiline_csv(
    lines: DataFrame,
    path: str,
    columns: Sequence[str] = EXPORT_COLUMNS,
    lines_per_chunk: int = LINES_PER_CHUNK,
) -> None:
    """Write complete RFC 4180 records as CSV files, each with a header.

    ``lines_per_chunk`` limits how many lines one task sorts and does not affect the records.
    """
    chunk_id = F.expr(f"line_no div {lines_per_chunk:d}")
    data_lines = _drop_headers(lines).withColumns(
        {"file": F.col("file_id"), "piece": chunk_id}
    )
    is_first_in_partition = F.monotonically_increasing_id() % 2**_ROW_NUMBER_BITS == 0
    with_header = F.concat_ws(
        "\n", F.when(is_first_in_partition, ",".join(columns)), "record"
    )
    join_records(data_lines).select(with_header).write.option(
        "maxRecordsPerFile", 0
    ).text(path)


def _drop_headers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") != HEADER_LINE_NO)
