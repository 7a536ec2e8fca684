"""File stream sources for landing directories, and backfills that replay tables through them."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pledgecast.schema import CSV_SCHEMA
from pledgecast.sources.files import read_csv_lines
from pledgecast.sources.filesystem import FileSystem
from pledgecast.sources.line_tables import restore_csv
from pledgecast.sources.scratch import create_scratch_folder
from pledgecast.streaming.tables import StreamedTable

# Cap micro-batch input per core so that a backlog cannot overload the cluster and a failed batch
# is cheap to retry.
BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def parquet_arrivals(
    spark: SparkSession, folder: str, schema: str | StructType
) -> DataFrame:
    """Stream rows from Parquet files arriving under ``folder``."""
    return _create_stream_reader(spark).schema(schema).parquet(folder)


def csv_arrivals(
    spark: SparkSession, folder: str, schema: str = CSV_SCHEMA
) -> DataFrame:
    """Stream records from CSV files arriving under ``folder``. Each file must have a header."""
    return read_csv_lines(_create_stream_reader(spark), folder, schema)


def read_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from text files arriving under ``folder``."""
    return _create_stream_reader(spark).text(folder).toDF("line")


def replay(
    history: DataFrame, target: StreamedTable, n_deliveries: int = 3
) -> DataFrame:
    """Backfill ``target`` by replaying ``history`` as a stream, and return the resulting table.

    Rows are distributed across ``n_deliveries`` deliveries regardless of event time. The query is
    started and stopped once per delivery, as it would be in a scheduled job.
    """
    return _run_replay(
        _assign_deliveries(history, n_deliveries).write.partitionBy("delivery").parquet,
        partial(parquet_arrivals, history.sparkSession, schema=history.schema),
        target,
    )


def replay_csv(
    lines: DataFrame, target: StreamedTable, n_deliveries: int = 3
) -> DataFrame:
    """Like ``replay``, but restore archived CSV lines and stream them as CSV files."""
    return _run_replay(
        partial(
            restore_csv,
            _assign_deliveries(lines, n_deliveries),
            partition_by=["delivery"],
        ),
        partial(csv_arrivals, lines.sparkSession),
        target,
    )


def _assign_deliveries(df: DataFrame, n_deliveries: int) -> DataFrame:
    return df.withColumn("delivery", F.monotonically_increasing_id() % n_deliveries)


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )


def _run_replay(
    write_deliveries: Callable[[str], None],
    read_stream: Callable[[str], DataFrame],
    target: StreamedTable,
) -> DataFrame:
    scratch_dir = create_scratch_folder(target.spark)
    staging_dir = f"{scratch_dir}/waiting"
    landing_dir = f"{scratch_dir}/landing"
    fs = FileSystem(target.spark, scratch_dir)
    write_deliveries(staging_dir)
    fs.make_folder(landing_dir)
    stream = read_stream(landing_dir)
    for name in fs.names(staging_dir):
        if name.startswith("delivery="):
            fs.move(f"{staging_dir}/{name}", f"{landing_dir}/{name}")
            target.catch_up(stream)
    return target.read()
