"""DataFrame builders and assertion helpers for tests. All campaign data here is synthetic."""

import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pledgecast.schema import (
    CAMPAIGNS_SCHEMA,
    EXPORT_COLUMNS,
    FEED_SCHEMA,
    LINES_SCHEMA,
)
from pledgecast.sources.records import from_records

HEADER = ",".join(EXPORT_COLUMNS)
SECONDS_PER_DAY = 86_400
LAUNCH_TIMESTAMP = 1_600_000_000
FEED_START = datetime(2024, 1, 1, tzinfo=UTC)

VALID_CAMPAIGN = {
    "project_id": 1,
    "creator_id": 7,
    "name": "Night Garden",
    "description": "A picture book",
    "goal": "5000.0",
    "keywords": "night-garden",
    "disable_communication": "False",
    "country": "US",
    "currency": "USD",
    "deadline": str(LAUNCH_TIMESTAMP + 30 * SECONDS_PER_DAY),
    "state_changed_at": str(LAUNCH_TIMESTAMP + 30 * SECONDS_PER_DAY),
    "created_at": str(LAUNCH_TIMESTAMP - 7_200),
    "launched_at": str(LAUNCH_TIMESTAMP),
    "backers_count": "12",
    "final_status": "1",
}

CLEAN_SCHEMA = (
    "project_id bigint, text string, days_campaign int, hours_prepa double, goal int, "
    "country2 string, currency2 string, final_status int"
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    names = StructType.fromDDL(schema).names
    return from_records(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )


def column(spark: SparkSession, field: str, values: Iterable) -> DataFrame:
    """Create a single-column DataFrame."""
    return table(spark, field, [(value,) for value in values])


def make_raw_campaigns(spark: SparkSession, *changes: dict) -> DataFrame:
    """Create one raw campaign per dict of overrides to ``VALID_CAMPAIGN``, with IDs from 1."""
    records = [
        {**VALID_CAMPAIGN, "project_id": project_id, **overrides}
        for project_id, overrides in enumerate(changes, 1)
    ]
    return from_records(spark, records, CAMPAIGNS_SCHEMA)


def make_clean_record(project_id: int, **changes) -> dict:
    """Build a cleaned campaign record with the fields the models use."""
    return {
        "project_id": project_id,
        "text": "night garden",
        "days_campaign": 30,
        "hours_prepa": 2.0,
        "goal": 5000,
        "country2": "US",
        "currency2": "USD",
        "final_status": project_id % 2,
        **changes,
    }


def make_clean_campaigns(spark: SparkSession, *changes: dict) -> DataFrame:
    """Create one cleaned campaign per dict of overrides, with IDs from 1."""
    records = [
        make_clean_record(project_id) | overrides
        for project_id, overrides in enumerate(changes, 1)
    ]
    return from_records(spark, records, CLEAN_SCHEMA)


def make_snapshot(
    snapshot_id: int, project_id: int, hour: float | None, delay: float = 0, **changes
):
    """Build a snapshot observed ``hour`` hours into the feed and received ``delay`` hours later."""
    event_time = FEED_START + timedelta(hours=hour or 0)
    return {
        **VALID_CAMPAIGN,
        "snapshot_id": snapshot_id,
        "project_id": project_id,
        "observed_at": None if hour is None else event_time,
        "received_at": event_time + timedelta(hours=delay),
        **changes,
    }


def feed(spark: SparkSession, *snapshots: dict) -> DataFrame:
    """Create a campaign feed DataFrame from snapshots."""
    return from_records(spark, snapshots, FEED_SCHEMA)


def make_csv_line(**changes) -> str:
    """Format a valid campaign as a CSV line, inserting overrides without quoting or escaping."""
    return ",".join(str(value) for value in {**VALID_CAMPAIGN, **changes}.values())


def make_line_table(spark: SparkSession, *files: Sequence[str]) -> DataFrame:
    """Create a DataFrame of the files' lines in reverse order, numbering files and lines from 1."""
    lines = [
        (file_id, line_no, line)
        for file_id, file in enumerate(files, 1)
        for line_no, line in enumerate(file, 1)
    ]
    return table(spark, LINES_SCHEMA, reversed(lines))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return _sort_rows(tuple(row) for row in selected_df.collect())


def values(df: DataFrame, expression) -> list:
    """Collect the values of an expression in row order."""
    return [row[0] for row in df.select(expression).collect()]


def with_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, injecting a failure at the end of each task's first attempt."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    struct_df = df.repartition(3).selectExpr("struct(*) AS whole")
    return struct_df.mapInArrow(fail_once, struct_df.schema).select("whole.*")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of each action in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_latest_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    first_id = get_latest_execution_id() + 1
    yield plans
    executions = map(
        status_store.execution, range(first_id, get_latest_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def get_scan_columns(plans: Iterable[str], substring: str) -> list[set[str]]:
    """Return the columns read by each Parquet scan whose description contains ``substring``."""
    scans = re.findall(r"(?s)\) Scan parquet.*?ReadSchema: [^\n]*", "\n".join(plans))
    schemas = [scan.rpartition("struct<")[2] for scan in scans if substring in scan]
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the rows the block ``read``, ``shuffled`` and ``wrote``, set on exit.

    ``shuffled_bytes`` is the compressed size of the shuffled rows.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setJobGroup(job_group, "measured block")
    try:
        yield metrics
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job in map(tracker.getJobInfo, job_ids)
        for stage_id in job.stageIds
    }
    # Long sessions evict skipped stages first, even recent ones. No completed stage may be missing.
    stages = [
        status_store.lastStageAttempt(n) for n in stage_ids if tracker.getStageInfo(n)
    ]
    completed_stages = [
        stage for stage in stages if stage.status().name() == "COMPLETE"
    ]
    assert len(completed_stages) == sum(
        status_store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    for stage in completed_stages:
        metrics["read"] += stage.inputRecords()
        metrics["shuffled"] += stage.shuffleWriteRecords()
        metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
        metrics["wrote"] += stage.outputRecords()


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def working_ahead(work: Callable, cases: Iterable[tuple]) -> Iterator[Callable]:
    """Run each ``work(*case)`` in a thread pool and yield a function that awaits a case's result.

    Queries on small tables are dominated by planning and scheduling, so they run well concurrently.
    """
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {case: pool.submit(work, *case) for case in cases}

    def get_result(*case):
        return work(*case) if futures[case].cancel() else futures[case].result()

    try:
        yield get_result
    finally:
        pool.shutdown(cancel_futures=True)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else str(path)
            conn.read_parquet(files).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows are equal, ignoring order and allowing a small tolerance for floats."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB statement."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        zip(*actual.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_rows(unsorted_rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value):
        return (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return sorted(unsorted_rows, key=lambda row: [sort_key(value) for value in row])
