"""Tests for streaming tables with late and duplicate data, restarts and crash recovery."""

import math
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pledgecast.ml.models import fit_tree
from pledgecast.schema import CAMPAIGNS_SCHEMA, FEED_SCHEMA
from pledgecast.sources import sorted_tables
from pledgecast.sources.filesystem import FileSystem
from pledgecast.sources.manifests import ManifestLog
from pledgecast.streaming import arrivals
from pledgecast.streaming.campaigns import (
    CleanExports,
    DailyDefects,
    LatestCampaigns,
    OutcomesByCountry,
)
from pledgecast.streaming.scoring import SnapshotScores, WeeklyAccuracy
from pledgecast.streaming.text import TermWeights, WordCounts
from tests.support import (
    HEADER,
    assert_same_rows,
    make_clean_campaigns,
    make_csv_line,
    executed_plans,
    feed,
    make_raw_campaigns,
    rows,
    rows_moved,
    make_snapshot,
)


@pytest.fixture
def landing(tmp_path) -> Path:
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def deliver(spark, landing):
    """Return a helper that lands snapshots, runs a table's stream until caught up, and stops it."""

    def ingest_snapshots(table, *snapshots) -> None:
        if snapshots:
            feed(spark, *snapshots).coalesce(1).write.parquet(
                str(landing), mode="append"
            )
        table.catch_up(arrivals.parquet_arrivals(spark, str(landing), FEED_SCHEMA))

    return ingest_snapshots


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that fails the nth upcoming commit, before or after it becomes visible."""
    original_commit = ManifestLog.commit

    def inject_failure(commit_no: int, visible: bool) -> None:
        attempts = []

        def failing_commit(log, batch_id, retained, write):
            attempts.append(batch_id)
            if len(attempts) != commit_no:
                return original_commit(log, batch_id, retained, write)

            def write_and_fail(target):
                write(target)
                raise OSError("crashed")

            original_commit(
                log, batch_id, retained, write if visible else write_and_fail
            )
            raise OSError("crashed")

        monkeypatch.setattr(ManifestLog, "commit", failing_commit)

    return inject_failure


@pytest.fixture(scope="module")
def small_goals_succeed(spark):
    outcomes = [{"goal": 10, "final_status": 1}, {"goal": 5000, "final_status": 0}]
    return fit_tree(make_clean_campaigns(spark, *outcomes))


def test_older_snapshot_does_not_overwrite_newer_one(spark, path, deliver):
    latest = make_snapshot(2, project_id=1, hour=5, description=None, final_status="17")
    deliver(LatestCampaigns(spark, path), make_snapshot(1, project_id=1, hour=1))
    deliver(
        LatestCampaigns(spark, path), latest, make_snapshot(3, project_id=2, hour=None)
    )
    deliver(
        LatestCampaigns(spark, path),
        make_snapshot(4, project_id=1, hour=2, delay=400),
        latest,
    )
    current_df = LatestCampaigns(spark, path).read()
    assert rows(
        current_df, "project_id", "snapshot_id", "description", "final_status"
    ) == [
        (1, 2, None, None),
        (2, 3, "a picture book", 1),
    ]


@pytest.mark.parametrize(
    ("commit_no", "visible"), [(1, False), (1, True), (2, False), (2, True)]
)
def test_corrections_update_counts_exactly_once_after_crash(
    spark, path, deliver, crash, commit_no, visible
):
    counts = OutcomesByCountry(spark, path)
    deliver(
        counts,
        make_snapshot(1, project_id=1, hour=3),
        make_snapshot(2, 2, hour=3, country="GB"),
    )
    assert rows(counts.read()) == [("GB", 1, 1), ("US", 1, 1)]

    crash(commit_no, visible)
    with pytest.raises(Exception, match="crashed"):
        deliver(
            counts,
            make_snapshot(3, project_id=2, hour=4, final_status="0"),
            make_snapshot(4, project_id=1, hour=1, final_status="0"),
            make_snapshot(5, project_id=1, hour=9, final_status=None),
        )
    deliver(OutcomesByCountry(spark, path))
    assert rows(counts.read()) == [("US", 0, 1), ("US", 1, 1)]


@pytest.mark.parametrize("visible", [False, True])
def test_daily_defects_count_late_snapshots_and_ignore_duplicates(
    spark, path, deliver, crash, visible
):
    defects = DailyDefects(spark, path)
    on_time = make_snapshot(1, project_id=1, hour=23, delay=1)
    late = make_snapshot(
        2, project_id=1, hour=23, delay=480, country="False", currency="US", goal="x"
    )
    deliver(
        defects, on_time, make_snapshot(3, project_id=2, hour=None, delay=5, name=None)
    )
    crash(1, visible)
    with pytest.raises(Exception, match="crashed"):
        deliver(defects, late, on_time)
    deliver(defects, late)
    deliver(defects)
    assert rows(defects.read()) == [
        (None, 1, 0, 0, 0, 0, 1),
        (date(2024, 1, 1), 2, 1, 1, 1, 1, 0),
    ]


def test_word_counts_are_correct_before_and_after_compaction(spark, landing, path):
    counts = WordCounts(spark, path)
    counts.max_parts = 3
    assert rows(counts.read()) == []
    for batch_no in range(1, 6):
        (landing / f"{batch_no}.txt").write_text("Ab ab\n\n")
        counts.catch_up(arrivals.read_text_stream(spark, str(landing)))
        assert rows(counts.read()) == [("", batch_no), ("ab", 2 * batch_no)]
        assert bool(counts.superseded()) == (batch_no == 5)

    for stale_path in map(Path, counts.superseded()):
        assert not any(stale_path.name in file for file in counts.read().inputFiles())


def test_running_stream_ingests_new_files(spark, landing, path):
    counts = WordCounts(spark, path)
    query = counts.start(
        arrivals.read_text_stream(spark, str(landing)), every="100 milliseconds"
    )
    try:
        for batch_no in (1, 2):
            spark.sql("select 'word'").write.mode("append").text(str(landing))
            query.processAllAvailable()
            assert rows(counts.read()) == [("word", batch_no)]
    finally:
        query.stop()


def test_idf_of_existing_terms_uses_total_document_count(spark, landing, path):
    weights = TermWeights(spark, path)
    for name in ("early early", "the"):
        batch_df = make_raw_campaigns(
            spark, {"name": name, "description": "", "keywords": ""}
        )
        batch_df.write.parquet(str(landing), mode="append")
        weights.catch_up(
            arrivals.parquet_arrivals(spark, str(landing), CAMPAIGNS_SCHEMA)
        )
    assert_same_rows(weights.read().collect(), [("early", 2, 1, math.log(3 / 2))])


def test_exports_are_appended_once_and_keep_in_file_duplicates(spark, landing, path):
    exports = CleanExports(spark, path)
    assert rows(exports.read()) == []
    for name, keys in {"first": [1, 1], "second": [2], "empty": []}.items():
        lines = [
            HEADER,
            make_csv_line(final_status=9),
            *[make_csv_line(project_id=key) for key in keys],
        ]
        (landing / f"{name}.csv").write_text("\n".join(lines))
        for _ in range(2):
            exports.catch_up(arrivals.csv_arrivals(spark, str(landing)))
    assert rows(exports.read(), "project_id") == [("1",), ("1",), ("2",)]


def test_every_snapshot_is_scored_once(spark, path, deliver, small_goals_succeed):
    scores = SnapshotScores(spark, path, small_goals_succeed)
    low_goal_snapshot = make_snapshot(
        1, project_id=1, hour=1, goal="20", final_status=None
    )
    deliver(scores, low_goal_snapshot, low_goal_snapshot)
    deliver(
        scores,
        low_goal_snapshot,
        make_snapshot(2, project_id=1, hour=None, country="JP"),
    )
    assert rows(scores.read()) == [(1, 1, 1.0, 1), (2, 1, 0.0, 0)]


def test_weekly_accuracy_excludes_historical_campaigns(
    spark, path, deliver, small_goals_succeed
):
    history_df = make_raw_campaigns(spark, {"project_id": 9, "final_status": "junk"})
    weekly_accuracy = WeeklyAccuracy(spark, path, small_goals_succeed, history_df)
    sunday_night = make_snapshot(1, project_id=1, hour=167.9, goal="20")
    deliver(
        weekly_accuracy,
        sunday_night,
        make_snapshot(2, project_id=9, hour=1),
        make_snapshot(3, 2, hour=168),
    )
    deliver(
        weekly_accuracy,
        sunday_night,
        make_snapshot(4, 1, hour=0),
        make_snapshot(5, 3, None, final_status="0"),
    )
    assert rows(weekly_accuracy.read()) == [
        (None, 1, 0, 1, 1.0),
        (date(2024, 1, 1), 2, 2, 1, 0.5),
        (date(2024, 1, 8), 1, 1, 0, 0.0),
    ]


@pytest.mark.parametrize(
    "kind",
    [LatestCampaigns, OutcomesByCountry, DailyDefects, SnapshotScores, WeeklyAccuracy],
)
def test_small_batch_avoids_full_table_scan_shuffle_and_rewrite(
    spark, path, small_goals_succeed, monkeypatch, kind
):
    n_stored = 200_000
    default_cols = {
        name: F.lit(value) for name, value in make_snapshot(0, 0, hour=1).items()
    }
    id_cols = dict.fromkeys(("snapshot_id", "project_id"), F.col("id"))
    history_df = (
        spark.range(n_stored, numPartitions=2)
        .withColumns(default_cols | id_cols)
        .to(feed(spark).schema)
    )
    extra_args = {
        SnapshotScores: [small_goals_succeed],
        WeeklyAccuracy: [small_goals_succeed, history_df],
    }
    table = kind(spark, path, *extra_args.get(kind, []))
    monkeypatch.setattr("pledgecast.streaming.tables.MergedTable.max_parts", 2)
    table.absorb(table.prepare(history_df), 0)

    monkeypatch.setattr(FileSystem, "names", None)
    for batch_id in (1, 2, 3):
        batch_df = feed(
            spark,
            make_snapshot(7, 7, hour=1),
            make_snapshot(-batch_id, 8, hour=1 + batch_id),
        )
        with rows_moved(spark) as metrics:
            table.absorb(table.prepare(batch_df), batch_id)
        assert (
            metrics["shuffled"] + metrics["wrote"] < 50
            and metrics["read"] < n_stored / 4
        )
    with rows_moved(spark) as metrics:
        table.read().write.format("noop").mode("append").save()
    assert metrics["shuffled"] < 50


def test_deduplicates_without_python_udfs_or_state_store(
    spark, landing, path, monkeypatch
):
    monkeypatch.setattr(sorted_tables, "MAX_PUSHED_KEYS", 2)
    defects = DailyDefects(spark, path)
    for snapshot_ids in ([1, 3, 5, 5], [2, 3, 4, 4, 1]):
        batch_df = feed(
            spark,
            *[make_snapshot(snapshot_id, 1, hour=1) for snapshot_id in snapshot_ids],
        )
        batch_df.write.parquet(str(landing), mode="append")
        with executed_plans(spark) as plans:
            defects.catch_up(
                arrivals.parquet_arrivals(spark, str(landing), FEED_SCHEMA)
            )
        assert plans and not re.search(
            "Arrow|Python|StateStore|StreamingDedup", "".join(plans)
        )
    assert rows(defects.read(), "n_snapshots") == [(5,)]
