"""Tests for cleaning, auditing and snapshot merging. The corrupt values are synthetic."""

import math

import pytest

from pledgecast.jobs.merge import CampaignTable
from pledgecast.operators import auditing, cleaning
from pledgecast.operators.cleaning import CleaningRules
from pledgecast.operators.merging import get_latest_snapshots
from tests.support import (
    SECONDS_PER_DAY,
    LAUNCH_TIMESTAMP,
    feed,
    make_raw_campaigns,
    rows,
    make_snapshot,
    table,
)


def test_cleaning_casts_types_lowercases_text_and_drops_leakage_columns(spark):
    [clean_row] = cleaning.clean_campaigns(make_raw_campaigns(spark, {})).collect()
    assert clean_row.asDict() == {
        "project_id": 1,
        "creator_id": 7,
        "name": "night garden",
        "description": "a picture book",
        "goal": 5000,
        "keywords": "night-garden",
        "final_status": 1,
        "country2": "US",
        "currency2": "USD",
        "days_campaign": 30,
        "hours_prepa": 2.0,
        "text": "night garden a picture book night-garden",
    }


def test_keeps_valid_labels_and_quarantines_invalid_ones(spark):
    labels = ["0", " 1", "1.0", "17", "canceled", "", None]
    raw_df = make_raw_campaigns(spark, *[{"final_status": label} for label in labels])
    assert rows(cleaning.clean_campaigns(raw_df), "final_status") == [(0,), (1,), (1,)]
    assert cleaning.prepare_campaigns(raw_df).count() == len(labels)
    rejected_df = auditing.find_invalid_labels(raw_df)
    assert rejected_df.columns == [*raw_df.columns, "reason", "shifted"]
    assert rows(rejected_df, "project_id", "reason") == [
        (4, "other_number"),
        (5, "unreadable"),
        (6, "unreadable"),
        (7, "missing"),
    ]


def test_fills_nulls_and_preserves_empty_strings_and_negatives(spark):
    null_fields = dict.fromkeys(
        ["goal", "launched_at", "country", "currency", "description"]
    )
    edge_case_fields = {
        "goal": "-5",
        "country": "",
        "deadline": str(LAUNCH_TIMESTAMP - 3 * SECONDS_PER_DAY),
        "description": "",
    }
    clean_df = cleaning.clean_campaigns(
        make_raw_campaigns(spark, null_fields, edge_case_fields)
    )
    assert rows(
        clean_df, "description", "goal", "days_campaign", "country2", "text"
    ) == [
        (None, -1, -1, "unknown", "unknown"),
        ("", -5, -3, "", "night garden  night-garden"),
    ]


def test_audit_distinguishes_filled_nulls_from_sentinel_values_in_input(spark):
    raw_df = make_raw_campaigns(
        spark,
        {
            "goal": "-1",
            "country": "unknown",
            "deadline": str(LAUNCH_TIMESTAMP - SECONDS_PER_DAY),
        },
        {"goal": "n/a", "country": "False", "currency": "US"},
        {"goal": None, "final_status": "9"},
    )
    counts = {metric: n for metric, n in auditing.cleaning_audit(raw_df).collect() if n}
    assert counts == {
        "read": 3,
        "label_dropped": 1,
        "kept": 2,
        "country_repaired": 1,
        "currency_rejected": 1,
        "currency_filled": 1,
        "goal_filled": 1,
    }


def test_every_value_has_exactly_one_cast_outcome(spark):
    goals = [None, "7", "7.00", "7.01", ".5", "9" * 50, "", "1e3", "x"]
    report_df = auditing.audit_integer_casts(
        make_raw_campaigns(spark, *[{"goal": g} for g in goals]), ["goal"]
    )
    assert rows(report_df) == [("goal", 1, 2, 2, 1, 3)]


def test_numeric_columns_are_cast_and_filled(spark):
    numeric_df = table(spark, "goal double", [(12.7,), (-12.7,), (3e9,), (math.nan,)])
    assert rows(cleaning.cast_integers(numeric_df)) == [(None,), (None,), (-12,), (12,)]
    assert (-1.0,) in rows(cleaning.fill_numbers(numeric_df, ["goal"]))


def test_custom_rules_support_different_export_schema(spark):
    spanning_utc_midnight = {"launched_at": "1420068600", "deadline": "1420072200"}
    raw_df = make_raw_campaigns(spark, {"goal": None, **spanning_utc_midnight})
    export_df = raw_df.withColumnRenamed("description", "desc").selectExpr(
        "*", "'kept' as extra"
    )
    rules = CleaningRules(("name", "desc"), time_zone="Europe/Paris", missing_number=-9)
    clean_df = cleaning.clean_campaigns(export_df, rules)
    assert rows(clean_df, "text", "days_campaign", "goal", "extra") == [
        ("night garden a picture book", 0, -9, "kept")
    ]


def test_latest_snapshot_is_selected_by_observed_at_then_id(spark):
    snapshots_df = feed(
        spark,
        make_snapshot(9, project_id=1, hour=None),
        make_snapshot(2, project_id=1, hour=5),
        make_snapshot(3, project_id=1, hour=5),
        make_snapshot(3, project_id=1, hour=5),
        make_snapshot(4, project_id=1, hour=1, delay=99),
        make_snapshot(5, project_id=2, hour=None),
    )
    assert rows(get_latest_snapshots(snapshots_df), "project_id", "snapshot_id") == [
        (1, 3),
        (2, 5),
    ]


@pytest.mark.parametrize(
    "max_update_share", [0, 10], ids=["rewriting", "keeping updates apart"]
)
def test_merge_is_idempotent_and_atomic(spark, tmp_path, max_update_share):
    target_table = CampaignTable(spark, str(tmp_path), max_update_share)
    raw_df = make_raw_campaigns(spark, *[{"project_id": key} for key in (1, 1, 2, 2)])
    target_table.store(cleaning.clean_campaigns(raw_df))
    updates_df = feed(
        spark,
        make_snapshot(10, project_id=1, hour=1, goal="70"),
        make_snapshot(11, project_id=1, hour=2, final_status=None),
        make_snapshot(12, project_id=3, hour=1),
    )
    expected = [(1, 70, 10), (2, 5000, None), (2, 5000, None), (3, 5000, 12)]
    for _ in range(2):
        target_table.merge(updates_df)
        assert (
            rows(target_table.read(), "project_id", "goal", "snapshot_id") == expected
        )

    failing_df = (
        target_table.read()
        .drop("snapshot_id")
        .where("project_id < 3 or raise_error('stopped')")
    )
    with pytest.raises(Exception, match="stopped"):
        target_table.store(failing_df)
    with pytest.raises(Exception, match="stopped"):
        target_table.merge(
            updates_df.repartition(2).where("project_id < 3 or raise_error('stopped')")
        )
    assert rows(target_table.read(), "project_id", "goal", "snapshot_id") == expected

    target_table.merge(feed(spark, make_snapshot(13, project_id=3, hour=2, goal="9")))
    assert rows(target_table.read(), "project_id", "goal", "snapshot_id") == [
        *expected[:3],
        (3, 9, 13),
    ]
