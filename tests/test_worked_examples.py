"""Tests that compare reports on small synthetic datasets with hand-computed results."""

import math

import pytest

from pledgecast.ml.features import Featurizer
from pledgecast.ml.inspection import feature_statistics
from pledgecast.operators import outcomes, profiling, words
from pledgecast.operators.drift import feature_drift
from pledgecast.operators.export_reports import preview_goals
from pledgecast.operators.leakage import screen_for_leakage
from pledgecast.operators.realignment import realign
from pledgecast.operators.terms import top_terms_per_group
from pledgecast.operators.track_record import with_track_record
from pledgecast.plans import ingest
from pledgecast.schema import LABEL, LEAKING_COLUMNS, RAW_COLUMNS
from tests.support import (
    HEADER,
    assert_same_rows,
    make_clean_campaigns,
    column,
    make_csv_line,
    make_line_table,
    make_raw_campaigns,
    rows,
    settings,
    table,
)


@pytest.fixture
def several_ranges(spark):
    """Disable AQE coalescing so small inputs span multiple partitions, as a large table would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_feature_drift_equals_total_variation_distance(spark):
    baseline_df = make_clean_campaigns(
        spark, {"goal": 4}, {"goal": 7}, {"goal": 8}, {"goal": 9, "country2": "GB"}
    )
    current_df = make_clean_campaigns(
        spark, {"goal": 5, "country2": "JP"}, {"goal": -5}
    )
    assert_same_rows(
        feature_drift(
            baseline_df, current_df, ["goal"], ["country2", "currency2"]
        ).collect(),
        [
            ("goal", 4, 2, 1, 0.5),
            ("country2", 4, 2, 1, 0.5),
            ("currency2", 4, 2, 0, 0.0),
        ],
    )


def test_feature_statistics_include_zeros(spark):
    train_df = make_clean_campaigns(
        spark, {"text": "dice dice", "goal": -2}, {"text": "", "goal": 4}
    )
    feature_model = Featurizer(numericCols=["goal"], categoryCols=["country2"]).fit(
        train_df
    )
    tfidf = 2 * math.log(3 / 2)
    assert_same_rows(
        feature_statistics(feature_model, train_df).collect(),
        [
            ("term:dice", 0, 1, tfidf / 2, tfidf / math.sqrt(2), 0.0, tfidf),
            ("goal", 1, 2, 1.0, math.sqrt(18), -2.0, 4.0),
            ("country:US", 2, 2, 1.0, 0.0, 1.0, 1.0),
        ],
    )


def test_outcomes_by_creator_counts_rows_and_distinct_projects(spark):
    schema = "creator_id int, project_id int, country2 string, final_status int"
    records = [
        (7, 1, "US", 1),
        (7, 1, "US", 1),
        (7, 2, "GB", 0),
        (7, 3, "US", 0),
        (None, 4, "", 1),
    ]
    report_df = outcomes.outcomes_by_creator(table(spark, schema, records))
    assert rows(report_df) == [(None, 1, 1, 1, 1, 1.0), (7, 4, 3, 2, 2, 0.5)]


def test_statistics_by_outcome_exclude_fill_values(spark):
    goals = [(10, 1), (30, 1), (-1, 1), (-1, 0)]
    clean_df = make_clean_campaigns(
        spark, *[{"goal": goal, LABEL: label} for goal, label in goals]
    )
    assert_same_rows(
        outcomes.describe_by_outcome(clean_df).where("feature = 'goal'").collect(),
        [
            ("USD", 0, "goal", 1, 0, None, None, None, None),
            ("USD", 1, "goal", 1, 2, 20.0, math.sqrt(200), 10.0, 30.0),
        ],
    )


def test_merge_case_variants_sums_counts(spark):
    counts_df = words.count_words(
        column(spark, "line string", ["The the THE the", "É é"])
    )
    assert rows(words.merge_case_variants(counts_df)) == [("the", 4, 3), ("é", 2, 2)]


def test_preview_goals_sorts_numerically_with_invalid_values_last(spark):
    first_project_rows = [
        {"project_id": 1, "goal": goal} for goal in ("x", "10", "9.5")
    ]
    raw_df = make_raw_campaigns(spark, *first_project_rows, {})
    assert rows(preview_goals(raw_df, 3)) == [
        (1, 1, 9, 1),
        (2, 1, 10, 1),
        (3, 1, None, 1),
    ]


def test_distinct_values_distinguishes_null_from_empty_string(spark):
    pairs = [(None, "x"), ("", "x"), ("US", "x"), ("US", "y")]
    codes_df = table(spark, "a string, b string", pairs * 2)
    assert rows(profiling.distinct_values(codes_df, ["a", "b"])) == pairs


def test_top_terms_per_creator_rank_by_frequency_then_alphabetically(spark):
    texts = [
        (7, "zine zine the the the film"),
        (7, "zine dice"),
        (None, "opera"),
        (8, "of"),
    ]
    top_df = top_terms_per_group(
        table(spark, "creator_id int, text string", texts), ["creator_id"], 2
    )
    assert rows(top_df) == [
        (None, 1, "opera", 1, 1),
        (7, 1, "zine", 3, 2),
        (7, 2, "dice", 1, 1),
    ]


def test_csv_dialect_audit_counts_rows_lost_to_shifted_columns(spark, tmp_path):
    multiline_record = make_csv_line(description='"one\ntwo"').split("\n")
    lines = [
        HEADER,
        make_csv_line(),
        make_csv_line(description='"a ""b"", c"'),
        *multiline_record,
    ]
    make_line_table(spark, lines).write.parquet(
        f"{tmp_path}/campaign_csv_lines.parquet"
    )
    audit_df = ingest.csv_dialect_audit(spark, str(tmp_path))
    nonzero_rows = [row for row in rows(audit_df) if any(row[1:])]
    assert nonzero_rows == [("kept", 1, 3), ("label_dropped", 3, 0), ("read", 4, 3)]


def test_realign_restores_shifted_values_and_nulls_unrecoverable_fields(spark):
    columns = [
        name for name in RAW_COLUMNS[1:] if name not in (*LEAKING_COLUMNS, LABEL)
    ]
    trailing_values = ["co", "cu", "de", "cr", "la"]
    records = [
        ['"say ""hi""', ' ok"', "5", "k", *trailing_values],
        ['"', None, '"', "5", *trailing_values],
        ['"a', "b", "c", 'd"', *trailing_values],
        ['"never closed', "5", "k", "False", *trailing_values],
        [None, '5"', "k", "False", *trailing_values],
    ]
    raw_df = table(spark, ", ".join(f"{name} string" for name in columns), records)
    assert [list(row) for row in realign(raw_df).collect()] == [
        ['say "hi", ok', "5", "k", "co", "cu", "de", None, "la", None, 1],
        [",,", "5", "co", "cu", "de", None, "cr", None, None, 2],
        ["a,b,c,d", "co", "cu", "de", None, "cr", "la", None, None, 3],
        [*records[3], 0],
        [*records[4], 0],
    ]


@pytest.mark.usefixtures("several_ranges")
def test_track_record_includes_only_other_campaigns_ended_before_launch(spark):
    history_df = table(
        spark,
        "creator_id int, project_id int, state_changed_at int, final_status int",
        [
            (7, 1, 10, 0),
            (7, 1, 30, 1),
            *[(7, 2, 20, 1)] * 2,
            (7, 3, None, 1),
            (None, 4, 0, 1),
        ],
    )
    expected = [
        (None, 9, 99, None, None, None),
        (7, 2, 99, 1, 1, 1.0),
        (7, 9, None, None, None, None),
        (7, 9, 10, 0, 0, None),
        (7, 9, 21, 2, 1, 0.5),
        (7, 9, 21, 2, 1, 0.5),
        (7, 9, 31, 2, 2, 1.0),
        (8, 1, 99, 0, 0, None),
    ]
    schema = "creator_id int, project_id int, launched_at int"
    launches_df = table(spark, schema, [row[:3] for row in expected])
    assert rows(with_track_record(launches_df, history_df)) == expected


@pytest.mark.usefixtures("several_ranges")
def test_leakage_screen_gives_ties_half_weight_and_selects_lowest_optimal_threshold(
    spark,
):
    schema = "final_status int, leak int, tied int, one_sided int, empty int"
    records = [
        (0, 1, 1, 5, None),
        (0, 2, 2, 6, None),
        (1, 8, 2, None, None),
        (1, 9, 3, None, None),
    ]
    labeled_df = table(spark, schema, records)
    assert rows(screen_for_leakage(labeled_df, labeled_df.columns[1:])) == [
        ("empty", 0, 0, None, None, None),
        ("leak", 4, 2, 1.0, 1.0, 2),
        ("one_sided", 2, 0, None, None, None),
        ("tied", 4, 2, 0.875, 0.5, 1),
    ]
