"""Test the jobs end to end through the CLI using synthetic input files."""

from functools import partial
from itertools import permutations
from pathlib import Path

import pytest

from pledgecast.cli import main
from pledgecast.execution import run_in_parallel
from pledgecast.jobs import forecast, retrain
from pledgecast.jobs.merge import CampaignTable
from pledgecast.jobs.preprocess import REPORTS
from pledgecast.ml.models import get_cleaning_rules
from pledgecast.ml.store import (
    load_model,
    load_tuned_model,
    read_model,
    save_tuned_model,
)
from pledgecast.ml.tuning import TreeGrid, tune_tree
from pledgecast.operators.cleaning import clean_campaigns
from pledgecast.plans.catalog import named_queries
from pledgecast.sources.commits import VersionedFolder
from pledgecast.streaming.scoring import SnapshotScores
from pledgecast.streaming.text import WordCounts
from tests.support import (
    SECONDS_PER_DAY,
    HEADER,
    LAUNCH_TIMESTAMP,
    make_clean_campaigns,
    make_csv_line,
    executed_plans,
    feed,
    make_raw_campaigns,
    rows,
    get_scan_columns,
    make_snapshot,
)


@pytest.fixture
def export(tmp_path) -> str:
    """Write a CSV export where small goals succeed, plus one column-shifted and one cancelled row."""
    lines = [
        make_csv_line(project_id=n, goal=n * 100, final_status=int(n < 20))
        for n in range(60)
    ]
    invalid_lines = [
        make_csv_line(description='"a ""b"", c"'),
        make_csv_line(final_status="canceled"),
    ]
    csv_path = tmp_path / "export.csv"
    csv_path.write_text("\n".join([HEADER, *lines, *invalid_lines]))
    return str(csv_path)


@pytest.fixture
def live(spark, tmp_path) -> str:
    path = f"{tmp_path}/live"
    make_raw_campaigns(spark, {"goal": "50"}, {"goal": "9000"}).drop(
        "final_status"
    ).write.parquet(path)
    return path


def test_preprocess_writes_table_and_all_reports(spark, export, tmp_path):
    with executed_plans(spark) as plans:
        main(
            [
                "preprocess",
                export,
                f"{tmp_path}/clean",
                "--reports",
                f"{tmp_path}/reports",
            ]
        )
    assert sum("Scan csv" in plan for plan in plans) == 1
    assert not any("InMemoryRelation" in plan for plan in plans)
    staging_scans = [
        columns for columns in get_scan_columns(plans, "") if "country2" not in columns
    ]
    assert {"deadline"} in staging_scans and sum(
        "name" in columns for columns in staging_scans
    ) == 2
    assert spark.read.parquet(f"{tmp_path}/clean").count() == 60
    reports = {
        name: spark.read.parquet(f"{tmp_path}/reports/{name}") for name in REPORTS
    }
    assert all(not report.isEmpty() for report in reports.values())
    assert rows(reports["shifted_currencies"]) == [(1, "US", 1)]
    class_balance = rows(reports["class_balance"], "final_status", "n_rows")
    assert class_balance == [(None, 1), (0, 40), (1, 20), (12, 1)]


def test_preprocess_does_not_overwrite_existing_output(spark, export, tmp_path, capsys):
    existing_dir = tmp_path / "clean"
    existing_dir.mkdir()
    (existing_dir / "precious.txt").write_text("keep me")
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "preprocess",
                export,
                str(existing_dir),
                "--reports",
                f"{tmp_path}/reports",
            ]
        )
    assert f"{existing_dir} already exists" in capsys.readouterr().err
    assert [file.name for file in existing_dir.iterdir()] == ["precious.txt"]
    assert not (tmp_path / "reports").exists()


def test_preprocess_resumes_after_report_failure(spark, export, tmp_path, monkeypatch):
    command = [
        "preprocess",
        export,
        f"{tmp_path}/clean",
        "--reports",
        f"{tmp_path}/reports",
    ]
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setitem(
            REPORTS,
            "code_pairs",
            lambda raw_df: raw_df.where("raise_error('disk full')"),
        )
        main(command)
    assert (
        not (tmp_path / "clean").exists()
        and not (tmp_path / "reports/code_pairs").exists()
    )
    with pytest.raises(SystemExit, match="1"):
        main([*command, "--dialect", "standard"])

    monkeypatch.setitem(REPORTS, "table_profile", None)
    main(command)
    assert spark.read.parquet(f"{tmp_path}/clean").count() == 60
    assert {folder.name for folder in tmp_path.glob("reports/[a-z]*")} == set(REPORTS)
    with pytest.raises(SystemExit, match="1"):
        main(command)


def test_preprocess_resolves_columns_by_header_name(spark, export, tmp_path):
    Path(export).write_text(Path(export).read_text().replace("description", "desc"))
    options = ["--dialect", "standard", "--text-columns", "name", "desc"]
    main(["preprocess", export, f"{tmp_path}/clean", *options])
    text_counts_df = spark.read.parquet(f"{tmp_path}/clean").groupBy("text").count()
    assert rows(text_counts_df) == [
        ('night garden a "b", c', 1),
        ("night garden a picture book", 60),
    ]


def test_trained_models_score_batches_and_streams(spark, export, live, tmp_path):
    clean_path = f"{tmp_path}/clean"
    models_dir = f"{tmp_path}/models"
    main(["preprocess", export, clean_path, "--time-zone", "Asia/Tokyo"])
    with executed_plans(spark) as plans:
        main(["train", clean_path, models_dir])
    assert sum("array_distinct" in plan for plan in plans) == 1
    assert (
        get_cleaning_rules(load_model(spark, f"{models_dir}/tree")).time_zone
        == "Asia/Tokyo"
    )
    for name, n_grid_points in {"logistic_tuned": 12, "tree_tuned": 77}.items():
        assert (
            load_tuned_model(spark, f"{models_dir}/{name}").results.count()
            == n_grid_points
        )
    for name in ("logistic_tuned", "tree", "tree_tuned"):
        main(["score", f"{models_dir}/{name}", live, f"{tmp_path}/{name}"])
        scores_df = spark.read.parquet(f"{tmp_path}/{name}")
        assert rows(scores_df, "project_id", "prediction") == [(1, 1), (2, 0)]

    feed(spark, make_snapshot(5, project_id=1, hour=1, goal="50")).write.parquet(
        f"{tmp_path}/feed"
    )
    main(
        [
            "stream",
            "scores",
            f"{tmp_path}/feed",
            f"{tmp_path}/out",
            "--model",
            f"{models_dir}/tree",
        ]
    )
    stream_scores = SnapshotScores(
        spark, f"{tmp_path}/out", load_model(spark, f"{models_dir}/tree")
    )
    assert rows(stream_scores.read()) == [(5, 1, 1.0, 1)]


def test_saved_model_applies_cleaning_rules_in_batch_and_stream_scoring(
    spark, tmp_path
):
    """A 23:00 UTC deadline falls on the next day in Paris, and that extra day determines the label."""
    late_deadline = (
        LAUNCH_TIMESTAMP // SECONDS_PER_DAY * SECONDS_PER_DAY
        + 30 * SECONDS_PER_DAY
        + 23 * 3600
    )
    outcomes = [{"deadline": late_deadline, "final_status": 1}, {"final_status": 0}]
    lines = [make_csv_line(project_id=n, **outcomes[n % 2]) for n in range(40)]
    (tmp_path / "export.csv").write_text("\n".join([HEADER, *lines]))
    clean_path, model_path, feed_path = (
        f"{tmp_path}/{name}" for name in ("clean", "model", "feed")
    )
    main(
        [
            "preprocess",
            f"{tmp_path}/export.csv",
            clean_path,
            "--time-zone",
            "Europe/Paris",
        ]
    )
    tuned_on_other_data = tune_tree(
        make_clean_campaigns(spark, *[{}] * 9), TreeGrid((1,), (2,))
    )
    save_tuned_model(spark, tuned_on_other_data, f"{tmp_path}/search")
    main(["refit", f"{tmp_path}/search", clean_path, model_path])

    feed(spark, make_snapshot(5, 1, hour=1, deadline=str(late_deadline))).write.parquet(
        feed_path
    )
    main(["score", model_path, feed_path, f"{tmp_path}/batch"])
    main(["stream", "scores", feed_path, f"{tmp_path}/stream", "--model", model_path])
    stream_scores_df = SnapshotScores(
        spark, f"{tmp_path}/stream", load_model(spark, model_path)
    ).read()
    assert rows(spark.read.parquet(f"{tmp_path}/batch")) == [(1, 1.0, 1)]
    assert rows(stream_scores_df) == [(5, 1, 1.0, 1)]


@pytest.mark.parametrize("stop_after", ["preprocess", "write_model", "forecast"])
def test_csv_to_scores_reruns_only_interrupted_stage(
    spark, export, live, tmp_path, monkeypatch, stop_after
):
    stages = ["preprocess", "write_model", "forecast"]
    executed_stages = []

    def instrument_stage(name, stage_fn):
        def wrapper(*args, **kwargs):
            result = stage_fn(*args, **kwargs)
            executed_stages.append(name)
            if name == stop_after and executed_stages.count(name) == 1:
                raise InterruptedError
            return result

        return wrapper

    for name in stages:
        monkeypatch.setattr(
            forecast, name, instrument_stage(name, getattr(forecast, name))
        )
    with pytest.raises(InterruptedError):
        main(["csv-to-scores", export, live, f"{tmp_path}/work"])
    for _ in range(2):
        scores_df = forecast.csv_to_scores(spark, export, live, f"{tmp_path}/work")
        assert rows(scores_df, "project_id", "prediction") == [(1, 1), (2, 0)]
    assert sorted(executed_stages) == sorted([*stages, stop_after])


def test_csv_to_scores_retrains_but_reuses_clean_data_when_penalty_changes(
    spark, export, live, tmp_path
):
    for penalty in (0.01, 1.0):
        forecast.csv_to_scores(spark, export, live, f"{tmp_path}/work", penalty=penalty)
    stages = sorted(folder.name.split("-")[0] for folder in tmp_path.glob("work/*-*"))
    assert stages == ["clean", "model", "model", "scores", "scores"]


def test_csv_to_scores_reruns_stages_when_input_files_change(
    spark, export, live, tmp_path
):
    run_job = partial(forecast.csv_to_scores, spark, export, live, f"{tmp_path}/work")
    initial_n_train = run_job().first().n_train
    with open(export, "a") as file:
        file.write("\n" + make_csv_line(project_id=""))
    assert run_job().first().n_train == initial_n_train + 1
    make_raw_campaigns(spark, {"project_id": 3}).drop("final_status").write.parquet(
        live, mode="append"
    )
    assert run_job().count() == 3
    assert len(list(tmp_path.glob("work/model-*"))) == 2


def test_merge_is_order_independent_and_idempotent_across_compactions(spark, tmp_path):
    initial_df = clean_campaigns(
        make_raw_campaigns(spark, {}, {}, {"project_id": 2}, {})
    )
    batches = [
        [make_snapshot(20, 1, hour=50, goal="222"), make_snapshot(21, 9, hour=None)],
        [
            make_snapshot(30, 2, hour=5, goal="3"),
            make_snapshot(31, 9, hour=0),
            make_snapshot(32, 4, hour=None),
        ],
        [
            make_snapshot(10, 1, hour=1, delay=99, goal="111"),
            make_snapshot(11, 2, hour=5, delay=99),
        ],
    ]

    def merge_batches(run_id: int, ordered_batches: tuple) -> list[tuple]:
        compaction_threshold = (0, 0.6, 9)[run_id % 3]
        table = CampaignTable(
            spark, f"{tmp_path}/{run_id}", max_update_share=compaction_threshold
        )
        table.store(initial_df)
        for snapshots in (*ordered_batches, ordered_batches[0]):
            table.merge(feed(spark, *snapshots))
        return rows(table.read(), "project_id", "snapshot_id", "goal")

    runs = [partial(merge_batches, *args) for args in enumerate(permutations(batches))]
    expected = [(1, 20, 222), (2, 30, 3), (4, 32, 5000), (9, 31, 5000)]
    assert run_in_parallel(spark, runs, width=6) == [expected] * 6


def test_retrain_promotes_only_better_model_and_resumes_after_failure(
    spark, live, tmp_path, monkeypatch
):
    """No feature predicts the label in the initial table, while small goals succeed in the feed."""
    table_path, feed_path, serving_path = (
        f"{tmp_path}/{name}" for name in ("table", "feed", "serving")
    )
    no_signal_df = make_raw_campaigns(
        spark, *[{"final_status": str(n % 2)} for n in range(20)]
    )
    CampaignTable(spark, table_path).store(clean_campaigns(no_signal_df))
    outcomes = [{"goal": "50"}, *[{"goal": "9000", "final_status": "0"}] * 2]
    labeled_snapshots = [
        make_snapshot(n, n, hour=1, **outcomes[n % 3]) for n in range(100, 300)
    ]
    feed(spark, *labeled_snapshots).write.parquet(feed_path)
    run_job = partial(
        retrain.retrain_and_promote,
        spark,
        table_path,
        feed_path,
        live,
        serving_path,
        str(tmp_path),
    )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(retrain, "forecast", None)
        run_job()
    with monkeypatch.context() as patch:
        patch.setattr(retrain, "fit_converged_logistic", None)
        patch.setattr(CampaignTable, "merge", None)
        resumed_df = run_job()
        assert rows(run_job()) == rows(resumed_df)
    assert rows(resumed_df, "project_id", "promoted", "prediction") == [
        (1, True, 1),
        (2, True, 0),
    ]
    old_version, new_version = VersionedFolder(spark, serving_path).history()
    assert (
        read_model(spark, old_version).stages[0].n_rows
        == resumed_df.first().n_train_old
    )

    feed(spark, make_snapshot(999, 102, hour=2, goal="50")).write.parquet(
        feed_path, mode="append"
    )
    assert (
        rows(run_job(), "promoted", "n_train_old")
        == [(False, resumed_df.first().n_train_new)] * 2
    )
    assert VersionedFolder(spark, serving_path).current() == new_version


def test_search_and_merge_accept_preprocessed_table(spark, export, tmp_path):
    clean_path = f"{tmp_path}/clean"
    feed_path = f"{tmp_path}/feed"
    table_path = f"{tmp_path}/table"
    main(["preprocess", export, clean_path])
    main(["search", clean_path, f"{tmp_path}/journal", "--budget", "2"])
    assert len(list(tmp_path.glob("journal/_commits/[!.]*"))) == 2

    feed(spark, make_snapshot(5, project_id=3, hour=1, goal="1")).write.parquet(
        feed_path
    )
    main(["merge", table_path, feed_path, "--initial", clean_path])
    merged_df = CampaignTable(spark, table_path).read()
    assert merged_df.count() == 60
    assert rows(merged_df.where("snapshot_id = 5"), "project_id", "goal") == [("3", 1)]


def test_word_count_runs_in_batch_and_streaming_modes(spark, tmp_path):
    input_dir = tmp_path / "notes"
    input_dir.mkdir()
    (input_dir / "news.txt").write_text("We made it\n\nwe WE")
    main(["word-count", str(input_dir), "--top", "1", "--output", f"{tmp_path}/report"])
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert rows(report_df.where("variant = 'all_folded'")) == [
        ("all_folded", 1, "we", 3)
    ]
    main(["stream", "word-counts", str(input_dir), f"{tmp_path}/counts"])
    assert ("we", 3) in rows(WordCounts(spark, f"{tmp_path}/counts").read())


def test_named_queries_can_be_listed_and_run(spark, odd_dir, capsys):
    main(["queries"])
    output_lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in output_lines] == list(named_queries())
    main(["query", "cleaning_audit", odd_dir])
    assert "label_dropped" in capsys.readouterr().out


def test_stream_scores_requires_model_option(capsys):
    with pytest.raises(SystemExit):
        main(["stream", "scores", "landing", "table"])
    assert "needs --model" in capsys.readouterr().err
