"""Tests for file I/O, line tables, commits and scratch space. Malformed CSV lines are synthetic."""

import csv
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pledgecast.operators.csv_lines import count_fields, malformed_lines, parse_lines
from pledgecast.plans import ingest
from pledgecast.schema import CSV_SCHEMA, EXPORT_COLUMNS
from pledgecast.sources import files, line_tables, scratch
from pledgecast.sources.commits import CommitFolder, VersionedFolder
from pledgecast.sources.csv_records import LINE_DIALECT, STANDARD_DIALECT, join_records
from tests.support import (
    HEADER,
    assert_same_rows,
    column,
    make_csv_line,
    make_line_table,
    get_physical_plan,
    rows,
    settings,
    values,
)

THREE_COLUMN_SCHEMA = "a string, b string, c string"


def test_doubled_quotes_shift_columns_only_in_line_dialect(spark, tmp_path):
    (tmp_path / "export.csv").write_text('a,b,c\n1,"say ""hi"", ok",x\n')
    assert rows(files.read_csv(spark, str(tmp_path))) == [("1", '"say ""hi""', ' ok"')]
    standard_df = files.read_csv(spark, str(tmp_path), dialect=STANDARD_DIALECT)
    assert rows(standard_df) == [("1", 'say "hi", ok', "x")]


def test_malformed_records_are_padded_or_truncated_and_keep_whitespace(spark, tmp_path):
    quoted_lines = [r'3,"q\"q, r",s', '4,"open, end', '5,6" nail']
    lines = ["a,b,c", "1", '2,"", x ,extra', "", "   ", *quoted_lines]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    assert rows(files.read_csv(spark, str(tmp_path), THREE_COLUMN_SCHEMA)) == [
        ("1", None, None),
        ("2", None, " x "),
        ("3", 'q"q, r', "s"),
        ("4", "open, end", None),
        ("5", '6" nail', None),
    ]


@pytest.mark.parametrize("dialect", [LINE_DIALECT, STANDARD_DIALECT])
def test_very_wide_record_is_read_as_one_row(spark, tmp_path, dialect):
    wide_text = "z," * 200_000
    (tmp_path / "export.csv").write_text(
        f'a,b,c\n1,"x, y",{wide_text}\n2,"{wide_text}",\uffffend\n'
    )
    records_df = files.read_csv(spark, str(tmp_path), dialect=dialect)
    assert rows(records_df) == [("1", "x, y", "z"), ("2", wide_text, "\ufffdend")]


def test_read_csv_tolerates_text_that_splits_into_many_fields(spark, tmp_path):
    (tmp_path / "export.csv").write_text('a,b,c\n1,"x ""y"",' + "z," * 200_000 + '"\n')
    assert rows(files.read_csv(spark, str(tmp_path))) == [("1", '"x ""y""', "z")]


def test_filtered_read_parses_once_without_shuffle(spark, tmp_path):
    (tmp_path / "export.csv").write_text("a,b,c\n1,2,3\n")
    plan = get_physical_plan(
        files.read_csv(spark, str(tmp_path)).where("a < b and c is not null")
    )
    assert plan.count("from_csv") == 1 and "Exchange" not in plan


def test_scan_and_profile_row_counts_match_with_control_characters(spark, tmp_path):
    lines_df = make_line_table(
        spark,
        [HEADER, make_csv_line(), "\t", "\0 ", "\0x", make_csv_line() + "," * 200_000],
    )
    lines_df.write.parquet(f"{tmp_path}/campaign_csv_lines.parquet")
    assert ingest.csv_scan(spark, str(tmp_path)).count() == 3
    for profile in (ingest.table_profile, ingest.csv_file_schemas):
        assert set(values(profile(spark, str(tmp_path)), "n_rows")) == {3}


def test_csv_types_are_inferred_on_request(spark, tmp_path):
    (tmp_path / "export.csv").write_text("n,x,flag\n1,2.5,False\n")
    typed_df = files.read_csv(spark, str(tmp_path), infer_types=True)
    assert typed_df.dtypes == [("n", "int"), ("x", "double"), ("flag", "boolean")]


def random_lines(count: int) -> list[str]:
    quoted_fields = ['""', '"a, b"', '"a, ""b"", c"', '"a ""b"" c, d"', r'"a\", b"']
    fields = ["", "x", " y ", *quoted_fields, '5" x']
    last_fields = ["x", "", '"open, end']
    rng = random.Random(2)
    return [
        ",".join(
            [str(i), *rng.choices(fields, k=rng.randrange(16)), rng.choice(last_fields)]
        )
        for i in range(count)
    ]


def test_column_pruning_does_not_change_parsed_values(spark, tmp_path):
    lines_df = make_line_table(spark, [HEADER, *random_lines(400)])
    line_tables.restore_csv(lines_df, str(tmp_path / "csv"))
    records_df = files.read_csv(spark, str(tmp_path / "csv"), CSV_SCHEMA)
    full_rows = records_df.collect()
    assert_same_rows(parse_lines(lines_df).select(*EXPORT_COLUMNS).collect(), full_rows)
    for name in ("goal", "country", "final_status"):
        assert_same_rows(rows(records_df, name), [(row[name],) for row in full_rows])


def test_count_fields_matches_csv_parser(spark):
    closed_quote_lines = [
        f"{line},last" for line in random_lines(400) if not line.endswith("end")
    ]
    wide_schema = ", ".join(f"c{i} string" for i in range(40))
    lines_df = column(spark, "line string", closed_quote_lines)
    parsed = values(
        lines_df, F.from_csv("line", wide_schema, {"escape": LINE_DIALECT.escape})
    )
    assert values(lines_df, count_fields(F.col("line"))) == [
        row.index("last") + 1 for row in parsed
    ]


def test_only_lines_with_wrong_field_count_are_malformed(spark):
    valid_lines = [HEADER, make_csv_line(goal="junk"), "", "  "]
    lines = [*valid_lines, make_csv_line() + ",", '1,2,"cut, here', "x" * 10**6]
    malformed_df = malformed_lines(make_line_table(spark, lines))
    assert rows(malformed_df, "line_no", "n_fields", "problem") == [
        (5, 16, "long"),
        (6, 3, "short"),
        (7, 1, "short"),
    ]


@pytest.mark.parametrize("lines_per_piece", [1, 4, 1000])
def test_multiline_records_round_trip_across_chunks(spark, tmp_path, lines_per_piece):
    texts = [
        "plain",
        "a,b",
        'say "hi"',
        "one\ntwo",
        'a\n\n"b"\n\nc\nd\ne\n',
        "back\\",
        " pad ",
        "",
    ]
    rng = random.Random(3)
    records = [(str(i), *rng.choices(texts, k=2)) for i in range(30)]

    def to_csv_lines(file_records: list[tuple]) -> list[str]:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows(
            [("a", "b", "c"), *file_records]
        )
        return buffer.getvalue().split("\n")

    path = f"{tmp_path}/csv"
    lines_df = make_line_table(
        spark, to_csv_lines(records[:20]), to_csv_lines(records[20:])
    )
    line_tables.restore_multiline_csv(lines_df, path, ("a", "b", "c"), lines_per_piece)
    actual_df = files.read_csv(
        spark, path, THREE_COLUMN_SCHEMA, dialect=STANDARD_DIALECT
    )
    assert_same_rows(
        actual_df.collect(), [[field or None for field in row] for row in records]
    )


@pytest.mark.parametrize(
    ("lines_per_piece", "bytes_per_split"), [(1, 150), (7, 997), (999, 10**6)]
)
def test_unescaped_quotes_do_not_corrupt_records_at_any_chunk_size(
    spark, tmp_path, lines_per_piece, bytes_per_split
):
    fields = [
        '6" nail',
        'x"',
        "plain",
        '"first\nsecond"',
        '",\n,"',
        '"a ""b""\n\n""c"""',
        '"\n"',
    ]
    rng = random.Random(4)
    records = [",".join([str(i), *rng.choices(fields, k=2)]) for i in range(150)]
    content = "\n".join(["a,b,c", *records])
    expected = list(csv.reader(io.StringIO(content)))[1:]

    (tmp_path / "whole.csv").write_text(content)
    lines_df = make_line_table(spark, content.split("\n"))
    line_tables.restore_multiline_csv(
        lines_df, f"{tmp_path}/cut", ("a", "b", "c"), lines_per_piece
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(bytes_per_split)}):
        combined_df = files.read_csv(
            spark, str(tmp_path), THREE_COLUMN_SCHEMA, dialect=STANDARD_DIALECT
        )
        assert_same_rows(combined_df.collect(), expected * 2)


def test_unescaped_quote_does_not_cause_partition_skew(spark):
    lines_df = make_line_table(spark, ['0,6" nail', *map(str, range(4000))])
    chunked_df = lines_df.selectExpr("*", "file_id AS file", "line_no div 100 AS piece")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = values(
            join_records(chunked_df).groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 4001 and max(partition_sizes) < 2000


def test_standard_dialect_supports_crlf_line_endings(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        b'\r\na,b,c\r\n1,"x\r\ny","z"\r\n\r\n2,,w\r\n'
    )
    records_df = files.read_csv(
        spark, str(tmp_path), THREE_COLUMN_SCHEMA, dialect=STANDARD_DIALECT
    )
    assert rows(records_df) == [("1", "x\r\ny", "z"), ("2", None, "w")]


def test_unclosed_quote_does_not_cross_file_boundary(spark, tmp_path):
    lines_df = make_line_table(
        spark, *[["a,b,c", f'{i},"never closed'] for i in range(6)]
    )
    path = f"{tmp_path}/csv"
    line_tables.restore_multiline_csv(lines_df, path, ("a", "b", "c"))
    records_df = files.read_csv(
        spark, path, THREE_COLUMN_SCHEMA, dialect=STANDARD_DIALECT
    )
    assert [row[0] for row in rows(records_df)] == list("012345")


def test_restore_csv_writes_headers_and_preserves_lines(spark, tmp_path):
    records = [
        "#hash",
        '"a, ""b""',
        " pad \t",
        "\0nul\0",
        "back\\",
        "\ufeff森",
        "a,,",
        "\t",
    ]
    lines_df = make_line_table(spark, [HEADER, *records]).withColumn(
        "hand", F.col("line_no") % 2
    )
    line_tables.restore_csv(lines_df, f"{tmp_path}/csv", partition_by=["hand"])
    written = [
        file.read_text("utf-8").split("\n")[:-1] for file in tmp_path.rglob("*.csv")
    ]
    assert len(written) > 2 and {file[0] for file in written} == {HEADER}
    assert sorted(line for file in written for line in file[1:]) == sorted(records)


def test_write_parquet_raises_on_existing_path_unless_appending(spark, tmp_path):
    path = f"{tmp_path}/table"
    assert rows(files.write_parquet(spark.range(2), path)) == [(0,), (1,)]
    with pytest.raises(AnalysisException, match="already exists"):
        files.write_parquet(spark.range(5), path)
    assert rows(files.write_parquet(spark.range(1), path, append=True)) == [
        (0,),
        (0,),
        (1,),
    ]


def write_half_and_fail(path: str) -> None:
    Path(path).mkdir(parents=True)
    raise OSError("stopped midway")


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    folder = CommitFolder(spark, str(tmp_path))
    with pytest.raises(OSError, match="midway"):
        folder.ensure("stage", write_half_and_fail)
    assert folder.committed() == {}
    path = folder.ensure("stage", spark.range(1).write.parquet)
    assert (
        CommitFolder(spark, str(tmp_path)).ensure("stage", write_half_and_fail) == path
    )


def test_current_returns_latest_committed_version(spark, tmp_path):
    versions = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        versions.current()
    published = [versions.publish(lambda path: Path(path).mkdir()) for _ in range(11)]
    with pytest.raises(OSError, match="midway"):
        versions.publish(write_half_and_fail)
    assert versions.history() == published
    assert versions.current() == published[-1]


def test_scratch_folders_are_created_under_shared_folder(spark):
    shared_dir = Path(spark.conf.get(scratch.SHARED_FOLDER_SETTING))
    scratch_dir = Path(scratch.create_scratch_folder(spark))
    with scratch.short_lived_folder(spark) as temp_dir:
        assert (
            Path(temp_dir).is_dir()
            and Path(temp_dir).parent == scratch_dir.parent == shared_dir
        )
    assert scratch_dir.is_dir() and not Path(temp_dir).exists()


def test_cluster_does_not_fall_back_to_local_folder():
    def make_fake_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert scratch.shared_folder(make_fake_session("local[2]")).startswith("file://")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_fake_session("yarn"))
