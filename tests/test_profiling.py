"""Test exact and approximate data profiling."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from pledgecast.operators import profiling, sketches
from pledgecast.plans import common_sql as sql
from pledgecast.plans import sketches as queries
from pledgecast.plans import words_sql
from pledgecast.schema import NUMERIC_FEATURES
from tests import brute_force
from tests.support import assert_same_rows, column, rows, run_sql, table


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_inferred_type_fits_all_values(spark):
    cases = [
        ("int", ["+7", "-2147483648", None]),
        ("bigint", ["7", "2147483648"]),
        ("double", ["7", "9223372036854775808"]),
        ("double", [" 7 ", "1e3", ".5", "5.", "NaN"]),
        ("boolean", ["True", "FALSE"]),
        ("string", ["7", "true"]),
        ("string", ["7", "."]),
        ("string", ["1d"]),
        ("string", ["7\n"]),
        ("string", [None]),
    ]
    data = [(i, value) for i, (_, values) in enumerate(cases) for value in values]
    types_df = profiling.infer_types(
        table(spark, "file int, v string", data), ["v"], by=["file"]
    )
    assert rows(types_df, "file", "data_type") == [
        (i, dtype) for i, (dtype, _) in enumerate(cases)
    ]


def test_describe_handles_two_one_and_zero_non_null_values(spark):
    df = table(
        spark, "a int, b int, c int", [(1, 5, None), (None,) * 3, (4, None, None)]
    )
    assert_same_rows(
        profiling.describe(df, ["a", "b", "c"]).collect(),
        [
            ("a", 1, 2, 2.5, 4.5**0.5, 1, 4),
            ("b", 2, 1, 5.0, None, 5, 5),
            ("c", 3, 0, None, None, None, None),
        ],
    )


def test_most_frequent_breaks_ties_by_code_point_with_nulls_last(spark):
    codes_df = column(spark, "code string", [None, "b", "B", "", "z", "z"])
    assert rows(profiling.most_frequent(codes_df, ["code"], 4)) == [
        (1, "z", 2),
        (2, "", 1),
        (3, "B", 1),
        (4, "b", 1),
    ]


def test_profiles_handle_empty_table(spark):
    empty_df = column(spark, "line string", [])
    assert rows(profiling.profile_completeness(empty_df, ["line"])) == [
        ("line", 0, 0, 0, 0, None)
    ]
    assert rows(profiling.table_profile(empty_df)) == [("line", 1, "string", 0, 1)]
    assert rows(sketches.approx_distinct(empty_df, ["line"])) == [("line", 0, 0)]
    assert rows(sketches.approx_quantiles(empty_df, ["line"])) == []
    assert rows(sketches.approx_frequent_words(empty_df)) == []


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    columns = run_sql(folder, "SELECT * FROM campaigns").to_pydict()
    estimates = queries.approx_distinct_profile(spark, folder).collect()
    assert [row.column_name for row in estimates] == list(columns)
    for name, n_non_null, estimate in estimates:
        non_null_values = [value for value in columns[name] if value is not None]
        assert n_non_null == len(non_null_values)
        assert estimate == pytest.approx(len(set(non_null_values)), rel=0.03)


def test_approx_quantiles_have_bounded_rank_error(spark, folder):
    columns = run_sql(folder, f"{sql.WITH_CLEAN} SELECT * FROM clean").to_pydict()
    ordered = {name: sorted(columns[name]) for name in NUMERIC_FEATURES}
    quantiles = rows(queries.approx_feature_quantiles(spark, folder))
    assert [row[:2] for row in quantiles] == list(
        product(sorted(ordered), range(1, 32))
    )
    for name, cut_no, n_values, value in quantiles:
        assert n_values == len(ordered[name]) and value in ordered[name]
        min_rank = bisect_left(ordered[name], value) + 1
        max_rank = bisect_right(ordered[name], value)
        tolerance = 0.001 * n_values + 1
        assert min_rank - tolerance <= cut_no * n_values / 32 <= max_rank + tolerance


def test_approx_quantiles_have_bounded_rank_error_when_merging_full_sketches(spark):
    n_rows = 3_000_000
    df = spark.range(n_rows, numPartitions=12).selectExpr(
        "id", "cast(null as int) as unknown"
    )
    quantiles = rows(sketches.approx_quantiles(df, ["id", "unknown"]))
    assert [row[:3] for row in quantiles] == [
        ("id", cut_no, n_rows) for cut_no in range(1, 32)
    ]
    assert all(
        abs(value - cut_no * n_rows / 32) <= 0.001 * n_rows
        for _, cut_no, _, value in quantiles
    )


def assert_frequent_words(result_df, counts: Counter) -> None:
    total = counts.total()
    estimates = {word: estimate for word, estimate, _ in result_df.collect()}
    assert rows(result_df.select("n_words").distinct()) == [(total,)]
    assert {word for word, count in counts.items() if count >= 0.001 * total} <= set(
        estimates
    )
    for word, estimate in estimates.items():
        assert counts[word] >= 0.0005 * total >= abs(estimate - counts[word])


def test_approx_frequent_words_on_text_tables(spark, folder):
    exact = run_sql(folder, words_sql.LOWERCASE_WORD_COUNTS).to_pydict()
    counts = Counter(dict(zip(exact["word"], exact["occurrences"], strict=True)))
    assert_frequent_words(queries.approx_frequent_words(spark, folder), counts)


def test_approx_frequent_words_on_long_tail_distribution(spark):
    word = F.expr(
        "case when id < 2100 then id div 420 when id < 4000 then id div 190 else id end"
    )
    df = spark.range(400_000, numPartitions=5).select(
        F.concat(F.lit("w"), word).alias("line")
    )
    counts = Counter(df.toArrow()["line"].to_pylist())
    assert_frequent_words(sketches.approx_frequent_words(df), counts)


def test_approx_vocabulary_growth_is_within_tolerance(spark, folder):
    months = run_sql(
        folder,
        f"""{sql.WITH_CLEAN} SELECT {sql.LAUNCH_MONTH} AS month, list(text) AS texts
        FROM clean WHERE month IS NOT NULL GROUP BY month ORDER BY month""",
    ).to_pylist()
    cumulative_terms = set()
    for estimate, exact in zip(
        rows(queries.approx_vocabulary_growth(spark, folder)), months, strict=True
    ):
        monthly_terms = {
            term for text in exact["texts"] for term in brute_force.terms(text)
        }
        cumulative_terms |= monthly_terms
        assert estimate[:2] == (exact["month"], len(exact["texts"]))
        assert estimate[2:] == pytest.approx(
            (len(monthly_terms), len(cumulative_terms)), rel=0.03
        )
