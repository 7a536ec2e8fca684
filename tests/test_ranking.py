"""Test top-k and row numbering on both the small-input and distributed code paths."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pledgecast.operators import ranking
from pledgecast.operators.ranking import (
    frequency_order,
    number_rows,
    top_rows_per_group,
)
from tests.support import assert_same_rows, get_physical_plan, table

ORDER_COLUMNS = ("n", "word")


@pytest.fixture(scope="module")
def counts() -> list[tuple]:
    """Return skewed word counts with many ties, one hot key and a null key."""
    rng = random.Random(7)
    groups = ["hot"] * 6 + ["cold", None]
    return [(rng.choice(groups), f"w{i}", rng.randrange(5)) for i in range(2000)]


def reference_row_numbers(counts: list[tuple]) -> list[tuple]:
    return [
        (*row, row_number)
        for group in {row[0] for row in counts}
        for row_number, row in enumerate(
            sorted(
                (row for row in counts if row[0] == group),
                key=lambda row: (-row[2], row[1]),
            )
        )
    ]


@pytest.mark.parametrize("limit", [None, 700])
@pytest.mark.parametrize("max_rows_per_sort", [10, 10_000])
def test_rows_are_numbered_within_each_group(spark, counts, limit, max_rows_per_sort):
    df = table(spark, "topic string, word string, n int", counts)
    order = frequency_order(*ORDER_COLUMNS)
    result = number_rows(df, ["topic"], order, "number", limit, max_rows_per_sort)
    assert result.dtypes[-1] == ("number", "int")
    expected = [
        row for row in reference_row_numbers(counts) if limit is None or row[-1] < limit
    ]
    assert_same_rows(result.collect(), expected)


@pytest.mark.parametrize("limit", [1, 300, 5000])
@pytest.mark.parametrize("max_rows_per_sort", [10, 1500])
def test_frequency_pruning_preserves_row_numbers(
    spark, counts, limit, max_rows_per_sort
):
    df = table(spark, "topic string, word string, n int", counts)
    order = frequency_order(*ORDER_COLUMNS)
    result = number_rows(
        df, ["topic"], order, "no", limit, max_rows_per_sort, frequency="n"
    )
    assert_same_rows(
        result.collect(),
        [row for row in reference_row_numbers(counts) if row[-1] < limit],
    )


def test_large_table_numbering_avoids_single_partition(spark, counts):
    df = table(spark, "topic string, word string, n int", counts).drop("topic")
    result = number_rows(
        df, [], frequency_order(*ORDER_COLUMNS), "number", max_rows_per_sort=10
    )
    expected = reference_row_numbers([(None, word, n) for _, word, n in counts])
    assert_same_rows(result.collect(), [row[1:] for row in expected])
    assert "Exchange hashpartitioning(_range" in get_physical_plan(result)


@pytest.mark.parametrize("k", [3, 1200])
def test_top_rows_per_group(spark, counts, k):
    df = table(spark, "topic string, word string, n int", counts)
    top_k_df = top_rows_per_group(df, ["topic"], frequency_order(*ORDER_COLUMNS), k)
    expected = [
        (topic, i + 1, word, n)
        for topic, word, n, i in reference_row_numbers(counts)
        if i < k
    ]
    assert_same_rows(top_k_df.collect(), expected)


def test_running_totals_scale_partition_count_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 100, raising=False)
    totals_df = ranking.with_running_totals(
        spark.range(6000), [], ["id"], {"total": "id"}
    )
    result_rows = sorted(totals_df.withColumn("task", F.spark_partition_id()).collect())
    assert [row.total for row in result_rows] == [n * (n + 1) // 2 for n in range(6000)]
    assert max(Counter(row.task for row in result_rows).values()) < 800
