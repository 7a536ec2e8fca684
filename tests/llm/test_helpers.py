"""Tests for salted joins, Bloom filters, row numbering, sampling and connected components."""

import random
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import functions as F

from pledgecast.llm.arrays import rebatch_by_group
from pledgecast.llm.bloom import MAX_BITS_SETTING, might_contain
from pledgecast.llm.components import connected_components
from pledgecast.llm.skew import bounded_sample, salted_left_join, salted_row_number
from tests.llm.support import smallest_reachable
from tests.support import rows, settings, table, values


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(6000).withColumn("key", F.expr("if(id % 2 = 0, -1, id)"))
    lookup_df = table(spark, "key long, name string", [(-1, "hot"), (1, "one")])
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, shuffle_join_conf):
        joined = salted_left_join(skewed_df, lookup_df, ["key"], ["id"]).withColumn(
            "task", F.spark_partition_id()
        )
        joined = joined.toPandas()
    assert len(joined) == 6000 and joined.name.value_counts().to_dict() == {
        "hot": 3000,
        "one": 1,
    }
    assert joined.task.value_counts().max() < 600


def test_bloom_filter_has_no_false_negatives_and_passes_all_rows_over_size_limit(spark):
    input_df = spark.range(10_000)
    keys_df = spark.range(0, 10_000, 10)

    def get_matching_ids(keys_df) -> set[int]:
        return set(values(input_df.where(might_contain(F.col("id"), keys_df)), "id"))

    matching_ids = get_matching_ids(keys_df)
    assert matching_ids >= set(range(0, 10_000, 10)) and len(matching_ids) < 1_100
    assert get_matching_ids(keys_df.limit(0)) == set()
    with settings(spark, {MAX_BITS_SETTING: "1024"}):
        assert len(get_matching_ids(keys_df)) == 10_000


def test_salted_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    skewed_df = spark.range(300).withColumn("key", F.least("id", F.lit(2)))
    numbered_rows = rows(salted_row_number(skewed_df, "key", ["id"], "n"))
    assert sorted(row[1:] for row in numbered_rows) == [
        (0, 0),
        (1, 0),
        *((2, n) for n in range(298)),
    ]
    assert (
        rows(salted_row_number(skewed_df.repartition(5), "key", ["id"], "n"))
        == numbered_rows
    )


def test_bounded_sample_returns_all_rows_or_close_to_limit(spark):
    assert bounded_sample(spark.range(50), "id", 50).count() == 50
    assert 400 < bounded_sample(spark.range(50_000), "id", 500).count() <= 500


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(-300, 0), 300)),
        *((node, 10**12) for node in range(1000, 1400)),
        *((rng.randrange(500), rng.randrange(500)) for _ in range(260)),
        (777, 777),
    ]
    rng.shuffle(edges)
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    result_df = connected_components(
        table(spark, "a long, b long", edges).repartition(6)
    )
    assert rows(result_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_rebatch_keeps_each_group_in_one_batch():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [2, 3, 4])
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ]
    assert rebatched == [[1, 1, 1], [2, 2, 2, 3], [4]]
