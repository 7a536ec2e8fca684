"""Tests for word counts, vocabularies, TF-IDF and categorical encoding on hand-checkable data."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pledgecast import execution
from pledgecast.ml.features import Featurizer
from pledgecast.ml.tagging import top_terms_per_document
from pledgecast.operators import categories, coverage, terms, words
from pledgecast.operators.splitting import TEST_SPLIT, HashSplit
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_clean_campaigns,
    column,
    rows,
    rows_moved,
    settings,
    table,
    values,
)

CREATOR_TEXTS_SCHEMA = "creator_id long, text string"


def make_documents(spark, *texts):
    return make_clean_campaigns(spark, *[{"text": text} for text in texts])


def test_word_report_counts_all_four_variants(spark):
    lines_df = column(spark, "line string", ["B b a  ", "  ", None])
    sizes = {"all": 2, "all_folded": 2, "trimmed": 9, "trimmed_folded": 1}
    assert rows(words.word_report(lines_df, sizes=sizes)) == [
        ("all", 1, "", 5),
        ("all", 2, "B", 1),
        ("all_folded", 1, "", 5),
        ("all_folded", 2, "b", 2),
        ("trimmed", 1, "B", 1),
        ("trimmed", 2, "a", 1),
        ("trimmed", 3, "b", 1),
        ("trimmed_folded", 1, "b", 2),
    ]


@pytest.mark.parametrize("n_partitions", [1, 3])
def test_vocabulary_order_is_independent_of_partitioning(spark, n_partitions):
    corpus = make_documents(spark, "z x x m", "z b m", "z c y").repartition(
        n_partitions
    )
    weights = terms.fit_idf(corpus).orderBy("term_index")
    assert values(weights, "term") == list("zmxbcy")
    assert values(weights, "idf") == pytest.approx(
        [0, math.log(4 / 3), *[math.log(2)] * 4]
    )
    assert rows(terms.fit_vocabulary(corpus, min_df=2), "term") == [("m",), ("z",)]
    assert terms.fit_vocabulary(corpus, min_df=55).isEmpty()


def test_terms_beyond_vocabulary_limit_are_unseen_and_unscored(spark):
    corpus = make_documents(spark, "x x x y z", "y", "the")
    weights = terms.fit_idf(corpus, size=2)
    assert rows(terms.find_unseen_terms(corpus, weights)) == [("z", 1)]
    assert_same_rows(
        terms.tfidf(corpus, weights, ["project_id"]).collect(),
        [
            (1, "x", 3 * math.log(2)),
            (1, "y", math.log(4 / 3)),
            (2, "y", math.log(4 / 3)),
        ],
    )


def test_tfidf_matches_with_and_without_broadcast_join(spark, monkeypatch):
    corpus = make_documents(spark, "x x y", "y z", "w")
    weights = terms.fit_idf(corpus)
    expected = terms.tfidf(corpus, weights, ["project_id"]).collect()
    monkeypatch.setattr(terms, "broadcast_if_small", lambda df: df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            terms.tfidf(corpus, weights, ["project_id"]).collect(), expected
        )


def test_rows_with_duplicate_ids_are_ranked_separately(spark):
    texts = ["x x y z", "x x y z", "w y", "alone"]
    corpus = make_clean_campaigns(
        spark, *[{"project_id": 1, "text": text} for text in texts]
    ).coalesce(1)
    top_terms = top_terms_per_document(
        corpus, Featurizer().fit(corpus), ["project_id"], k=2
    )
    assert rows(top_terms, "place", "term") == [
        *[(1, term) for term in ("alone", "w", "x", "x")],
        *[(2, term) for term in ("y", "z", "z")],
    ]


def test_count_terms_does_not_truncate_long_text(spark):
    long_text = " ".join(f"t{i % 50_000}" for i in range(150_001))
    corpus = make_documents(spark, long_text)
    counts = terms.count_terms(corpus, terms.fit_vocabulary(corpus), [])
    assert rows(counts.groupBy("occurrences").count()) == [(3, 49_999), (4, 1)]


def test_vocabulary_limit_is_applied_per_min_df(spark):
    train_df = make_documents(spark, "loud loud loud wide", "wide")
    test_df = make_documents(spark, "wide wide", "wide wide", "loud new", "the", None)
    assert_same_rows(
        coverage.vocabulary_coverage(train_df, test_df, [1, 2, 3], size=1).collect(),
        [(1, 1, 6, 1, 4, 1 / 6), (2, 1, 6, 4, 3, 4 / 6), (3, 0, 6, 0, 5, 0.0)],
    )


def test_lift_is_null_without_successful_campaigns(spark):
    failed_df = make_clean_campaigns(spark, {"text": "x x", "final_status": 0})
    assert rows(terms.term_success_rates(failed_df, min_df=1)) == [
        ("x", 1, 0, 0.0, None)
    ]


@pytest.fixture
def colocating(monkeypatch):
    """Force small groups to be colocated regardless of table size."""
    monkeypatch.setattr(execution, "MIN_COLOCATED_BYTES", 0, raising=False)


def reference_top_five_terms(records: list[tuple]) -> list[tuple]:
    term_freqs = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for creator, text in records:
        term_freqs[creator].update(brute_force.terms(text or ""))
        doc_freqs[creator].update(set(brute_force.terms(text or "")))
    return [
        (creator, rank, term, counts[term], doc_freqs[creator][term])
        for creator, counts in term_freqs.items()
        for rank, term in enumerate(
            sorted(sorted(counts), key=counts.get, reverse=True)[:5], 1
        )
    ]


@pytest.mark.usefixtures("colocating")
def test_small_groups_shuffle_input_rows_instead_of_terms(spark):
    records = [
        (n, " ".join(f"w{n + offset}" for offset in range(30))) for n in range(400)
    ]
    with rows_moved(spark) as metrics:
        top_terms = rows(
            terms.top_terms_per_group(
                table(spark, CREATOR_TEXTS_SCHEMA, records), ["creator_id"]
            )
        )
    assert_same_rows(top_terms, reference_top_five_terms(records))
    assert metrics["shuffled"] < 3 * len(records)


@pytest.mark.usefixtures("colocating")
@pytest.mark.parametrize(("agency", "max_large"), [(7, 5), (None, 5), (7, 0)])
def test_top_terms_are_exact_with_skew_nulls_and_empty_text(
    spark, monkeypatch, agency, max_large
):
    monkeypatch.setattr(execution, "MAX_LARGE_GROUPS", max_large)
    records = [
        (n % 150, f"Zine w{n % 7} w{n % 11} the w{n} dice zine") for n in range(300)
    ]
    records += [(agency, f"film w{n % 9} w{n % 4} film") for n in range(200)]
    records += [
        (None, "opera"),
        (None, None),
        (-1, None),
        (-2, ""),
        (-3, "of the"),
        (7, None),
    ] * 2
    top_terms = terms.top_terms_per_group(
        table(spark, CREATOR_TEXTS_SCHEMA, records), ["creator_id"]
    )
    assert_same_rows(rows(top_terms), reference_top_five_terms(records))


@pytest.mark.usefixtures("colocating")
@pytest.mark.parametrize("records", [[], [(1, None), (None, None)]])
def test_top_terms_are_empty_for_empty_input_or_null_text(spark, records):
    assert terms.top_terms_per_group(
        table(spark, CREATOR_TEXTS_SCHEMA, records), ["creator_id"]
    ).isEmpty()


@pytest.mark.usefixtures("colocating")
def test_hot_key_stays_distributed_and_partition_count_scales_with_size(spark):
    def count_partitions(n_rows: int) -> int:
        keyed_df = spark.range(n_rows).select(
            F.when(F.col("id") % 100 > 0, F.col("id")).alias("key")
        )
        n_bytes = F.when(F.col("key").isNull(), 2_900).otherwise(100)
        small_groups_df, large_groups_df = execution.colocate_small_groups(
            keyed_df, ["key"], n_bytes
        )
        assert values(large_groups_df, "key") == [None] * (n_rows // 100)
        assert (
            len(set(values(large_groups_df, F.spark_partition_id())))
            == keyed_df.rdd.getNumPartitions()
        )
        return small_groups_df.rdd.getNumPartitions()

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "16000"}):
        assert (count_partitions(1_000), count_partitions(3_000)) == (64, 192)


def test_colocation_is_skipped_for_small_tables(spark):
    small_df = spark.range(100)
    assert execution.colocate_small_groups(small_df, ["id"], F.lit(8)) == [small_df]


def test_unseen_and_null_categories_share_fallback_index(spark):
    index = categories.index_categories(
        column(spark, "c string", ["US", "US", "GB", ""]), ["c"]
    )
    input_df = column(spark, "c string", ["US", "", "GB", "us", None])
    assert rows(categories.encode_categories(input_df, index, {"c": "code"})) == [
        (None, 3, "000"),
        ("", 1, "010"),
        ("GB", 2, "001"),
        ("US", 0, "100"),
        ("us", 3, "000"),
    ]


def test_hash_split_depends_only_on_key(spark):
    keys = [*map(str, range(-50, 450)), "7", "junk", None]
    train_df, test_df = TEST_SPLIT.split(
        column(spark, "project_id string", keys).repartition(3)
    )
    expected = [
        key
        for key in keys
        if key is not None and brute_force.split_bucket(42, key) >= 90
    ]
    assert sorted(values(test_df, "project_id")) == sorted(expected)
    assert train_df.count() == len(keys) - len(expected)
    with pytest.raises(ValueError, match="percent"):
        HashSplit(percent=101, seed=1)
