"""Tests for embedding deduplication against pairwise cosine similarity of synthetic vectors."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from pledgecast.llm import queries
from pledgecast.llm.cluster_shards import HOME, VISITOR, ShardingSettings, assign_shards
from pledgecast.llm.embedding_dedup import GraphSettings, find_similar_vectors
from pledgecast.llm.graph_index import ProximityGraph, robust_prune
from tests.llm.support import smallest_reachable, query_rows, with_clashing_columns
from tests.support import rows, table

SCHEMA = "vec_id long, embedding array<float>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id")
SMALL_SHARDS = ShardingSettings(
    max_members=200, fan_out=8, sample_rows=300, block_rows=500
)


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_nearby_vectors(rng, centres: np.ndarray, similarity: float) -> np.ndarray:
    """Sample one vector per unit-length centre at roughly the given cosine similarity."""
    noise = normalize(rng.normal(size=centres.shape))
    return normalize(centres + math.tan(math.acos(similarity)) * noise)


def reference_embedding_dedup(records: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*records))
    vectors = normalize(vectors.astype(np.float32).astype(float))
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = smallest_reachable(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return sorted(
        (key, n, roots[key])
        for key, n in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    )


@pytest.fixture(scope="module")
def planted() -> list[tuple]:
    """Generate pairs around the threshold, a dense cluster with border points, and duplicates."""
    rng = np.random.default_rng(7)
    centres = normalize(rng.normal(size=(400, 32)))
    cluster = sample_nearby_vectors(rng, centres[[0] * 400], 0.998)
    border = sample_nearby_vectors(rng, centres[[0] * 30], 0.93)
    vectors = np.vstack(
        [
            centres,
            sample_nearby_vectors(rng, centres, 0.935),
            cluster,
            border,
            centres[[1] * 50],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    return [
        (key, vector, int(key % 10 == 0)) for key, vector in zip(ids, vectors.tolist())
    ]


def test_sharded_search_has_high_recall_and_no_false_positives(spark, planted):
    settings = GraphSettings(sharding=SMALL_SHARDS, audit_queries=300)
    result_df = find_similar_vectors(table(spark, SCHEMA, planted), settings=settings)
    _, n_links, components, audited_recall = np.array(
        rows(result_df, *RESULT_COLUMNS, "audited_recall")
    ).T
    _, true_links, true_components = np.array(reference_embedding_dedup(planted)).T
    has_links = true_links > 0
    assert (n_links <= true_links).all() and (components >= true_components).all()
    assert n_links.sum() >= 0.99 * true_links.sum()
    assert np.mean(components == true_components) > 0.97
    assert np.mean(n_links[has_links] / true_links[has_links]) == pytest.approx(
        audited_recall[0], abs=0.03
    )
    assert audited_recall[0] >= 0.95


def test_shard_size_is_bounded_and_dense_cluster_roles_are_disjoint(spark, planted):
    vectors_df = table(spark, "vec_id long, vector array<float>, label int", planted)
    assignments = assign_shards(
        vectors_df.withColumn("shard", F.lit("all")), 0.93, SMALL_SHARDS
    )
    assignments = assignments.drop("vector").toPandas()
    members = assignments[assignments.role != VISITOR]
    assert sorted(assignments.vec_id[assignments.role == HOME]) == list(
        range(len(planted))
    )
    assert len(members) > len(planted) and members.shard.value_counts().max() <= 200
    cluster = assignments[assignments.shard.str.contains("ball")]
    home_ids, visitor_ids = (
        set(cluster.vec_id[cluster.role == role]) for role in (HOME, VISITOR)
    )
    assert len(home_ids) >= 400 and visitor_ids and not home_ids & visitor_ids


@pytest.mark.parametrize("n_fringe", [100, 400])
def test_links_are_counted_symmetrically_for_split_cluster_and_border_points(
    spark, n_fringe
):
    rng = np.random.default_rng(9)
    centre = normalize(rng.normal(size=(1, 64)))
    cluster = sample_nearby_vectors(rng, centre[[0] * 700], 0.998)
    border = sample_nearby_vectors(rng, centre[[0] * n_fringe], 0.95)
    vectors = np.vstack([cluster, border, cluster[:5], border[:5]])
    records = [(key, vector, 1) for key, vector in enumerate(vectors.tolist())]
    settings = GraphSettings(sharding=SMALL_SHARDS)
    result_df = find_similar_vectors(table(spark, SCHEMA, records), settings=settings)
    assert rows(result_df, *RESULT_COLUMNS) == reference_embedding_dedup(records)


def test_audit_raises_on_low_recall(spark, planted):
    no_probe_sharding = replace(SMALL_SHARDS, probe=0, fan_out=64)
    settings = GraphSettings(
        degree=1, beam=1, sharding=no_probe_sharding, max_attempts=1
    )
    with pytest.raises(RuntimeError, match="recall is only"):
        find_similar_vectors(table(spark, SCHEMA, planted[:800]), 0.5, settings)


def test_recall_is_null_when_audit_finds_no_links(spark):
    result_df = find_similar_vectors(
        table(spark, SCHEMA, [(20, [1.0, 0.0], 1), (21, [0.0, 1.0], 1)])
    )
    assert rows(result_df, "audited_recall") == [(None,), (None,)]
    assert dict(result_df.dtypes)["audited_recall"] == "double"


def test_audit_finds_rare_link_across_blocks_for_id_divisible_by_20(spark):
    rng = np.random.default_rng(10)
    vectors = normalize(rng.normal(size=(200, 32)))
    vectors[7] = sample_nearby_vectors(rng, vectors[140], 0.99)
    records = [(key, vector, 1) for key, vector in enumerate(vectors.tolist())]
    settings = GraphSettings(sharding=ShardingSettings(block_rows=3), audit_queries=1)
    result_df = find_similar_vectors(table(spark, SCHEMA, records), settings=settings)
    assert rows(result_df, *RESULT_COLUMNS, "audited_recall") == [
        (*row, 1.0) for row in reference_embedding_dedup(records)
    ]


def test_audit_raises_when_only_link_in_large_table_is_missed(spark, monkeypatch):
    rng = np.random.default_rng(11)
    vectors = normalize(rng.normal(size=(6000, 32)))
    vectors[8] = sample_nearby_vectors(rng, vectors[140], 0.99)
    records = [(key, vector, key % 4) for key, vector in enumerate(vectors.tolist())]
    empty_df = table(spark, "kind long, vec_id long, other long, n_vectors long", [])
    monkeypatch.setattr(
        "pledgecast.llm.embedding_dedup._find_links", lambda *_: empty_df
    )
    with pytest.raises(RuntimeError, match="recall is only 0.000"):
        find_similar_vectors(
            table(spark, SCHEMA, records), settings=GraphSettings(max_attempts=1)
        )


def test_invalid_or_incompatible_vectors_have_no_links(spark):
    x = [1.0, 0.0]
    near_x = [0.95, 0.3]
    far_from_x = [0.8, 0.6]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    records = [
        *((100 + n, vector, 1) for n, vector in enumerate(invalid_vectors)),
        *[
            (1, x, 1),
            (1, x, 1),
            (2, x, 1),
            (3, [1e30, 0.0], 1),
            (4, near_x, 1),
            (5, far_from_x, 1),
        ],
        *[(6, x, 2), (7, x, None), (8, x, None), (9, [1.0, 0.0, 0.0], 1), (None, x, 1)],
    ]
    input_df = with_clashing_columns(
        table(spark, SCHEMA, records), "shard", "vector", "role"
    )
    assert rows(find_similar_vectors(input_df), *RESULT_COLUMNS, "kept") == [
        (None, 0, None, True),
        (1, 3, 1, True),
        *[(2, 3, 1, False), (3, 3, 1, False), (4, 4, 1, False), (5, 1, 1, False)],
        *((key, 0, key, True) for key in [6, 7, 8, 9, *range(100, 112)]),
    ]


def test_embedding_groups_query_matches_brute_force(spark, data_dir):
    records = query_rows(data_dir, "SELECT vec_id, embedding, label FROM embeddings")
    assert rows(
        queries.embedding_groups(spark, data_dir), *RESULT_COLUMNS
    ) == reference_embedding_dedup(records)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(table(spark, SCHEMA, [])).collect() == []


def test_robust_prune_drops_edge_occluded_by_closer_neighbour():
    angles = np.array([0.0, 0.1, 0.2, -0.3])
    sources, targets = robust_prune(
        np.column_stack([np.cos(angles), np.sin(angles)]), 3, 1.2
    )
    assert targets[sources == 0].tolist() == [1, 3]


def test_range_search_from_medoids_expands_beyond_beam_width():
    rng = np.random.default_rng(8)
    centres = normalize(rng.normal(size=(700, 32)))
    vectors = np.vstack(
        [centres, sample_nearby_vectors(rng, centres[[0] * 300], 0.995)]
    )
    edges = robust_prune(vectors, 16, 1.2)
    graph = ProximityGraph(vectors, *np.hstack([edges, edges[::-1]]))
    query_vectors = sample_nearby_vectors(rng, centres[:200], 0.96)
    [(query_indices, _)] = graph.range_search(
        query_vectors, np.full(200, -1), 0.93, beam=12
    )
    assert np.sum(query_indices == 0) == 301 and len(set(query_indices)) >= 196
