"""Near-duplicate detection for embeddings using a robust-pruned flat graph.

Exact duplicates are collapsed first. The distinct vectors are assigned to overlapping cluster
shards, a graph is built per shard, and each vector's adjacency lists are merged. Each vector then
runs a range search on the merged graph, restricted to each of its shards, and every hit is
verified in double precision. Finally, recall is audited against brute force, and the search is
retried with wider settings if recall is too low. A link counts once per endpoint, whichever one
found it. Links are shuffled as bit matrices per pair of home shards, never as individual rows.
"""

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pledgecast.execution import broadcast_if_small, materialize
from pledgecast.llm.arrays import run_starts
from pledgecast.llm.cluster_shards import (
    HOME,
    VISITOR,
    ShardingSettings,
    assign_shards,
    get_ball_name,
    cogroup_in_blocks,
    unit_vectors,
)
from pledgecast.llm.components import connected_components, contract_to_stars
from pledgecast.llm.graph_index import ProximityGraph, robust_prune
from pledgecast.llm.skew import salted_left_join

# Record types emitted per vector: a count of its links within one home shard or ball, or a vector
# that it is directly or transitively connected to.
_TALLY, _CONNECTION = range(2)
_FINDING_COLUMNS = ("kind", "vec_id", "other", "n_vectors")
# Search hits for queries from one home shard against the same or another shard. ``ids`` and
# ``copies`` list the queries and then the nodes, and ``bits`` is their packed adjacency matrix.
_HITS_SCHEMA = pa.schema(
    {
        "low_home": pa.int64(),
        "high_home": pa.int64(),
        "n_queries": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "copies": pa.list_(pa.int64()),
        "bits": pa.binary(),
    }
)
_ROWS_PER_STEP = 256
_AUDIT_BLOCK_FACTOR = 2


@dataclass(frozen=True)
class GraphSettings:
    """Settings for graph construction, search and the recall audit.

    ``degree`` and ``alpha`` control pruning, and ``beam`` is the greedy search's beam width. The
    audit compares every vector whose id is divisible by ``audit_every`` against all rows with the
    same label. If that sample is under ``1 / audit_every`` of the table, or under
    ``audit_queries``, hash sampling fills the gap. If recall is below ``min_recall``, the beam
    width and shard probing are doubled. After ``max_attempts`` the job fails rather than return a
    low-recall result.
    """

    degree: int = 16
    alpha: float = 1.2
    beam: int = 12
    sharding: ShardingSettings = ShardingSettings()
    audit_queries: int = 1000
    min_recall: float = 0.95
    max_attempts: int = 4
    audit_every: int = 20


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.93,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` values have high cosine similarity.

    Returns one row per id: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest reachable id), ``kept`` and the run's ``audited_recall``, which
    is null if no audited vector has a link other than to its exact duplicates.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite value. Vectors of different lengths never link. Rows that share a
    ``vec_id`` are deduplicated to the maximum valid entry. Empty input returns no rows, and other
    columns are ignored.
    """
    prepared_df = materialize(_prepare_vectors(embeddings))
    is_audited = F.bool_or(F.col("vec_id") % settings.audit_every == 0).alias("audited")
    flagged_df = materialize(
        prepared_df.where(F.isnotnull("shard"))
        .groupBy("shard", "vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), is_audited)
    )
    distinct_vectors = flagged_df.drop("audited")
    audit_queries = _select_audit_queries(flagged_df, settings)
    for _ in range(settings.max_attempts):
        findings = materialize(_find_links(distinct_vectors, threshold, settings))
        link_counts = materialize(_count_links(findings))
        recall = _measure_recall(
            audit_queries, distinct_vectors, link_counts, threshold, settings.sharding
        )
        if recall is None or recall >= settings.min_recall:
            break
        retry_sharding = replace(settings.sharding, probe=2 * settings.sharding.probe)
        settings = replace(settings, beam=2 * settings.beam, sharding=retry_sharding)
    else:
        raise RuntimeError(
            f"recall is only {recall:.3f}; raise degree, beam or max_attempts"
        )

    edges = findings.where(F.col("kind") == _CONNECTION).select("vec_id", "other")
    roots = connected_components(edges).withColumnRenamed("node", "vec_id")
    results_by_digest = (
        distinct_vectors.select("vec_id", "copies")
        .join(prepared_df.select("vec_id", "digest"), "vec_id")
        .join(link_counts, "vec_id", "left")
        .join(roots, "vec_id", "left")
        .select(
            "digest",
            (F.coalesce("n_vectors", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "vec_id").alias("root"),
        )
        .where(F.col("n_links") > 0)
    )
    component_id = F.coalesce("root", "vec_id")
    return salted_left_join(
        prepared_df, results_by_digest, ["digest"], spread_by=["vec_id"]
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per id with its ``vector`` and label ``shard``, both null for invalid rows.

    A 128-bit ``digest`` of the two lets duplicates join to results without reshuffling vectors.
    """
    vector = F.col("embedding")
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & F.forall(vector, lambda value: F.abs(value) < float("inf"))
        & F.exists(vector, lambda value: value != 0)
    )
    shard_key = F.to_json(F.struct("label", F.size(vector).alias("size")))
    entry = F.when(is_valid, F.struct(shard_key.alias("shard"), vector.alias("vector")))
    grouped_by_id = embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    digest = F.array(*[F.xxhash64(F.lit(seed), "entry") for seed in range(2)]).alias(
        "digest"
    )
    return grouped_by_id.agg(F.max(entry).alias("entry")).select(
        "vec_id", "entry.*", digest
    )


def _find_links(
    distinct_vectors: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    assignments = assign_shards(distinct_vectors, threshold, settings.sharding)
    members = assignments.where(F.col("role") != VISITOR)
    adjacency = (
        members.groupBy("shard")
        .applyInArrow(
            lambda shard: _build_shard_graph(shard, settings),
            "vec_id long, neighbours array<long>",
        )
        .groupBy("vec_id")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            )
        )
    )
    ball_name = get_ball_name(F.col("shard"))
    queries = assignments.where((F.col("role") == VISITOR) | ball_name.isNull())
    n_blocks = F.ceil(F.count("*") / settings.sharding.block_rows).alias("n_blocks")
    block_counts = broadcast_if_small(
        materialize(queries.groupBy("shard").agg(n_blocks))
    )
    home_shard = F.xxhash64("shard").alias("home")
    graph_nodes = members.join(adjacency, "vec_id").select("*", home_shard)
    home_shards = assignments.where(F.col("role") == HOME).select("vec_id", home_shard)
    queries = queries.join(broadcast_if_small(materialize(home_shards)), "vec_id")
    search_findings = (
        cogroup_in_blocks(
            queries.join(block_counts, "shard"),
            graph_nodes.join(block_counts, "shard"),
            deal_by="home",
        )
        .applyInArrow(
            lambda query_block, nodes: _search(
                query_block, nodes, threshold, settings.beam
            ),
            from_arrow_schema(_HITS_SCHEMA),
        )
        .groupBy("low_home", "high_home")
        .applyInArrow(
            lambda hits: _merge_hits(hits),
            ", ".join(f"{name} long" for name in _FINDING_COLUMNS),
        )
    )
    ball_members = assignments.where((F.col("role") == HOME) & ball_name.isNotNull())
    return search_findings.union(
        _link_within_balls(
            ball_members.select(ball_name.alias("ball"), "vec_id", "copies")
        )
    )


def _link_within_balls(members: DataFrame) -> DataFrame:
    """Return link counts and connections within each ball, whose vectors form a known clique."""
    totals = members.groupBy("ball").agg(
        F.min("vec_id").alias("first"), F.sum("copies").alias("n")
    )
    return members.join(broadcast_if_small(materialize(totals)), "ball").select(
        F.explode(F.lit([_TALLY, _CONNECTION])),
        "vec_id",
        "first",
        F.col("n") - F.col("copies"),
    )


def _build_shard_graph(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build the adjacency lists of one shard's graph, with every edge in both directions."""
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    edges = robust_prune(unit_vectors(shard["vector"]), settings.degree, settings.alpha)
    sources, targets = np.hstack([edges, edges[::-1]])
    offsets = np.append(0, np.bincount(sources, minlength=len(ids)).cumsum()).astype(
        np.int32
    )
    neighbours = pa.ListArray.from_arrays(offsets, ids[targets[np.argsort(sources)]])
    return pa.table({"vec_id": ids, "neighbours": neighbours})


def _search(
    query_block: pa.Table, nodes: pa.Table, threshold: float, beam: int
) -> pa.Table:
    """Range-search one shard for a block of queries and return hits on its ``HOME`` vectors."""
    if not len(query_block) or not len(nodes):
        return _HITS_SCHEMA.empty_table()
    query_block = query_block.sort_by([("home", "ascending"), ("vec_id", "ascending")])
    nodes = nodes.sort_by("vec_id")
    node_shard = nodes["home"][0].as_py()
    query_shards = query_block["home"].to_numpy()
    node_ids = nodes["vec_id"].to_numpy()
    query_ids = query_block["vec_id"].to_numpy()
    node_copies = nodes["copies"].to_numpy()
    query_copies = query_block["copies"].to_numpy()
    is_home_node = nodes["role"].to_numpy() == HOME

    def get_node_indices(ids: pa.Array) -> np.ndarray:
        return pc.index_in(ids, pa.array(node_ids)).fill_null(-1).to_numpy()

    adjacency = nodes["neighbours"].combine_chunks()
    sources = pc.list_parent_indices(adjacency).to_numpy()
    targets = get_node_indices(adjacency.flatten())
    in_shard = targets >= 0
    graph = ProximityGraph(
        unit_vectors(nodes["vector"]), sources[in_shard], targets[in_shard]
    )

    def pack_hits(rows: np.ndarray, hits: np.ndarray) -> dict:
        matrix = np.zeros((rows[-1] - rows[0] + 1, len(node_ids)), bool)
        matrix[rows - rows[0], hits] = True
        query_idx = np.flatnonzero(matrix.any(axis=1))
        node_idx = np.flatnonzero(matrix.any(axis=0))
        return {
            "low_home": min(node_shard, query_shards[rows[0]]),
            "high_home": max(node_shard, query_shards[rows[0]]),
            "n_queries": len(query_idx),
            "ids": np.append(query_ids[rows[0] + query_idx], node_ids[node_idx]),
            "copies": np.append(
                query_copies[rows[0] + query_idx], node_copies[node_idx]
            ),
            "bits": np.packbits(matrix[np.ix_(query_idx, node_idx)]).tobytes(),
        }

    hit_records = []
    queries = unit_vectors(query_block["vector"])
    query_nodes = get_node_indices(query_block["vec_id"])
    for rows, hits in graph.range_search(queries, query_nodes, threshold, beam):
        is_valid_hit = is_home_node[hits] & (query_ids[rows] != node_ids[hits])
        rows, hits = rows[is_valid_hit], hits[is_valid_hit]
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(query_shards[rows])), len(rows)]
        ):
            hit_records.append(pack_hits(rows[start:end], hits[start:end]))
    return pa.Table.from_pylist(hit_records, _HITS_SCHEMA)


def _merge_hits(hits: pa.Table) -> pa.Table:
    """Merge the hits for a pair of home shards, deduplicating links found from both endpoints."""
    flat_ids, flat_copies = (
        pc.list_flatten(hits[key]).to_numpy() for key in ("ids", "copies")
    )
    ids, first_idx = np.unique(flat_ids, return_index=True)
    adjacency = np.zeros((len(ids), len(ids)), bool)
    for n_queries, endpoint_ids, bits in zip(
        hits["n_queries"], hits["ids"], hits["bits"]
    ):
        query_idx, node_idx = np.split(
            np.searchsorted(ids, endpoint_ids.values), [n_queries.as_py()]
        )
        unpacked = np.unpackbits(np.frombuffer(bits.as_py(), np.uint8))[
            : len(query_idx) * len(node_idx)
        ]
        adjacency[np.ix_(query_idx, node_idx)] |= unpacked.view(bool).reshape(
            len(query_idx), -1
        )
    adjacency |= adjacency.T
    findings = [
        (_TALLY, ids, ids, np.einsum("ij,j->i", adjacency, flat_copies[first_idx])),
        (_CONNECTION, *_adjacency_to_stars(ids, adjacency), 0),
    ]
    columns = np.hstack([np.broadcast_arrays(*finding) for finding in findings])
    return pa.table(list(columns), list(_FINDING_COLUMNS))


def _adjacency_to_stars(
    ids: np.ndarray, adjacency: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a symmetric matrix to the fewest edges with the same components, in row batches."""
    stars = []
    for start in range(0, len(ids), _ROWS_PER_STEP):
        rows, cols = np.nonzero(adjacency[start : start + _ROWS_PER_STEP, start:])
        stars.append(contract_to_stars(ids[start + rows], ids[start + cols]))
    return contract_to_stars(*np.hstack(stars))


def _count_links(findings: DataFrame) -> DataFrame:
    """Sum each vector's partial link counts, which cover disjoint sets of links."""
    partial_counts = findings.where(F.col("kind") == _TALLY)
    return partial_counts.groupBy("vec_id").agg(F.sum("n_vectors").alias("n_vectors"))


def _select_audit_queries(vectors: DataFrame, settings: GraphSettings) -> DataFrame:
    """Select all vectors flagged ``audited``, plus a hash sample of others if there are too few."""
    n_vectors, n_flagged = vectors.agg(F.count("*"), F.count_if("audited")).first()
    sample_size = max(
        settings.audit_queries, math.ceil(n_vectors / settings.audit_every)
    )
    hash_bucket = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, n_vectors - n_flagged)))
    return vectors.where(
        F.col("audited") | (hash_bucket < sample_size - n_flagged)
    ).drop("audited")


def _measure_recall(
    queries: DataFrame,
    distinct_vectors: DataFrame,
    link_counts: DataFrame,
    threshold: float,
    sharding: ShardingSettings,
) -> float | None:
    """Return the lower of overall and mean per-query recall, or None if there are no true links.

    Links are verified, so there are no false positives and comparing counts is enough. Each task
    compares one bounded partition of a label's queries with one bounded block of its rows.
    """
    block_size = _AUDIT_BLOCK_FACTOR * sharding.block_rows
    partition_counts, block_counts = (
        df.groupBy("shard").agg(F.ceil(F.count("*") / block_size).alias(name))
        for df, name in ((queries, "n_parts"), (distinct_vectors, "n_blocks"))
    )
    split_counts = broadcast_if_small(
        materialize(partition_counts.join(block_counts, "shard"))
    )

    def assign_partitions(df: DataFrame, partition_id: Column) -> DataFrame:
        partitioned_df = df.join(split_counts, "shard").withColumn("part", partition_id)
        return partitioned_df.withColumn(
            "shard", F.concat_ws("/", "shard", "part")
        ).drop("part", "n_parts")

    hash_partition = F.pmod(F.xxhash64("vec_id", "shard"), "n_parts")
    all_partitions = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    true_positives = F.least(F.coalesce("n_vectors", F.lit(0)), "n")
    return (
        cogroup_in_blocks(
            assign_partitions(distinct_vectors, all_partitions),
            assign_partitions(queries, hash_partition),
        )
        .applyInArrow(
            lambda candidates, query_block: _count_exact_links(
                query_block, candidates, threshold
            ),
            "vec_id long, n long",
        )
        .groupBy("vec_id")
        .agg(F.sum("n").alias("n"))
        .join(link_counts, "vec_id", "left")
        .agg(
            F.least(
                F.sum(true_positives) / F.sum("n"), F.avg(true_positives / F.col("n"))
            )
        )
        .first()[0]
    )


def _count_exact_links(
    queries: pa.Table, candidates: pa.Table, threshold: float
) -> pa.Table:
    """Count each query's links by brute force, including duplicates and omitting zero counts."""
    query_ids = queries["vec_id"].to_numpy()
    counts = np.zeros(len(queries), np.int64)
    if len(queries) and len(candidates):
        query_vectors = unit_vectors(queries["vector"])
        candidate_vectors = unit_vectors(candidates["vector"])
        candidate_ids = candidates["vec_id"].to_numpy()
        copies = candidates["copies"].to_numpy()
        for start in range(0, len(query_ids), _ROWS_PER_STEP):
            batch = slice(start, start + _ROWS_PER_STEP)
            is_linked = (query_vectors[batch] @ candidate_vectors.T >= threshold) & (
                query_ids[batch, None] != candidate_ids
            )
            counts[batch] = np.einsum("ij,j->i", is_linked, copies)
    return pa.table({"vec_id": query_ids[counts > 0], "n": counts[counts > 0]})
