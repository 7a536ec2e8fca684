"""Shard groups of vectors into overlapping clusters of bounded size.

Each vector has one primary shard (``HOME``), where searches count it. At each split it is also
replicated to the second-nearest cluster (``SPILL``), which connects neighbouring graphs, and sent
as a query only (``VISITOR``) to every other cluster whose boundary or centroid is close. Oversized
shards are split recursively, so a skewed label with a third of all rows never lands in one task.

A dense group of near-duplicates would probe all of its own many shards. So when enough vectors to
fill a shard lie within half the threshold angle of one point, they are isolated as a *ball*: by the
triangle inequality every pair meets the similarity threshold, and only outside vectors need to
query them. Those queries probe every shard of the ball, because its shard boundaries are much
closer together than the threshold distance.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import broadcast_if_small, materialize
from pledgecast.llm.graph_index import spherical_kmeans

ABSENT, HOME, SPILL, VISITOR = range(-1, 3)

_BALL_SUFFIX = "/ball"
_PIVOTS = 256
# Well above the rounding error of a cosine, and well below any meaningful difference.
_EPSILON = 1e-12


@dataclass(frozen=True)
class ShardingSettings:
    """Settings for assigning vectors to shards.

    A shard has at most ``max_members`` ``HOME`` and ``SPILL`` vectors. A split creates at most
    ``fan_out`` clusters, fitted on about ``sample_rows`` members. A vector queries a cluster whose
    boundary is within ``probe`` times the typical projection of the threshold distance onto one
    direction. A task processes about ``block_rows`` vectors at a time.
    """

    max_members: int = 2048
    fan_out: int = 128
    sample_rows: int = 8192
    probe: float = 1.5
    block_rows: int = 4096


def unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length, finite, non-zero vectors to a float64 matrix of L2-normalised rows."""
    values = column.combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def get_ball_name(shard: Column) -> Column:
    """Return the name of the ball that a shard belongs to, or null if it is not in one."""
    return F.nullif(
        F.regexp_extract(shard, rf"(?s)^(.*{_BALL_SUFFIX})[/0-9]*\z", 1), F.lit("")
    )


def assign_shards(
    vectors: DataFrame, threshold: float, settings: ShardingSettings
) -> DataFrame:
    """Return one row for each vector in each of its final shards, with its ``role`` in that shard.

    ``vectors`` is a materialised table of ``vec_id``, ``vector`` and the initial ``shard``, whose
    name must not end in a digit or a slash. Other columns are passed through.
    """
    pending_df = vectors.withColumn("role", F.lit(HOME))
    final_dfs = []
    while True:
        shard_sizes = pending_df.groupBy("shard").agg(
            F.count_if(F.col("role") != VISITOR).alias("n_members"),
            F.ceil(F.count("*") / settings.block_rows).alias("n_blocks"),
        )
        oversized_df = materialize(
            shard_sizes.where(F.col("n_members") > settings.max_members)
        )
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, final_dfs, pending_df)
        oversized_df = broadcast_if_small(oversized_df)
        final_dfs.append(pending_df.join(oversized_df, "shard", "left_anti"))
        pending_df = materialize(
            _split(pending_df, oversized_df, _Splitter(threshold, settings))
        )


def cogroup_in_blocks(df: DataFrame, shared_df: DataFrame, deal_by: str = "vec_id"):
    """Salt each shard of ``df`` into ``n_blocks`` blocks by hashing the ``deal_by`` column.

    Each block is cogrouped with all of that shard's rows in ``shared_df``.
    """
    block_id = F.pmod(F.xxhash64(deal_by), "n_blocks")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    left, right = (
        side.withColumn("block", block).drop("n_blocks")
        for side, block in ((df, block_id), (shared_df, all_block_ids))
    )
    # Re-alias the columns to avoid ambiguous references, as both sides come from the same table.
    right = right.toDF(*right.columns)
    return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block"))


def _split(
    pending_df: DataFrame, oversized_df: DataFrame, splitter: "_Splitter"
) -> DataFrame:
    df = pending_df.join(oversized_df, "shard")
    bucket = F.pmod(F.xxhash64("vec_id", "shard"), "n_members")
    sample = df.where(
        (F.col("role") != VISITOR) & (bucket < splitter.sharding.sample_rows)
    )
    centres = sample.groupBy("shard").applyInArrow(
        lambda members: splitter.fit(members),
        "shard string, n_blocks long, is_ball boolean, centres binary",
    )
    groups = cogroup_in_blocks(df.select(*pending_df.columns, "n_blocks"), centres)
    return groups.applyInArrow(
        lambda block, model: splitter.route(block, model), pending_df.schema
    )


@dataclass(frozen=True)
class _Splitter:
    threshold: float
    sharding: ShardingSettings

    def fit(self, sample: pa.Table) -> pa.Table:
        """Return the centre of a ball of near-duplicates if one exists, else k-means centroids."""
        vectors = unit_vectors(sample.sort_by("vec_id")["vector"])
        n_members = sample["n_members"][0].as_py()
        pivots = vectors[:: math.ceil(len(vectors) / _PIVOTS)]
        ball_sizes = (pivots @ vectors.T >= self._cosine_at(0.5) + _EPSILON).mean(
            axis=1
        ) * n_members
        is_ball = bool(
            ball_sizes.max() > self.sharding.max_members
        ) and not _is_ball_shard(sample)
        k = min(
            self.sharding.fan_out, math.ceil(4 * n_members / self.sharding.max_members)
        )
        centres = (
            pivots[ball_sizes.argmax()] if is_ball else spherical_kmeans(vectors, k)
        )
        shard_info = sample.select(["shard", "n_blocks"]).slice(0, 1)
        return shard_info.append_column("is_ball", [[is_ball]]).append_column(
            "centres", [[centres.tobytes()]]
        )

    def route(self, block: pa.Table, model: pa.Table) -> pa.Table:
        """Return a row for each of the block's vectors in each child shard where it has a role."""
        block = block.drop_columns("block").sort_by("vec_id")
        vectors = unit_vectors(block["vector"])
        role = block["role"].to_numpy()
        centres = np.frombuffer(model["centres"][0].as_py()).reshape(
            -1, vectors.shape[1]
        )
        if model["is_ball"][0].as_py():
            suffixes, roles = [_BALL_SUFFIX, "/0"], self._roles_around_ball(
                vectors @ centres[0], role
            )
        else:
            suffixes = [f"/{cluster_id}" for cluster_id in range(len(centres))]
            roles = self._roles_in_clusters(
                vectors, centres, role, _is_ball_shard(block)
            )
        rows, child_ids = np.nonzero(roles != ABSENT)
        shards = pa.array([block["shard"][0].as_py() + suffix for suffix in suffixes])
        columns = {name: block[name].take(rows) for name in block.column_names}
        return pa.table(
            columns | {"shard": shards.take(child_ids), "role": roles[rows, child_ids]}
        )

    def _roles_around_ball(self, cosines: np.ndarray, role: np.ndarray) -> np.ndarray:
        in_ball = cosines >= self._cosine_at(0.5) + _EPSILON
        ball_roles = np.where(
            cosines >= self._cosine_at(1.5) - _EPSILON, VISITOR, ABSENT
        )
        ball_roles[in_ball & (role == HOME)] = HOME
        return np.column_stack([ball_roles, np.where(in_ball, VISITOR, role)]).astype(
            role.dtype
        )

    def _roles_in_clusters(self, vectors, centres, role, in_ball) -> np.ndarray:
        # Jitter breaks ties, spreading vectors that differ only in magnitude across clusters.
        cosines = vectors @ centres.T
        cosines += _EPSILON * np.random.default_rng(0).random(cosines.shape)
        ranked = np.argsort(-cosines, axis=1)
        rows = np.arange(len(vectors))
        nearest = ranked[:, 0]
        second_nearest = ranked[:, min(1, len(centres) - 1)]

        threshold_distance = math.sqrt(2 - 2 * self.threshold)
        radius = threshold_distance * min(
            1, self.sharding.probe / math.sqrt(vectors.shape[1])
        )
        distances = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0) + _EPSILON)
        near = (
            cosines[rows, nearest, None] - cosines
            <= radius * distances[nearest] + 2 * _EPSILON
        )
        # In dense regions, matching pairs can span clusters however distant the boundaries are.
        near |= cosines >= self._cosine_at(1.5)

        probe_mask = (
            np.broadcast_to((role == VISITOR)[:, None], near.shape) if in_ball else near
        )
        roles = np.where(probe_mask, VISITOR, ABSENT).astype(role.dtype)
        roles[role == HOME, second_nearest[role == HOME]] = SPILL
        roles[rows, nearest] = role
        return roles

    def _cosine_at(self, angle_multiplier: float) -> float:
        return math.cos(min(math.pi, angle_multiplier * math.acos(self.threshold)))


def _is_ball_shard(table: pa.Table) -> bool:
    return table["shard"][0].as_py().rstrip("/0123456789").endswith(_BALL_SUFFIX)
