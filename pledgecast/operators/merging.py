"""Deduplication and upserts for campaign snapshots, which may arrive late or more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import broadcast_if_small
from pledgecast.operators.ranking import top_rows_per_group
from pledgecast.schema import KEY


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the latest row per campaign by ``observed_at`` (nulls oldest), then ``snapshot_id``.

    Each task keeps only its latest row per campaign before the shuffle, so campaigns with many
    snapshots do not cause skew.
    """
    newest_first = [F.desc_nulls_last("observed_at"), F.desc("snapshot_id")]
    return top_rows_per_group(snapshots, [KEY], newest_first, 1).drop("place")


def upsert_campaigns(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace all existing rows for each campaign in ``updates`` and insert new campaigns.

    The anti join uses only the update keys, so ``existing`` is not shuffled if they are broadcast.
    """
    unchanged = existing.join(broadcast_if_small(updates.select(KEY)), KEY, "left_anti")
    return unchanged.unionByName(updates)
