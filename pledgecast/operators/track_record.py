"""Point-in-time creator history features, computed as of launch to avoid target leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import broadcast_if_small, materialize
from pledgecast.operators.ranking import with_running_totals
from pledgecast.operators.reshaping import explode_named_rows
from pledgecast.schema import KEY, LABEL, SUCCEEDED

_CREATOR, _LAUNCH = "creator_id", "launched_at"

# Maps each count column to the timestamp after which a past campaign is included in it.
_COUNT_TIME_COLUMNS = {"n_earlier": "ended_at", "n_succeeded": "succeeded_at"}


def with_track_record(campaigns: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``n_earlier``, ``n_succeeded`` and ``success_rate`` to rows with integer launch times.

    The features cover the creator's other campaigns in ``history`` whose state changed strictly
    before the launch, deduplicated by key. They are null if the creator or launch time is null.

    Outcome and launch events form one timeline per creator, with range-partitioned running totals.
    This avoids a self-join and a single-task sort for skewed creators such as agencies.
    """
    changed_at = F.col("state_changed_at")
    outcomes = materialize(
        history.where(F.isnotnull(_CREATOR) & F.isnotnull(changed_at))
        .groupBy(_CREATOR, KEY)
        .agg(
            F.min(changed_at).alias("ended_at"),
            F.min(F.when(F.col(LABEL) == SUCCEEDED, changed_at)).alias("succeeded_at"),
        )
    )
    creator_totals = materialize(_creator_totals_at_launch(campaigns, outcomes))
    counts_excluding_self = {
        name: F.col(name)
        - (F.col(time_col) < F.col(_LAUNCH)).eqNullSafe(True).cast("int")
        for name, time_col in _COUNT_TIME_COLUMNS.items()
    }
    return (
        campaigns.join(broadcast_if_small(creator_totals), [_CREATOR, _LAUNCH], "left")
        .join(broadcast_if_small(outcomes), [_CREATOR, KEY], "left")
        .withColumns(counts_excluding_self)
        .select(*campaigns.columns, *_COUNT_TIME_COLUMNS)
        .withColumn("success_rate", F.try_divide("n_succeeded", "n_earlier"))
    )


def _creator_totals_at_launch(campaigns: DataFrame, outcomes: DataFrame) -> DataFrame:
    times = {
        name: {_LAUNCH: F.col(time_col)}
        for name, time_col in _COUNT_TIME_COLUMNS.items()
    }
    timeline = materialize(
        outcomes.select(_CREATOR, explode_named_rows("adds_to", times))
        .union(campaigns.select(_CREATOR, F.lit(None), _LAUNCH))
        .dropna(subset=[_CREATOR, _LAUNCH])
        .groupBy(_CREATOR, _LAUNCH)
        .agg(
            F.bool_or(F.isnull("adds_to")).alias("is_launch"),
            *[
                F.count_if(F.col("adds_to") == name).alias(f"new_{name}")
                for name in times
            ],
        )
    )
    totals = with_running_totals(
        timeline, [_CREATOR], [_LAUNCH], {n: f"new_{n}" for n in times}
    )
    prior_counts = [(F.col(name) - F.col(f"new_{name}")).alias(name) for name in times]
    return totals.where("is_launch").select(_CREATOR, _LAUNCH, *prior_counts)
