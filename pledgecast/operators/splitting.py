"""Deterministic hash-based splits for training and evaluation.

A row's assignment depends only on its key. Unlike ``randomSplit``, the split is stable across
repartitioning, task retries and new data, and duplicates of a campaign never end up in both sets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.schema import KEY


@dataclass(frozen=True)
class HashSplit:
    """Assigns about ``percent`` percent of keys, and all null-key rows, to the training set."""

    percent: int
    seed: int
    key: str = KEY

    def __post_init__(self):
        if not 0 <= self.percent <= 100:
            raise ValueError(f"percent must lie between 0 and 100, not {self.percent}")

    @property
    def condition(self) -> str:
        """The training set predicate used by ``learns``, as a Spark SQL expression."""
        digest = f"md5('{self.seed:d}:' || string(`{self.key}`))"
        return f"coalesce(bigint(conv(left({digest}, 8), 16, 10)) % 100 < {self.percent}, true)"

    def learns(self) -> Column:
        """Return a non-null boolean column that is true for training rows."""
        return F.expr(self.condition)

    def split(self, table: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``table`` into training and holdout sets."""
        is_train = self.learns()
        return table.where(is_train), table.where(~is_train)


TEST_SPLIT = HashSplit(percent=90, seed=42)
VALIDATION_SPLIT = HashSplit(percent=70, seed=43)


def with_subset(table: DataFrame, split: HashSplit = TEST_SPLIT) -> DataFrame:
    """Add a ``subset`` column with the value ``train`` or ``test``."""
    return table.withColumn("subset", F.when(split.learns(), "train").otherwise("test"))


def with_fold(table: DataFrame, split: HashSplit = VALIDATION_SPLIT) -> DataFrame:
    """Add a ``fold`` column: ``fit``, ``validation``, or null for test rows. Needs ``subset``."""
    fold = F.when(split.learns(), "fit").otherwise("validation")
    return table.withColumn("fold", F.when(F.col("subset") == "train", fold))
