"""Measure how the minimum document frequency affects vocabulary coverage of held-out text."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import broadcast_if_small, materialize
from pledgecast.functions.numbers import total
from pledgecast.functions.text import ENGLISH_TERMS, TermRule
from pledgecast.operators.reshaping import aggregate_to_rows
from pledgecast.operators.terms import (
    VOCABULARY_SIZE,
    select_vocabulary,
    term_statistics,
)
from pledgecast.schema import TEXT


def vocabulary_coverage(
    train_df: DataFrame,
    holdout_df: DataFrame,
    min_dfs: Sequence[int],
    size: int = VOCABULARY_SIZE,
    rule: TermRule = ENGLISH_TERMS,
) -> DataFrame:
    """Compute the training vocabulary's size and coverage of held-out text for each ``min_df``.

    Each ``min_df`` has its own column until the final unpivot, so each input is scanned only once.
    """
    flag_cols = {min_df: f"known_at_{min_df}" for min_df in min_dfs}
    vocab_df = _flag_vocabulary_membership(
        materialize(term_statistics(train_df, rule)), flag_cols, size
    )
    sizes = {
        min_df: {"n_terms": total(name).cast("int")}
        for min_df, name in flag_cols.items()
    }
    counts = {
        min_df: {
            "n_occurrences": total("n_occurrences"),
            "n_known": total(name),
            "n_rows_uncovered": total(F.when(F.col(name) == 0, F.col("n_copies"))),
        }
        for min_df, name in flag_cols.items()
    }
    return (
        aggregate_to_rows(vocab_df, "min_df", sizes)
        .join(
            aggregate_to_rows(
                _count_terms_per_text(holdout_df, vocab_df, rule), "min_df", counts
            ),
            "min_df",
        )
        .withColumn("coverage", F.try_divide("n_known", "n_occurrences"))
    )


def _flag_vocabulary_membership(
    stats_df: DataFrame, flag_cols: dict[int, str], size: int
) -> DataFrame:
    """Return one row per term in any vocabulary, with a 0/1 membership flag per vocabulary."""
    vocabularies = [
        select_vocabulary(stats_df, min_df, size).select(
            "term", F.lit(min_df).alias("min_df")
        )
        for min_df in flag_cols
    ]
    flags = [
        F.count_if(F.col("min_df") == min_df).alias(col)
        for min_df, col in flag_cols.items()
    ]
    return materialize(
        reduce(DataFrame.union, vocabularies).groupBy("term").agg(*flags)
    )


def _count_terms_per_text(
    df: DataFrame, vocab_df: DataFrame, rule: TermRule
) -> DataFrame:
    """Count rows, terms and in-vocabulary terms per distinct text, summed across duplicates."""
    tokenized_df = df.select(
        F.sha2(TEXT, 256).alias("digest"), rule.pieces(TEXT).alias("pieces")
    )
    return (
        tokenized_df.select(
            "digest", F.posexplode_outer("pieces").alias("position", "term")
        )
        .join(broadcast_if_small(vocab_df), "term", "left")
        .groupBy("digest")
        .agg(
            F.count_if(F.col("position") == 0).alias("n_copies"),
            F.count_if(rule.is_term(F.col("term"))).alias("n_occurrences"),
            *[total(name).alias(name) for name in vocab_df.drop("term").columns],
        )
    )
