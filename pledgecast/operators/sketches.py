"""Approximate data profiling in which each task holds and shuffles fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgecast.functions.numbers import total
from pledgecast.functions.text import ENGLISH_TERMS, TermRule, split_words
from pledgecast.operators.reshaping import aggregate_to_rows
from pledgecast.schema import TEXT

# 2**15 registers give a standard error of 0.6%.
_HLL_LOG2_REGISTERS = 15

# A KLL sketch of this size has a rank error within 0.02% at 99% confidence.
_KLL_SIZE = 16_384

# Per-task sketches are first merged into this many buckets, so no single task merges them all.
_MERGE_BUCKETS = 256


def approx_distinct(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count of each column."""
    buckets = table.groupBy(_merge_bucket()).agg(
        *[
            F.struct(
                F.count(name).alias("n"), _distinct_sketch(name).alias("sketch")
            ).alias(name)
            for name in columns
        ]
    )
    merge_aggs = {
        name: {
            "n_filled": total(f"{name}.n"),
            "approx_distinct": F.hll_sketch_estimate(F.hll_union_agg(f"{name}.sketch")),
        }
        for name in columns
    }
    return aggregate_to_rows(buckets, "column_name", merge_aggs)


def approx_quantiles(
    table: DataFrame, columns: Sequence[str], n_bins: int = 32
) -> DataFrame:
    """Estimate the quantiles splitting each column into ``n_bins`` bins, within 0.1% rank error."""
    as_doubles = table.select(
        *[F.col(name).cast("double") for name in columns], _merge_bucket()
    )
    sketch_aggs = {
        name: {
            "n_values": F.count(name),
            "sketch": F.kll_sketch_agg_double(name, _KLL_SIZE),
        }
        for name in columns
    }
    sketches = (
        aggregate_to_rows(as_doubles, "feature", sketch_aggs, by=["_lane"])
        .where("n_values > 0")
        .groupBy("feature")
        .agg(
            F.sum("n_values").alias("n_values"), F.collect_list("sketch").alias("lanes")
        )
    )
    first = F.get("lanes", 0)
    rest = F.slice("lanes", 2, _MERGE_BUCKETS)
    merged = F.reduce(
        rest, first, lambda acc, sketch: F.kll_sketch_merge_double(acc, sketch)
    )
    quantile_levels = F.lit([cut_no / n_bins for cut_no in range(1, n_bins)])
    quantiles = F.posexplode(F.kll_sketch_get_quantile_double(merged, quantile_levels))
    cuts = sketches.select(
        "feature", "n_values", quantiles.alias("position", "cut_value")
    )
    return cuts.select(
        "feature", (F.col("position") + 1).alias("cut_no"), "n_values", "cut_value"
    )


def approx_frequent_words(
    lines: DataFrame, column: str = "line", support: float = 0.001
) -> DataFrame:
    """Find all lowercased words with a relative frequency of at least ``support``.

    No word below half of ``support`` is returned. A frequent-items sketch tracking m words has a
    count error of at most 3.5 / m of the total, regardless of input order. It is sized to keep that
    error within ``support / 4``, so filtering at ``0.75 * support`` satisfies both guarantees.
    """
    max_tracked = math.ceil(3.5 / (support / 4))
    words = lines.select(F.explode(split_words(F.lower(column))).alias("word"))
    buckets = words.groupBy(_merge_bucket()).agg(
        F.count("*").alias("n_words"),
        F.expr(f"approx_top_k_accumulate(word, {max_tracked})").alias("sketch"),
    )
    # Group by a constant so empty input yields no rows; combining zero sketches would fail.
    merged = buckets.groupBy(F.lit(True)).agg(
        F.sum("n_words").alias("n_words"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    top_words = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / support)})")
    word_counts = merged.select(
        F.inline(top_words).alias("word", "approx_occurrences"), "n_words"
    )
    return word_counts.where(
        F.col("approx_occurrences") >= F.col("n_words") * (0.75 * support)
    )


def approx_vocabulary_growth(
    documents: DataFrame, period: str, rule: TermRule = ENGLISH_TERMS
) -> DataFrame:
    """Estimate the distinct term count for each ``period``, both per period and cumulatively.

    The cumulative union uses a window over one sketch per period rather than over terms.
    """
    tokens = documents.select(
        period, F.posexplode(rule.pieces(TEXT)).alias("position", "piece")
    )
    term = F.when(rule.is_term(F.col("piece")), F.col("piece"))
    period_sketches = tokens.groupBy(period).agg(
        F.count_if(F.col("position") == 0).alias("n_rows"),
        _distinct_sketch(term).alias("sketch"),
    )
    window = Window.orderBy(period).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return period_sketches.select(
        period,
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("approx_terms"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window)).alias(
            "approx_terms_so_far"
        ),
    )


def _merge_bucket() -> Column:
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("_lane")


def _distinct_sketch(value: Column | str) -> Column:
    """Build an HLL sketch, hashing values first because the sketch would skip empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), _HLL_LOG2_REGISTERS
    )
