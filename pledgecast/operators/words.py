"""Exact frequencies of space-separated words in a table of lines."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.functions.text import (
    count_trailing_empty_words,
    split_words,
    split_words_trimmed,
)
from pledgecast.operators.ranking import frequency_order, top_rows, top_rows_per_group

# Number of top words to report for each word count variant.
REPORT_SIZES = MappingProxyType(
    {"all": 10, "all_folded": 10, "trimmed": 20, "trimmed_folded": 10}
)


def count_words(
    lines: DataFrame,
    column: str = "line",
    *,
    trimmed: bool = False,
    by: Sequence[str] = ()
) -> DataFrame:
    """Count words case-sensitively. ``trimmed`` ignores each line's trailing empty tokens."""
    split_fn = split_words_trimmed if trimmed else split_words
    words = lines.select(*by, F.explode(split_fn(F.col(column))).alias("word"))
    return words.groupBy(*by, "word").agg(F.count("*").alias("occurrences"))


def count_lowercase_words(
    lines: DataFrame, column: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """Count lowercased words with a single shuffle."""
    return count_words(lines.withColumn(column, F.lower(column)), column, by=by)


def merge_case_variants(counts: DataFrame) -> DataFrame:
    """Aggregate word counts case-insensitively and count each word's case variants."""
    return counts.groupBy(F.lower("word").alias("word")).agg(
        F.sum("occurrences").alias("occurrences"), F.count("*").alias("n_spellings")
    )


def top_words(counts: DataFrame, k: int = 10, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``k`` most frequent words in a frequency table, overall or per group."""
    order = frequency_order("occurrences", "word")
    return (
        top_rows_per_group(counts, by, order, k) if by else top_rows(counts, order, k)
    )


def word_report(
    lines: DataFrame, column: str = "line", sizes: Mapping[str, int] = REPORT_SIZES
) -> DataFrame:
    """Return the top words with and without trimming and case folding, in a single scan.

    Trimming only removes trailing empty tokens, so their count is attached to each line's last
    token and subtracted from the total. Case folding runs on the aggregated counts, not the text.
    """
    line, word = F.col(column), F.col("word")
    tokenized = lines.select(
        split_words(line).alias("words"),
        count_trailing_empty_words(line).alias("n_trailing"),
    )
    words = tokenized.select(
        "n_trailing",
        (F.size("words") - 1).alias("last"),
        F.posexplode_outer("words").alias("position", "word"),
    )
    n_trailing = F.when(
        F.col("position") == F.col("last"), F.col("n_trailing")
    ).otherwise(0)
    counts = words.groupBy("word").agg(
        F.count(word).alias("all"), (F.count(word) - F.sum(n_trailing)).alias("trimmed")
    )

    case_variants = F.stack(F.lit(2), F.lit(""), word, F.lit("_folded"), F.lower(word))
    variant_counts = (
        counts.select(case_variants.alias("suffix", "word"), "all", "trimmed")
        .groupBy("suffix", "word")
        .agg(F.sum("all").alias("all"), F.sum("trimmed").alias("trimmed"))
        .unpivot(["suffix", "word"], ["all", "trimmed"], "split", "occurrences")
        .where(F.col("occurrences") > 0)
        .select(F.concat("split", "suffix").alias("variant"), "word", "occurrences")
    )
    limit_by_variant = F.create_map(
        *[F.lit(item) for entry in sizes.items() for item in entry]
    )
    ranked = top_words(variant_counts, max(sizes.values()), by=["variant"])
    return ranked.where(F.col("place") <= limit_by_variant[F.col("variant")])
