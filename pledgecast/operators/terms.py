"""Term statistics, vocabularies and TF-IDF as plain DataFrames.

Each input row is one document, even if its key is duplicated. Per-document values are computed
within the row, so documents need no identifier. Documents are shuffled only to rank terms in small
groups, where the text is smaller than the term counts.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import broadcast_if_small, colocate_small_groups, materialize
from pledgecast.functions.text import ENGLISH_TERMS, TermRule
from pledgecast.operators.outcomes import success_rates
from pledgecast.operators.ranking import (
    frequency_order,
    number_rows,
    top_rows_per_group,
)
from pledgecast.schema import LABEL, TEXT

VOCABULARY_SIZE = 262_144

# Sentinel token appended to each document so that documents and terms are counted in one pass. It
# is uppercase, so it cannot collide with a token from lowercased text.
ROW_TAG = "ROW "


def explode_tokens(
    documents: DataFrame, keep: Sequence[str], rule: TermRule = ENGLISH_TERMS
) -> DataFrame:
    """Return one row per token, with its 0-based position in the text."""
    return documents.select(
        *keep, F.posexplode(rule.tokens(TEXT)).alias("token_no", "token")
    )


def explode_terms(
    documents: DataFrame, keep: Sequence[str], rule: TermRule = ENGLISH_TERMS
) -> DataFrame:
    """Return one row per term, with its 0-based position after stop word removal."""
    return documents.select(
        *keep, F.posexplode(rule.terms(TEXT)).alias("term_no", "term")
    )


def distinct_terms(
    documents: DataFrame, keep: Sequence[str] = (), rule: TermRule = ENGLISH_TERMS
) -> DataFrame:
    """Return one row per distinct term in each document."""
    tokens = F.explode(F.array_distinct(rule.pieces(TEXT))).alias("term")
    return documents.select(*keep, tokens).where(rule.is_term(F.col("term")))


def token_statistics(
    documents: DataFrame,
    tokens: Column,
    token_filter: Callable[[Column], Column],
    by: Sequence[str] = (),
    inner: Column | None = None,
) -> DataFrame:
    """Compute ``term_statistics`` for the elements of ``tokens`` that pass ``token_filter``.

    Each document emits all its tokens, for the occurrence count, followed by its distinct tokens,
    for the document frequency. If an ``inner`` condition is given, matching documents are also
    counted separately in ``inner_occurrences`` and ``inner_n_docs``.
    """
    scopes = (
        {"": F.lit(True)}
        if inner is None
        else {"": F.lit(True), "inner_": F.col("is_inner")}
    )
    exploded = documents.select(
        *by, F.lit(inner).alias("is_inner"), tokens.alias("pieces")
    ).select(
        *by,
        "is_inner",
        F.size("pieces").alias("n_pieces"),
        F.posexplode(F.concat("pieces", F.array_distinct("pieces"))).alias(
            "position", "term"
        ),
    )
    is_occurrence = F.col("position") < F.col("n_pieces")
    count_aggs = [
        F.count_if(scope & condition).alias(prefix + name)
        for prefix, scope in scopes.items()
        for name, condition in (
            ("occurrences", is_occurrence),
            ("n_docs", ~is_occurrence),
        )
    ]
    return (
        exploded.where(token_filter(F.col("term")))
        .groupBy(*by, "term")
        .agg(*count_aggs)
    )


def term_statistics(
    documents: DataFrame, rule: TermRule = ENGLISH_TERMS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each term's ``occurrences`` and document frequency in one shuffle."""
    return token_statistics(documents, rule.pieces(TEXT), rule.is_term, by)


def select_vocabulary(
    statistics: DataFrame,
    min_df: int = 1,
    size: int = VOCABULARY_SIZE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Select and index the ``size`` most frequent terms found in at least ``min_df`` documents.

    Ties are broken by term, so ``term_index`` does not depend on partitioning. ``statistics``
    is read more than once and should be materialized.
    """
    frequent = statistics.where(F.col("n_docs") >= min_df)
    order = frequency_order("occurrences", "term")
    numbered = number_rows(
        frequent, by, order, "term_index", limit=size, frequency="occurrences"
    )
    return numbered.select(*by, "term", "term_index", "occurrences", "n_docs")


def fit_vocabulary(
    documents: DataFrame,
    rule: TermRule = ENGLISH_TERMS,
    min_df: int = 1,
    size: int = VOCABULARY_SIZE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Fit a global vocabulary, or one per group if ``by`` is given."""
    return select_vocabulary(
        materialize(term_statistics(documents, rule, by)), min_df, size, by
    )


def with_idf(terms: DataFrame, n_documents: Column | int) -> DataFrame:
    """Add the smoothed inverse document frequency, which is 0 for a term in every document."""
    return terms.withColumn("idf", F.log((n_documents + 1) / (F.col("n_docs") + 1)))


def fit_idf(
    documents: DataFrame,
    rule: TermRule = ENGLISH_TERMS,
    min_df: int = 1,
    size: int = VOCABULARY_SIZE,
) -> DataFrame:
    """Fit a vocabulary and its IDF weights in one scan."""
    is_tag = F.col("term") == ROW_TAG
    tokens = F.array_append(rule.pieces(TEXT), ROW_TAG)
    counts = materialize(
        token_statistics(documents, tokens, lambda t: is_tag | rule.is_term(t))
    )
    n_documents = counts.where(is_tag).agg(F.sum("n_docs")).scalar()
    return with_idf(select_vocabulary(counts.where(~is_tag), min_df, size), n_documents)


def count_terms(
    documents: DataFrame,
    vocabulary: DataFrame,
    keep: Sequence[str],
    rule: TermRule = ENGLISH_TERMS,
) -> DataFrame:
    """Count ``occurrences`` per document and in-vocabulary term, joined to its vocabulary entry."""
    term_lookup = broadcast_if_small(
        materialize(vocabulary.drop("occurrences", "n_docs"))
    )
    token_counts = with_token_counts(documents, keep, rule)
    return token_counts.select(*keep, F.inline_outer("piece_counts")).join(
        term_lookup, "term"
    )


def tfidf(
    documents: DataFrame,
    weights: DataFrame,
    keep: Sequence[str],
    rule: TermRule = ENGLISH_TERMS,
) -> DataFrame:
    """Compute each document's non-zero, unnormalised TF-IDF scores using ``fit_idf`` weights."""
    counts = count_terms(
        documents, weights.where("idf > 0").select("term", "idf"), keep, rule
    )
    return counts.select(
        *keep, "term", (F.col("occurrences") * F.col("idf")).alias("tfidf")
    )


def top_terms_per_group(
    documents: DataFrame, by: Sequence[str], k: int = 5, rule: TermRule = ENGLISH_TERMS
) -> DataFrame:
    """Return the ``k`` most frequent terms in each group of documents.

    Small groups rarely repeat a term, so their text is shuffled once, then counted and ranked
    locally. Large groups are aggregated map-side, so only their counts are shuffled. ``documents``
    is read up to three times, so ``materialize`` it first if it is expensive to compute.
    """
    order = frequency_order("occurrences", "term")
    subsets = colocate_small_groups(documents, by, F.octet_length(TEXT))
    top_terms = [
        top_rows_per_group(term_statistics(df, rule, by), by, order, k)
        for df in subsets
    ]
    return reduce(lambda left, right: left.unionByName(right), top_terms)


def term_success_rates(
    campaigns: DataFrame, min_df: int, rule: TermRule = ENGLISH_TERMS
) -> DataFrame:
    """Compute the campaign success rate per frequent term and its lift over the overall rate."""
    is_tag = F.col("term") == ROW_TAG
    tokens = F.explode(F.array_append(F.array_distinct(rule.pieces(TEXT)), ROW_TAG))
    terms = campaigns.select(LABEL, tokens.alias("term")).where(
        is_tag | rule.is_term(F.col("term"))
    )
    rates = materialize(success_rates(terms, "term").where(F.col("n_rows") >= min_df))
    overall_rate = rates.where(is_tag).agg(F.max("success_rate")).scalar()
    return rates.where(~is_tag).withColumn(
        "lift", F.try_divide("success_rate", overall_rate)
    )


def find_unseen_terms(
    documents: DataFrame, vocabulary: DataFrame, rule: TermRule = ENGLISH_TERMS
) -> DataFrame:
    """Return out-of-vocabulary terms with their document frequency."""
    counts = (
        distinct_terms(documents, rule=rule)
        .groupBy("term")
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.join(vocabulary, "term", "left_anti")


def with_token_counts(
    documents: DataFrame, keep: Sequence[str], rule: TermRule
) -> DataFrame:
    """Run-length encode each row's sorted tokens into ``piece_counts`` (term, occurrences)."""
    tokens = F.col("pieces")
    run_starts = F.col("starts")

    def is_run_start(position: Column) -> Column:
        return ~F.equal_null(F.get(tokens, position), F.get(tokens, position - 1))

    def encode_run(start: Column, run_index: Column) -> Column:
        end = F.coalesce(F.get(run_starts, run_index + 1), F.size(tokens))
        length = (end - start).cast("bigint")
        return F.struct(F.get(tokens, start).alias("term"), length.alias("occurrences"))

    return (
        documents.select(*keep, F.sort_array(rule.pieces(TEXT)).alias("pieces"))
        .withColumn(
            "starts", F.filter(F.sequence(F.lit(0), F.size(tokens) - 1), is_run_start)
        )
        .select(*keep, F.transform(run_starts, encode_run).alias("piece_counts"))
    )
