"""Shared helpers for reading document columns and filtering documents by operator results.

Rows are identified by the composite key of ``doc_id`` and ``text_hash``, so rows with a null or
duplicate id are still evaluated on their own text.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from pledgecast.execution import broadcast_if_small, materialize
from pledgecast.llm.arrays import release_memory, slice_by_weight

_SLICE_BYTES = 1 << 20


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text(column: str = "text") -> Column:
    """Return a text column with nulls as empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def text_bytes() -> Column:
    """Return the document text as raw bytes, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def text_hash() -> Column:
    """Return a hash of the text, used to distinguish rows with the same id."""
    return F.xxhash64(text_bytes()).alias("text_hash")


def make_text_udf(
    func: Callable,
    return_type: str,
    prefilter: str | None = None,
    otherwise: object = None,
) -> Callable[[Column], Column]:
    """Wrap a function of one non-null text in an Arrow UDF that processes batches in 1 MB slices.

    If ``prefilter``, an RE2 pattern, is given, Arrow first matches it against the whole batch.
    Texts that do not match return ``otherwise`` without calling ``func``.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            release_memory()
            matches = (
                pc.match_substring_regex(texts, prefilter).to_pylist()
                if prefilter
                else [True] * len(texts)
            )
            for row_slice in slice_by_weight(
                pc.binary_length(texts).to_numpy(), _SLICE_BYTES
            ):
                pairs = zip(texts[row_slice], matches[row_slice])
                yield pa.array(
                    [
                        func(value.as_py()) if is_match else otherwise
                        for value, is_match in pairs
                    ],
                    arrow_type,
                )

    return process_batches


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents that ``decisions`` marks as ``kept``, with all their columns.

    ``decisions`` has one row per input row. Kept rows are deduplicated. Only the keys of rows to
    remove are joined, so no text is shuffled as long as those keys are small enough to broadcast.
    """
    affected_keys = materialize(
        decisions.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
        .agg(F.bool_or("kept").alias("stays"), F.count("*").alias("n_rows"))
        .where(~F.col("stays") | (F.col("n_rows") > 1))
    )
    keyed_df = documents.select(doc_id(), text_hash(), F.struct("*").alias("row"))
    join_condition = F.col("doc_id").eqNullSafe(F.col("id")) & (
        F.col("text_hash") == F.col("hash")
    )
    unaffected_df = keyed_df.join(
        broadcast_if_small(affected_keys), join_condition, "left_anti"
    ).select("row.*")
    duplicate_keys = affected_keys.where("stays")
    if duplicate_keys.isEmpty():
        return unaffected_df
    deduplicated_df = (
        keyed_df.join(broadcast_if_small(duplicate_keys), join_condition, "left_semi")
        .groupBy("doc_id", "text_hash")
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    )
    return unaffected_df.union(deduplicated_df.select("row.*"))
