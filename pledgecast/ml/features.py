"""Campaign feature vectors: TF-IDF scores, then numeric features, then one-hot categories.

A single ``pyspark.ml`` stage replaces the usual pipeline of tokenizer, stop-word remover, count
vectorizer, IDF, indexer, encoder and assembler. That pipeline indexes equally frequent terms
non-deterministically, rejects the empty string as a category, tokenizes once per fitted stage,
and serializes metadata for every feature with every task.
"""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgecast.execution import run_in_parallel, cache_per_worker, staged
from pledgecast.functions.text import ASCII_SEPARATORS, ENGLISH_TERMS, TermRule
from pledgecast.ml.batches import SparseRows, flatten, split_ascii_words
from pledgecast.ml.persistence import TableBackedModel
from pledgecast.operators.cleaning import DEFAULT_RULES
from pledgecast.operators.terms import (
    ROW_TAG,
    VOCABULARY_SIZE,
    token_statistics,
    select_vocabulary,
    with_idf,
)
from pledgecast.schema import (
    CATEGORY_FEATURES,
    FEATURE_PREFIXES,
    NUMERIC_FEATURES,
    TEXT,
)

# The full model is broadcast to every executor. Exceeding a limit fails the fit; nothing is
# truncated.
MAX_CATEGORIES = 1_000_000
MAX_LAYOUT_BYTES = 256 * 1024 * 1024

_BROADCAST_TOO_LARGE_MESSAGE = (
    "the terms and codes are too large to broadcast; lower vocabSize"
)
_LAYOUT_SCHEMA = pa.schema(
    {"source": pa.string(), "value": pa.string(), "scale": pa.float64()}
)


class _FeatureParams(HasOutputCol):
    minDF = Param(
        Params._dummy(),
        "minDF",
        "documents that must hold a term",
        TypeConverters.toInt,
    )
    vocabSize = Param(
        Params._dummy(), "vocabSize", "most terms to keep", TypeConverters.toInt
    )
    separators = Param(
        Params._dummy(), "separators", "pattern between tokens", TypeConverters.toString
    )
    stopWords = Param(
        Params._dummy(), "stopWords", "tokens to ignore", TypeConverters.toListString
    )
    minTokenLength = Param(
        Params._dummy(),
        "minTokenLength",
        "shortest token to keep",
        TypeConverters.toInt,
    )
    numericCols = Param(
        Params._dummy(),
        "numericCols",
        "columns taken as they are",
        TypeConverters.toListString,
    )
    categoryCols = Param(
        Params._dummy(),
        "categoryCols",
        "columns to one-hot encode",
        TypeConverters.toListString,
    )
    cleaningRules = Param(
        Params._dummy(),
        "cleaningRules",
        "how the rows were cleaned",
        TypeConverters.toString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            minDF=1,
            vocabSize=VOCABULARY_SIZE,
            separators=ENGLISH_TERMS.separators,
            stopWords=list(ENGLISH_TERMS.stop_words),
            minTokenLength=ENGLISH_TERMS.min_length,
            numericCols=list(NUMERIC_FEATURES),
            categoryCols=list(CATEGORY_FEATURES),
            cleaningRules=DEFAULT_RULES.to_json(),
            outputCol="features",
        )

    @property
    def input_columns(self) -> list[str]:
        """The columns that this stage reads, in vector order."""
        return [
            TEXT,
            *self.getOrDefault("numericCols"),
            *self.getOrDefault("categoryCols"),
        ]

    @property
    def term_rule(self) -> TermRule:
        """The tokenization and token filtering settings of this stage."""
        get_param = self.getOrDefault
        return TermRule(
            get_param("separators"),
            tuple(get_param("stopWords")),
            get_param("minTokenLength"),
        )


class Featurizer(
    Estimator, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Learns the vocabulary, IDF weights and category indices from a clean table."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def fit_cut_offs(
        self, train_df: DataFrame, min_dfs: Sequence[int]
    ) -> dict[int, "FeatureModel"]:
        """Fit one model per ``minDF`` value in a single scan of ``train_df``."""
        [models] = self._fit_scopes(train_df, min_dfs)
        return models

    def fit_nested(
        self, train_df: DataFrame, inner: Column, min_dfs: Sequence[int]
    ) -> list[dict[int, "FeatureModel"]]:
        """Like ``fit_cut_offs``, for the rows matching ``inner`` and for all rows, in one scan."""
        return self._fit_scopes(train_df, min_dfs, inner)

    def _fit(self, dataset: DataFrame) -> "FeatureModel":
        min_df = self.getOrDefault("minDF")
        return self.fit_cut_offs(dataset, [min_df])[min_df]

    def _fit_scopes(
        self, train_df: DataFrame, min_dfs: Sequence[int], inner: Column | None = None
    ) -> list[dict[int, "FeatureModel"]]:
        """Fit models per scope, counting categories and rows as tagged tokens alongside terms."""
        rule = self.term_rule
        category_cols = self.getOrDefault("categoryCols")
        category_tokens = [
            F.concat(F.lit(f"{ROW_TAG}{name}="), name) for name in category_cols
        ]
        tokens = F.concat(rule.pieces(TEXT), F.array(F.lit(ROW_TAG), *category_tokens))
        is_tagged = F.col("term").startswith(ROW_TAG)
        token_stats = token_statistics(
            train_df, tokens, lambda token: is_tagged | rule.is_term(token), inner=inner
        )
        with staged(
            token_stats.where(is_tagged | (F.col("n_docs") >= min(min_dfs)))
        ) as counts:

            def fit_scope(prefix: str) -> dict[int, FeatureModel]:
                scope_stats = counts.selectExpr(
                    "term",
                    f"{prefix}occurrences AS occurrences",
                    f"{prefix}n_docs AS n_docs",
                ).where("n_docs > 0")
                return self._models(
                    scope_stats.where(~is_tagged), scope_stats.where(is_tagged), min_dfs
                )

            prefixes = [""] if inner is None else ["inner_", ""]
            return run_in_parallel(
                train_df.sparkSession,
                [partial(fit_scope, prefix) for prefix in prefixes],
            )

    def _models(
        self, term_stats: DataFrame, tag_stats: DataFrame, min_dfs: Sequence[int]
    ) -> dict[int, "FeatureModel"]:
        """Build one model per ``minDF`` value.

        A vocabulary not truncated by ``vocabSize`` is a superset of those for all higher
        thresholds, so it is filtered instead of recomputed.
        """
        n_rows, other_layouts = self._rows_and_other_features(tag_stats)
        models = {}
        terms = None
        vocab_size = self.getOrDefault("vocabSize")
        for min_df in sorted(set(min_dfs)):
            if terms is None or len(terms) == vocab_size:
                weights = with_idf(
                    select_vocabulary(term_stats, min_df, vocab_size), n_rows
                )
                terms = _collect_terms(weights.drop("occurrences")).sort_by(
                    "term_index"
                )
            terms = terms.filter(pc.greater_equal(terms["n_docs"], min_df))
            layout = pa.concat_tables(
                [_layout(TEXT, terms["term"], terms["idf"]), *other_layouts]
            )
            model = self._copyValues(FeatureModel(layout), {self.minDF: min_df})
            models[min_df] = model._set(numRows=n_rows)
        return models

    def _rows_and_other_features(
        self, tag_stats: DataFrame
    ) -> tuple[int, list[pa.Table]]:
        counts = _collect_terms(tag_stats.limit(MAX_CATEGORIES + 2))
        if len(counts) > MAX_CATEGORIES + 1:
            raise ValueError(
                f"the category columns hold more than {MAX_CATEGORIES} values"
            )
        tags = counts.sort_by([("n_docs", "descending"), ("term", "ascending")])["term"]
        layouts = [_layout(name, [None]) for name in self.getOrDefault("numericCols")]
        for name in self.getOrDefault("categoryCols"):
            prefix = f"{ROW_TAG}{name}="
            column_tags = tags.filter(pc.starts_with(tags, prefix))
            layouts.append(
                _layout(name, pc.utf8_slice_codeunits(column_tags, len(prefix)))
            )
        return (
            sum(counts.filter(pc.field("term") == ROW_TAG)["n_docs"].to_pylist()),
            layouts,
        )


class FeatureModel(Model, _FeatureParams, TableBackedModel):
    """Adds the feature vector to any clean table or stream, row by row and without a shuffle.

    Row i of ``table`` describes feature i: its ``source`` column, the term or category it
    represents (``value``) and its ``scale``. Unseen terms and categories are ignored; a null or
    NaN numeric value raises an error.
    """

    numRows = Param(
        Params._dummy(), "numRows", "rows learned from", TypeConverters.toInt
    )

    def __init__(self, table: pa.Table | None = None):
        super().__init__()
        self.table = table

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return self.getOrDefault("numRows")

    @property
    def n_features(self) -> int:
        """The length of the feature vector."""
        return len(self.table)

    @property
    def n_terms(self) -> int:
        """The size of the vocabulary."""
        return len(self.spans[TEXT])

    @property
    def vocabulary(self) -> pa.Array:
        """The vocabulary terms, which occupy the first feature indices."""
        return self.table["value"][: self.n_terms].combine_chunks()

    @property
    def spans(self) -> dict[str, range]:
        """The feature index range of each input column, in vector order."""
        spans, start = {}, 0
        for source in self.input_columns:
            width = pc.sum(pc.equal(self.table["source"], source), min_count=0).as_py()
            spans[source] = range(start, start + width)
            start += width
        return spans

    @property
    def names(self) -> pa.Array:
        """The name of each feature, such as ``term:album``, ``goal`` or ``country:GB``."""
        prefixes = [
            pa.repeat(FEATURE_PREFIXES.get(source, source), len(span))
            for source, span in self.spans.items()
        ]
        values = self.table["value"].combine_chunks()
        return pc.binary_join_element_wise(
            pa.concat_arrays(prefixes), values, ":", null_handling="skip"
        )

    def describe(self, spark: SparkSession, **columns: np.ndarray) -> DataFrame:
        """Return a DataFrame of ``feature``, ``feature_index`` and any per-feature ``columns``."""
        indices = np.arange(self.n_features, dtype=np.int32)
        return spark.createDataFrame(
            pa.table({"feature": self.names, "feature_index": indices, **columns})
        )

    def mask_in(self, other: "FeatureModel") -> np.ndarray | None:
        """Return a boolean mask that selects this model's features from ``other``.

        Returns None unless ``other`` contains them all, identically defined and in the same order.
        """
        mask = pc.is_in(other.names, self.names)
        is_subset = self.term_rule == other.term_rule and other.table.filter(
            mask
        ).equals(self.table)
        return mask.to_numpy(zero_copy_only=False) if is_subset else None

    def require_broadcastable(self) -> None:
        """Raise ``ValueError`` if the model is too large to broadcast."""
        if self.table.nbytes > MAX_LAYOUT_BYTES:
            raise ValueError(_BROADCAST_TOO_LARGE_MESSAGE)

    def vector(self, spark: SparkSession) -> Column:
        """Return a column expression that computes the feature vector from a clean table."""
        self.require_broadcastable()
        size, rule = self.n_features, self.term_rule
        get_lookups = cache_per_worker(
            spark, _build_lookups, self.table.drop_columns("source"), self.spans
        )
        # Transferring raw text to Python workers is much cheaper than transferring token arrays.
        tokenize_in_udf = rule.separators == ASCII_SEPARATORS

        def encode(texts: pa.Array, *other_columns: pa.Array) -> pa.Array:
            index_maps, scales = get_lookups()
            columns = (
                split_ascii_words(texts) if tokenize_in_udf else texts,
                *other_columns,
            )
            entries = [
                _encode_column(source, column, index_map)
                for (source, index_map), column in zip(
                    index_maps.items(), columns, strict=True
                )
            ]
            return (
                SparseRows.from_entries(len(texts), entries)
                .scaled(scales)
                .to_vectors(size)
            )

        return F.arrow_udf(encode, VectorUDT())(
            F.lower(TEXT) if tokenize_in_udf else rule.pieces(TEXT),
            *[F.col(name).cast("double") for name in self.getOrDefault("numericCols")],
            *[F.col(name).cast("string") for name in self.getOrDefault("categoryCols")],
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_col = self.getOutputCol()
        metadata = {"ml_attr": {"num_attrs": self.n_features}}
        vector = self.vector(dataset.sparkSession).alias(output_col, metadata=metadata)
        return dataset.drop(output_col).select("*", vector)


def _layout(source: str, values: Sequence, scales: Sequence | None = None) -> pa.Table:
    scales = np.ones(len(values)) if scales is None else scales
    return pa.table(
        [pa.repeat(source, len(values)), values, scales], schema=_LAYOUT_SCHEMA
    )


def _collect_terms(terms_df: DataFrame) -> pa.Table:
    """Collect a DataFrame with a bounded row count as an Arrow table.

    If the terms exceed ``MAX_LAYOUT_BYTES`` in total, raise without sending them to the driver.
    """
    within_limit = (
        F.sum(F.octet_length("term")).over(Window.partitionBy()) <= MAX_LAYOUT_BYTES
    )
    table = terms_df.withColumn("term", F.when(within_limit, F.col("term"))).toArrow()
    if table["term"].null_count:
        raise ValueError(_BROADCAST_TOO_LARGE_MESSAGE)
    return table


def _build_lookups(
    layout: pa.Table, spans: Mapping[str, range]
) -> tuple[dict[str, dict], np.ndarray]:
    """Return a value-to-index map for each input column, and the scale of every feature."""
    values = layout["value"].to_numpy()
    index_maps = {
        source: dict(zip(values[span.start :], span)) for source, span in spans.items()
    }
    return index_maps, layout["scale"].to_numpy()


def _encode_column(
    source: str, column: pa.Array, index_map: Mapping[str | None, int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode one input column as sparse ``(rows, indices, values)`` entries."""
    rows = np.arange(len(column))
    if pa.types.is_floating(column.type):
        values = column.to_numpy(zero_copy_only=False)
        if not np.isfinite(values).all():
            raise ValueError(
                f"{source} holds a null, NaN or infinite value; fill it first"
            )
        return rows, np.full(len(rows), index_map[None]), values
    if pa.types.is_list(column.type):
        rows, column = flatten(column)
    encoded = column.dictionary_encode(null_encoding="encode")
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    indices = np.fromiter(map(index_map.get, distinct, repeat(-1)), np.int64)[
        encoded.indices
    ]
    is_known = indices >= 0
    return rows[is_known], indices[is_known], np.ones(is_known.sum())
