"""Tag each document with its most distinctive terms, ranked by TF-IDF."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgecast.ml.batches import SparseRows, nest
from pledgecast.ml.features import FeatureModel

# Round scores to this many decimals when ranking, so floating-point noise does not break ties.
_DECIMALS = 9


def top_terms_per_document(
    documents: DataFrame, features: FeatureModel, keep: Sequence[str], k: int = 5
) -> DataFrame:
    """Return the top ``k`` terms by TF-IDF for each row, breaking ties alphabetically.

    Terms are selected directly from each row's vector. A window over exploded scores would need a
    unique row ID and would shuffle roughly as many bytes as the input text.
    """
    spark = documents.sparkSession
    vector = features.vector(spark)
    vocabulary = features.vocabulary
    vocab_broadcast = spark.sparkContext.broadcast(
        (vocabulary, pc.rank(vocabulary).to_numpy())
    )

    def select_top_terms(vectors: pa.Array) -> pa.Array:
        terms, alphabetical_rank = vocab_broadcast.value
        batch = SparseRows.from_vectors(vectors)
        scores = batch.where(batch.indices < len(terms))
        order = np.lexsort(
            (
                alphabetical_rank[scores.indices],
                -scores.values.round(_DECIMALS),
                scores.rows,
            )
        )
        top_k = order[scores.positions() < k]
        fields = [terms.take(scores.indices[top_k]), scores.values[top_k]]
        tags = pa.StructArray.from_arrays(fields, ["term", "tfidf"])
        return nest(scores.n_rows, scores.rows[top_k], tags)

    tags = F.arrow_udf(select_top_terms, "array<struct<term: string, tfidf: double>>")(
        vector
    )
    ranked_tags = documents.select(*keep, F.posexplode(tags).alias("position", "tag"))
    return ranked_tags.select(*keep, (F.col("position") + 1).alias("place"), "tag.*")
