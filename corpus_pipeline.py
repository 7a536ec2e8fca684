"""Preprocess raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve the input schema. Each stage's output is materialized to shared storage, so losing an
executor never triggers recomputation of an earlier stage.

Every stage processes texts without truncation, evaluates rows with null or duplicate ids by their
own text, passes through extra columns of any name, and returns empty output for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pledgecast.execution import materialize, releasing_shuffles, repartition_for_cores
from pledgecast.llm.credentials import redact_credentials
from pledgecast.llm.exact_dedup import drop_exact_duplicates
from pledgecast.llm.queries import (
    pack_documents,
    read_table,
    toxicity_model,
    training_sequences,
)
from pledgecast.llm.simhash import drop_near_duplicates
from pledgecast.llm.toxicity import drop_toxic
from pledgecast.session import build_session
from pledgecast.sources.filesystem import require_absent


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``docs`` and the labels in ``sf_dir``.

    Null texts, empty texts and duplicate rows are kept. If no label is toxic, nothing is dropped.
    """
    return drop_toxic(repartition_for_cores(docs), toxicity_model(spark, docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the smallest id. Blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. All rows are kept, and null texts stay null."""
    return redact_credentials(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. Null or empty text yields only the end token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the chunk assignments."""
    return _apply_stages(spark, STAGES, sf_dir)


def sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``run``, but return one row per sequence, including its token ids."""
    return training_sequences(_apply_stages(spark, STAGES[:-1], sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the result as Parquet."""
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where to write the sequences")
    parser.add_argument(
        "--places-only",
        action="store_true",
        help="write where each piece goes, without its ids",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    require_absent(spark, args.output)
    (run if args.places_only else sequences)(spark, args.data).write.parquet(
        args.output
    )


def _apply_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Callable]], sf_dir: str
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage in stages:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main()
