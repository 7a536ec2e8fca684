"""Queries that run each corpus operator on a full table, reporting results as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgecast.execution import repartition_for_cores
from pledgecast.llm import bpe
from pledgecast.llm.chat import format_conversations, decode_conversations
from pledgecast.llm.chat_audit import digest_conversations
from pledgecast.llm.credentials import find_credentials
from pledgecast.llm.documents import text_bytes
from pledgecast.llm.embedding_dedup import find_similar_vectors
from pledgecast.llm.exact_dedup import find_exact_duplicates
from pledgecast.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from pledgecast.llm.simhash import find_near_duplicates
from pledgecast.llm.skew import salted_left_join
from pledgecast.llm.suffix_dedup import remove_duplicate_substrings
from pledgecast.llm.suffix_index import SuffixSampler
from pledgecast.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from pledgecast.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls, url_path
from pledgecast.llm.vocabularies import tokenizer_file
from pledgecast.sources.files import read_parquet

SEQUENCE_TOKENS = 2048

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioned across all cores for text processing."""
    return repartition_for_cores(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep."""
    documents = read_documents(spark, data_dir)
    # The digest is shuffled with its row, and binary is half the size of hex.
    digest = F.unhex(_sha256(text_bytes())).alias("digest")
    return find_exact_duplicates(documents, carry=[digest]).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong credential match counts by kind and all reported spans."""

    def format_spans(parts: Column) -> Column:
        spans = F.transform(
            parts, lambda part: F.concat_ws(":", part.kind, part.start, part.end)
        )
        return F.array_join(spans, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter("parts", lambda part: part.kind == kind)).cast("long")

    return find_credentials(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            count_matches(kind).alias(f"n_{kind}")
            for kind in ("assign", "access", "hex")
        ],
        _sha256(format_spans(F.filter("parts", lambda part: ~part.weak))).alias(
            "base_sha256"
        ),
        format_spans(F.col("parts")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the 20% holdout's labels."""
    model = toxicity_model(spark, read_table(spark, data_dir, "documents"), data_dir)
    return score_toxicity(read_documents(spark, data_dir), model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a classifier on ``documents`` and the labels in ``data_dir`` that are not held out."""
    return fit_toxicity(
        documents, read_table(spark, data_dir, "labels").where(~_is_held_out())
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its group at Hamming distance <= 3."""
    groups = find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and training targets decoded from their tokens."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return digest_conversations(
        decode_conversations(format_conversations(turns, ranks), ranks)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a kept-text digest."""
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
    )
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), SuffixSampler(window_bytes=50)
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        _sha256(F.col("kept")).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return bpe.encode(read_documents(spark, data_dir), ranks, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Tokenise and pack ``documents``, replacing each piece's token ids with a checksum."""
    pieces = (
        _tokenize_documents(documents)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def training_sequences(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` into sequences of token ids that are ready for training."""
    return assemble_sequences(
        pack_pieces(_tokenize_documents(documents), SEQUENCE_TOKENS)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its path template.

    The last number in a path is the page's document id. A page is bad if that document is labelled
    toxic or low quality, and unlabelled if the document has no label.
    """
    reversed_doc_id = F.regexp_extract(F.reverse(url_path(F.col("url"))), "[0-9]+", 0)
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", F.reverse(reversed_doc_id).try_cast("long").alias("doc_id")
    )
    is_bad = F.bool_or((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad)
    return classify_urls(
        salted_left_join(pages, labels, ["doc_id"], spread_by=["page_id"]), URL_RULES
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and group within its label, at cosine similarity >= 0.93."""
    return find_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def _tokenize_documents(documents: DataFrame) -> DataFrame:
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    return tokenize_into_pieces(
        repartition_for_cores(documents),
        tokenizer_path,
        SEQUENCE_TOKENS,
        end_id=0,
        wordwise=True,
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
