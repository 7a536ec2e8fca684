"""Tests for the corpus pipeline. All toxic text and credentials are synthetic."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pledgecast.execution import materialize
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import assert_same_rows, rows, table, with_task_failures

CLEAN_DOCS = [(doc_id, generate_text(doc_id)) for doc_id in range(100, 160)]
TOXIC_DOCS = [
    (doc_id, f"{generate_text(doc_id)} you dimwit") for doc_id in range(200, 220)
]
EXACT_DUPLICATES = [
    (300, generate_text("copied")),
    (301, generate_text("copied")),
    (302, generate_text("copied")),
]
NEAR_DUPLICATES = [
    (400, generate_text("near", 3000)),
    (401, generate_text("near", 3000) + " Thanks."),
]
LEAKED_CREDENTIAL_DOC = (500, f"{generate_text('leak')} password = hunter22")


def write_tables(spark, folder, records) -> str:
    labels = [
        *((doc_id, 0) for doc_id, _ in CLEAN_DOCS[:50]),
        *((doc_id, 1) for doc_id, _ in TOXIC_DOCS[:15]),
    ]
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    documents_df = make_documents(spark, records).withColumn(
        "n_chars", F.length("text")
    )
    documents_df.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    records = [
        *EDGE_CASE_ROWS,
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *EXACT_DUPLICATES,
        *NEAR_DUPLICATES,
        LEAKED_CREDENTIAL_DOC,
    ]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), records)


@pytest.fixture(scope="module")
def outputs(spark, folder):
    """Return the input and each stage's output. Every task reading a stage's input fails once."""
    dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialize(stage(spark, with_task_failures(dfs[-1]), folder)))
    return dfs


def test_each_stage_removes_only_expected_documents(outputs):
    ids = [{row.doc_id for row in df.select("doc_id").collect()} for df in outputs]
    removed_ids = [before - after for before, after in zip(ids, ids[1:])]
    assert removed_ids == [
        {doc_id for doc_id, _ in TOXIC_DOCS},
        {1, 300, 301},
        {3, 401},
        set(),
        set(),
    ]
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])


def test_redaction_changes_only_document_with_credentials(outputs):
    before, after = (set(rows(df, "doc_id", "text", "n_chars")) for df in outputs[3:5])
    expected_text = f"{generate_text('leak')} [REDACTED]"
    assert after - before == {(500, expected_text, len(expected_text))}


def test_task_retries_do_not_change_output(spark, folder, outputs):
    assert rows(corpus_pipeline.run(spark, folder)) == rows(outputs[-1])


def test_cli_writes_tokens_for_every_piece(spark, folder, outputs, tmp_path):
    corpus_pipeline.main([folder, f"{tmp_path}/sequences"])
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    pieces = [
        (doc_id, len(token_ids), zlib.crc32(token_ids))
        for row in sequences
        for doc_id, token_ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    ]
    assert_same_rows(
        outputs[-1].select("doc_id", "length", "ids_crc32").collect(), pieces
    )
    assert len(sequences) == outputs[-1].select("sequence_id").distinct().count()


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
