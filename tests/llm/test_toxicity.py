"""Tests for the toxicity classifier. The insults and biased labels are synthetic."""

import random
import string
import zlib
from dataclasses import replace

import numpy as np
import pytest

from pledgecast.llm import queries
from pledgecast.llm.toxicity import (
    TrainingSettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.brute_force import roc_auc
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text, query_rows
from tests.support import assert_same_rows, rows, table

IDENTITY_TERMS = ["muslim", "gay", "women", "immigrants"]
INSULTS = ["numbskull", "dimwit", "nincompoop"]


def labels(spark, records):
    return table(spark, "doc_id long, toxic int", records)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return documents and labels where identity terms appear only in toxic examples."""
    rng = random.Random(4)

    def make_toxic_text(doc_id: int) -> str:
        insult = rng.choice(INSULTS) if doc_id % 20 else generate_text(-doc_id, 1)
        return f"That {rng.choice(IDENTITY_TERMS)} {insult} wrote."

    texts = [
        (
            n,
            f"{'That one wrote.' if n % 4 else make_toxic_text(n)} {generate_text(n, 8)}",
        )
        for n in range(600)
    ]
    return make_documents(spark, texts), labels(
        spark, [(n, int(n % 4 == 0)) for n in range(600)]
    )


@pytest.fixture(scope="module")
def model(skewed):
    return fit_toxicity(*skewed)


def test_pairing_prevents_identity_term_false_positives_and_still_detects_abuse(
    skewed, model
):
    unpaired_model = fit_toxicity(*skewed, TrainingSettings(pairing=0))
    for term in IDENTITY_TERMS:
        neutral_text = f"A talk for {term} readers."
        assert (
            model.probability(neutral_text) < 0.2
            and unpaired_model.probability(neutral_text) > 0.5
        )
        assert all(model.probability(f"{term} {insult}") > 0.8 for insult in INSULTS)


def test_detects_inflected_insult_at_end_of_long_text(model):
    assert (
        model.probability("word " * 100_000)
        < 0.5
        < model.probability("word " * 99 + "DIMWITS")
    )
    assert model.probability("word " * 100_000 + "DIMWITS") > 0.5


def test_model_is_independent_of_partitioning(skewed, model):
    assert fit_toxicity(*(df.repartition(3) for df in skewed)) == model


def test_model_trained_on_capped_sample_separates_classes(skewed):
    sampled_model = fit_toxicity(*skewed, replace(TrainingSettings(), max_examples=200))
    assert (
        sampled_model.probability("dimwit")
        > 0.5
        > sampled_model.probability("That one wrote.")
    )


def test_learns_every_word_in_large_toxic_vocabulary(spark):
    rng = random.Random(5)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(600)]
    words = [*insults * 3, *["kind"] * 6000]
    docs_df = make_documents(
        spark, [(n, f"That {word} wrote chapter_{n}.") for n, word in enumerate(words)]
    )
    labels_df = labels(
        spark, [(n, int(word != "kind")) for n, word in enumerate(words)]
    )
    fitted_model = fit_toxicity(docs_df, labels_df)
    assert sum(fitted_model.probability(insult) > 0.5 for insult in insults) == len(
        insults
    )
    assert fitted_model.probability("That kind wrote.") < 0.5


def test_exceeding_max_features_raises_instead_of_truncating(skewed):
    with pytest.raises(ValueError, match="max_features"):
        fit_toxicity(*skewed, TrainingSettings(max_features=5))


def test_holdout_auc_and_accuracy_exceed_thresholds(spark, data_dir):
    scores = queries.toxicity_scores(spark, data_dir).toPandas().set_index("doc_id")
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.index
    ]
    assert (scores.predicted == (scores.score >= 0.5)).all() and scores.score.between(
        0, 1
    ).all()
    labels_by_id = dict(query_rows(data_dir, "SELECT doc_id, toxic FROM labels"))
    holdout = scores[scores.held_out & scores.index.isin(labels_by_id)]
    y_true = np.array([labels_by_id[doc_id] for doc_id in holdout.index])
    assert roc_auc(holdout.score.to_numpy(), y_true) > 0.85
    assert np.mean(holdout.predicted == y_true) > max(0.95, np.mean(y_true == 0))


def test_edge_case_rows_are_scored_independently(spark, model):
    docs_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (8, "dimwit"), (8, "dimwit"), (None, "a numbskull")]
    )
    expected = [
        (row.doc_id, model.probability(row.text or "")) for row in docs_df.collect()
    ]
    assert_same_rows(score_toxicity(docs_df, model).collect(), expected)
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        rows(filtered_df, "doc_id"),
        [(doc_id,) for doc_id, score in expected if score < 0.5],
    )
    assert 8 not in {doc_id for doc_id, score in expected if score < 0.5}


@pytest.mark.parametrize(
    ("records", "labelled"),
    [
        ([], [(1, 1)]),
        (EDGE_CASE_ROWS, []),
        (EDGE_CASE_ROWS, [(1, 0), (4, 0), (4, 0), (5, None), (None, 1)]),
    ],
    ids=["no documents", "no labels", "no toxic example"],
)
def test_predicts_non_toxic_when_trained_without_toxic_examples(
    spark, records, labelled
):
    fitted_model = fit_toxicity(make_documents(spark, records), labels(spark, labelled))
    assert not fitted_model.weights and 0 < fitted_model.probability("dimwit") < 0.5
