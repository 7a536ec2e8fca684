"""A toxicity classifier regularised to reduce identity-term bias.

The model is a logistic regression on binary word and stem features. Weights are non-negative, so
adding benign text cannot mask toxic content. In every labelled sentence with an identity term, the
term is replaced by each term in its category and by a neutral word, and the squared change in the
logit is penalised (counterfactual logit pairing; Garg et al., 2019). This keeps identity terms
from gaining weight merely because they often appear in abusive text.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgecast.execution import broadcast_if_small, materialize, staged
from pledgecast.llm.documents import doc_id, make_text_udf, text
from pledgecast.llm.skew import bounded_sample

# Lowercase identity terms, grouped into categories whose terms are interchangeable in a sentence.
# Each category ends with a neutral word.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
        "local",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "people",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "transgender",
        "local",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
        "local",
    ),
    (
        "africans",
        "arabs",
        "asians",
        "europeans",
        "foreigners",
        "immigrants",
        "refugees",
        "people",
    ),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young", "local"),
    ("boy", "girl", "man", "woman", "person"),
    ("boys", "girls", "men", "women", "people"),
)

_WORD = re.compile(r"\w+")
_SENTENCE_END = re.compile(r"[.!?\n]")
_LONGEST_STEM, _SHORTEST_STEM = 8, 3
_MAX_SWEEPS = 60
_MAX_STEP = 2.0
_CONVERGED_STEP = 0.01


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the classifier.

    Training uses at most ``max_examples`` labelled documents, sampled by ID hash. A feature is
    selected if it occurs in at least two toxic texts and is over ``min_lift`` times as frequent in
    toxic texts as in others. Its elastic-net penalty is ``shrinkage`` divided by the G statistic
    of that difference. ``pairing`` weights the counterfactual penalty; zero disables it.
    ``max_features`` is only a memory limit: exceeding it fails training instead of truncating.
    """

    max_examples: int = 50_000
    max_features: int = 500_000
    min_lift: float = 3.0
    shrinkage: float = 2.0
    pairing: float = 1.0
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the intercept and the weights of features that predict toxicity."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self, content: str) -> float:
        """Return the probability that a text is toxic."""
        prefixes = self._beginnings
        candidate_words = {
            word for word in _words(content) if word[:_SHORTEST_STEM] in prefixes
        }
        active_features = self.weights.keys() & features(candidate_words)
        return float(
            _sigmoid(self.intercept + math.fsum(map(self.weights.get, active_features)))
        )

    @cached_property
    def _beginnings(self) -> set[str]:
        return {feature[:_SHORTEST_STEM] for feature in self.weights}


def features(words: set[str]) -> set[str]:
    """Return the words and their prefix stems, so that inflected forms share features."""
    feature_set, stems = set(words), words
    for length in range(_LONGEST_STEM, _SHORTEST_STEM - 1, -1):
        stems = {stem[:length] for stem in stems}
        feature_set |= stems
    return feature_set


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> ToxicityModel:
    """Train on the full text of the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Other labels, including nulls, are ignored, and examples are deduplicated by text and label.
    If either class is missing, the model has no weights and gives every text the same score,
    which is below 0.5 unless the examples were toxic.
    """
    valid_df = labels.select(doc_id(), F.col("toxic").cast("int")).where(
        F.col("toxic").isin(0, 1)
    )
    sample = materialize(bounded_sample(valid_df, "doc_id", settings.max_examples))
    labelled_df = (
        documents.select(doc_id(), text().alias("text"))
        .join(broadcast_if_small(sample), "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    with staged(labelled_df) as examples:
        g_stats = _select_features(examples, settings)
        data = _encode(examples, list(g_stats), settings.identity_terms)
    penalties = settings.shrinkage / np.array(list(g_stats.values()))
    intercept, weights = _minimise(data, penalties, settings.pairing)
    return ToxicityModel(
        intercept, {name: w for name, w in zip(g_stats, weights.tolist()) if w}
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 based only on its full text.

    Null and empty texts get the model's minimum score. Rows are scored independently, so duplicate
    rows and null IDs are preserved. Other columns are ignored.
    """
    return documents.select(doc_id(), _score(model).alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns and avoiding a shuffle."""
    return documents.where(_score(model) < threshold)


def _score(model: ToxicityModel) -> Column:
    return make_text_udf(model.probability, "double")(text())


def _select_features(
    examples: DataFrame, settings: TrainingSettings
) -> dict[str, float]:
    """Return the G statistic of each feature associated with toxic texts, in descending order."""
    class_sizes = dict(examples.groupBy("toxic").count().collect())
    if len(class_sizes) < 2:
        return {}
    features_udf = make_text_udf(
        lambda content: list(features(_words(content))), "array<string>"
    )
    n_toxic = F.col("in_toxic")
    n_clean = F.col("in_clean")

    def log_likelihood(hits: Column, trials: int) -> Column:
        return sum(
            n * F.coalesce(F.log(n / trials), F.lit(0)) for n in (hits, trials - hits)
        )

    per_class_ll = log_likelihood(n_toxic, class_sizes[1]) + log_likelihood(
        n_clean, class_sizes[0]
    )
    pooled_ll = log_likelihood(n_toxic + n_clean, class_sizes[0] + class_sizes[1])
    selected = (
        examples.select("toxic", F.explode_outer(features_udf("text")).alias("feature"))
        .groupBy("feature")
        .agg(
            F.sum("toxic").alias("in_toxic"),
            F.sum(1 - F.col("toxic")).alias("in_clean"),
        )
        .where(F.isnotnull("feature") & (n_toxic > 1))
        .where(n_toxic / class_sizes[1] > settings.min_lift * n_clean / class_sizes[0])
        .select("feature", (2 * (per_class_ll - pooled_ll)).alias("evidence"))
        .orderBy(F.desc("evidence"), "feature")
        .limit(settings.max_features + 1)
        .collect()
    )
    if len(selected) > settings.max_features:
        raise ValueError(
            f"over {settings.max_features} features go with toxic texts; raise max_features"
        )
    return dict(selected)


class _Observations(NamedTuple):
    """A sparse COO matrix with row labels and weights. Counterfactual deltas have the label -1."""

    labels: np.ndarray
    counts: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def _encode(
    examples: DataFrame,
    vocabulary: list[str],
    identity_terms: tuple[tuple[str, ...], ...],
) -> _Observations:
    """Encode the examples and their counterfactuals as distinct, weighted rows of feature IDs."""
    feature_ids = {name: feature_id for feature_id, name in enumerate(vocabulary, 1)}
    identities = {term for category in identity_terms for term in category[:-1]}

    def to_ids(feature_set: set[str], sign: int = 1) -> list[int]:
        return sorted(
            sign * feature_ids[name] for name in feature_ids.keys() & feature_set
        )

    def encode_text(content: str) -> list[tuple[bool, list[int], float]]:
        words = _words(content)
        swaps = (
            _counterfactual_swaps(content, identity_terms) if words & identities else ()
        )
        deltas = [
            (True, to_ids(added) + to_ids(removed, -1), w)
            for added, removed, w in swaps
        ]
        return [(False, to_ids(features(words)), 1.0), *deltas]

    encode_udf = make_text_udf(
        encode_text, "array<struct<swap: boolean, signed: array<int>, share: double>>"
    )
    table = (
        examples.select("toxic", F.inline_outer(encode_udf("text")))
        .groupBy(
            F.when(F.col("swap"), -1).otherwise(F.col("toxic")).alias("label"), "signed"
        )
        .agg(F.round(F.sum("share"), 6).alias("count"))
        .orderBy("label", "signed")
        .toArrow()
    )
    signed_ids = pc.list_flatten(table["signed"]).to_numpy()
    rows = pc.list_parent_indices(table["signed"].combine_chunks()).to_numpy()
    labels = table["label"].to_numpy()
    counts = table["count"].to_numpy()
    return _Observations(
        labels, counts, rows, np.abs(signed_ids) - 1, np.sign(signed_ids)
    )


def _counterfactual_swaps(
    content: str, identity_terms: tuple[tuple[str, ...], ...]
) -> Iterator[tuple[set[str], set[str], float]]:
    """Yield the added features, removed features and weight of each term swap in each sentence."""
    for words in map(_words, _SENTENCE_END.split(content)):
        for category in identity_terms:
            for term in words.intersection(category[:-1]):
                before = features(words)
                without_term = features(words - {term})
                for replacement in category:
                    after = without_term | features({replacement})
                    yield after - before, before - after, 1 / len(category)


def _minimise(
    data: _Observations, penalties: np.ndarray, pairing: float
) -> tuple[float, np.ndarray]:
    """Minimise log loss plus counterfactual and elastic-net terms by Newton coordinate descent."""
    is_example = data.labels >= 0
    margins = np.zeros(len(is_example))

    def compute_derivatives(rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        probs = _sigmoid(margins[rows])
        example_mask = is_example[rows]
        gradients = np.where(
            example_mask, probs - data.labels[rows], 2 * pairing * margins[rows]
        )
        return gradients, np.where(example_mask, probs * (1 - probs), 2 * pairing)

    def sum_derivatives(
        rows: np.ndarray, values: np.ndarray | int
    ) -> tuple[float, float]:
        (gradients, hessians), counts = compute_derivatives(rows), data.counts[rows]
        return counts @ (gradients * values), counts @ hessians + 1e-9

    def get_active_set(weights: np.ndarray) -> np.ndarray:
        """Return the columns that the L1 penalty does not currently hold at zero."""
        gradients = (data.counts * compute_derivatives(slice(None))[0])[
            data.rows
        ] * data.values
        neg_gradients = -np.bincount(data.columns, gradients, len(penalties))
        return np.flatnonzero((weights > 0) | (neg_gradients > penalties))

    order = np.argsort(data.columns, kind="stable")
    column_entries = np.split(
        order, np.searchsorted(data.columns[order], range(1, len(penalties)))
    )
    example_rows = np.flatnonzero(is_example)
    intercept, weights = 0.0, np.zeros(len(penalties))
    for _ in range(_MAX_SWEEPS):
        # A pseudo-observation with label 0.1 keeps the intercept finite if a class is missing.
        gradient, hessian = sum_derivatives(example_rows, 1)
        step = -(gradient + _sigmoid(intercept) - 0.1) / (hessian + 0.25)
        steps = [float(np.clip(step, -_MAX_STEP, _MAX_STEP))]
        intercept += steps[0]
        margins[example_rows] += steps[0]
        for column in get_active_set(weights):
            penalty = penalties[column]
            rows, values = (
                data.rows[column_entries[column]],
                data.values[column_entries[column]],
            )
            gradient, hessian = sum_derivatives(rows, values)
            newton_step = -(gradient + penalty * (1 + weights[column])) / (
                hessian + penalty
            )
            step = max(-weights[column], -_MAX_STEP / 2, min(newton_step, _MAX_STEP))
            weights[column] += step
            margins[rows] += step * values
            steps.append(step)
        if max(map(abs, steps)) < _CONVERGED_STEP:
            break
    return intercept, weights


def _words(content: str) -> set[str]:
    return set(_WORD.findall(content.lower()))


def _sigmoid(margin):
    return np.exp(-np.logaddexp(0, -margin))
