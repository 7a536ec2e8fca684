"""Brute-force reference implementations of the model code, using dense NumPy arrays."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Sequence

import numpy as np

from pledgecast.functions.text import ENGLISH_STOP_WORDS
from pledgecast.schema import LABEL, NUMERIC_FEATURES

_STOP_WORDS = frozenset(ENGLISH_STOP_WORDS)


def split_bucket(seed: int, key: object) -> int:
    """Hash a key into a dataset split bucket from 0 to 99."""
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 100


def terms(text: str) -> list[str]:
    """Lowercase and tokenize the text, removing stop words."""
    return [
        token
        for token in re.findall("[a-z0-9_]+", text.lower())
        if token not in _STOP_WORDS
    ]


def labels(records: Sequence[dict]) -> np.ndarray:
    """Return the labels of cleaned records as an array."""
    return np.array([record[LABEL] for record in records])


class FeatureLayout:
    """Feature names and scaling factors fitted on cleaned records."""

    def __init__(self, records: Sequence[dict], min_df: int = 1):
        documents = [terms(record["text"]) for record in records]
        doc_freq = Counter(term for document in documents for term in set(document))
        ranked_terms = _sort_by_frequency(
            term for document in documents for term in document
        )
        self.scales = {
            f"term:{term}": math.log((len(records) + 1) / (doc_freq[term] + 1))
            for term in ranked_terms
            if doc_freq[term] >= min_df
        }
        self.n_terms = len(self.scales)
        self.scales |= dict.fromkeys(NUMERIC_FEATURES, 1.0)
        for field in ("country", "currency"):
            codes = _sort_by_frequency(record[f"{field}2"] for record in records)
            self.scales |= {f"{field}:{code}": 1.0 for code in codes}
        self.names = list(self.scales)

    def entries(self, record: dict) -> dict[str, float]:
        """Return a record's feature values by name, ignoring features outside the layout."""
        counts = Counter(f"term:{term}" for term in terms(record["text"]))
        counts.update({name: record[name] for name in NUMERIC_FEATURES})
        counts.update(
            [f"country:{record['country2']}", f"currency:{record['currency2']}"]
        )
        return {
            name: n * self.scales[name]
            for name, n in counts.items()
            if name in self.scales
        }

    def matrix(self, records: Sequence[dict]) -> np.ndarray:
        """Build a dense feature matrix with one row per record."""
        feature_index = {name: i for i, name in enumerate(self.names)}
        matrix = np.zeros((len(records), len(feature_index)))
        for row, record in zip(matrix, records, strict=True):
            for name, value in self.entries(record).items():
                row[feature_index[name]] = value
        return matrix


class ExactLogisticModel:
    """Exact L2-regularized logistic regression, fitted on cleaned records by Newton's method."""

    def __init__(self, records: Sequence[dict], min_df: int = 55, penalty: float = 0.1):
        self.features = FeatureLayout(records, min_df)
        matrix = self.features.matrix(records)
        y_true = labels(records)
        means = matrix.mean(axis=0)
        stds = matrix.std(axis=0, ddof=1)
        stds[stds == 0] = np.inf
        design = np.column_stack([(matrix - means) / stds, np.ones(len(matrix))])
        ridge = np.append(np.full(len(means), penalty), 0)

        def objective(params: np.ndarray) -> float:
            return log_loss(design @ params, y_true) + ridge @ params**2 / 2

        params = np.zeros(len(ridge))
        for _ in range(40):
            probs = sigmoid(design @ params)
            gradient = design.T @ (probs - y_true) / len(design) + ridge * params
            if np.abs(gradient).max() < 1e-11:
                break
            hessian = design.T * (probs * (1 - probs)) @ design / len(design)
            step = np.linalg.solve(hessian + np.diag(ridge), gradient)
            while objective(params - step) > objective(params):
                step /= 2
            params -= step
        self.objective = objective(params)
        self.weights = params[:-1] / stds
        self.intercept = params[-1] - self.weights @ means

    def probabilities(self, records: Sequence[dict]) -> np.ndarray:
        """Predict the probability of success for each record."""
        return sigmoid(self.features.matrix(records) @ self.weights + self.intercept)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def log_loss(margins: np.ndarray, y_true: np.ndarray) -> float:
    """Compute the mean log loss from margins."""
    return float(np.mean(np.logaddexp(0, margins) - y_true * margins))


def entropy(y_true: np.ndarray) -> float:
    """Compute the label entropy, i.e. the log loss of always predicting the success rate."""
    rate = y_true.mean()
    return -rate * math.log(rate) - (1 - rate) * math.log(1 - rate)


def roc_auc(scores: np.ndarray, y_true: np.ndarray) -> float:
    """Return the fraction of correctly ranked (positive, negative) pairs; ties count as half."""
    pair_signs = np.sign(scores[y_true == 1, None] - scores[None, y_true == 0])
    return float((pair_signs.mean() + 1) / 2)


def best_split_gain(matrix: np.ndarray, y_true: np.ndarray) -> float:
    """Return the largest row-weighted Gini impurity decrease over all features and thresholds."""

    def impurity(subset: np.ndarray) -> float:
        return 2 * subset.sum() * (len(subset) - subset.sum()) / len(subset)

    left_masks = [
        values <= threshold
        for values in matrix.T
        for threshold in np.unique(values)[:-1]
    ]
    split_impurities = [
        impurity(y_true[mask]) + impurity(y_true[~mask]) for mask in left_masks
    ]
    return impurity(y_true) - min(split_impurities, default=impurity(y_true))


def _sort_by_frequency(values) -> list[str]:
    counts = Counter(values)
    return sorted(counts, key=lambda value: (-counts[value], value))
