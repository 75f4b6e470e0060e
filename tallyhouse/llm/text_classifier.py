"""Text quality classifier: logistic regression on language-agnostic, document-level features."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from tallyhouse.llm.arrays import RaggedArray, run_starts, iter_text_slices
from tallyhouse.llm.columns import utf8_bytes
from tallyhouse.llm.grouping import bounded_sample
from tallyhouse.llm.words import shingle_sets, word_hashes, word_spans

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    "\n",
    _PROSE_PUNCTUATION,
    "!?",
    set(string.punctuation) - set(_PROSE_PUNCTUATION + "!?"),
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in members for members in _BYTE_CLASSES] for byte in range(256)], float
)
_N_FEATURES = len(_BYTE_CLASSES) + 8

_KNOT_QUANTILES = (0.02, 0.1, 0.5, 0.9, 0.98)
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 30


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression with piecewise-linear feature effects that are constant outside the training range."""

    knots: np.ndarray
    weights: np.ndarray
    intercept: float
    base_log_odds: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 20_000,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "quality",
    ) -> TextClassifier:
        """Fit on a deterministic sample of at most ``max_examples`` ids labelled 1 (high quality) or 0 (low).

        Other labels, null ids and texts without words are ignored. Multiple labels for an id are averaged, and
        an id with multiple texts counts once. With fewer than two distinct labels, the log-likelihood ratio is 0.
        """
        label = col(label_column).cast("double")
        key = col(id_column).alias("id")
        valid_labels = (
            labels.where(label.isin(0, 1)).groupBy(key).agg(avg(label).alias("label"))
        )
        examples = (
            documents.select(key, utf8_bytes(text_column).alias("text"))
            .join(broadcast(bounded_sample(valid_labels, max_examples)), "id")
            .groupBy("id", "label")
            .agg(
                F.max(
                    arrow_udf(_extract_feature_batches, "array<double>")("text")
                ).alias("features")
            )
            .toArrow()
            .sort_by("id")
        )
        features = RaggedArray.from_lists(examples["features"]).values.reshape(
            -1, _N_FEATURES
        )
        has_words = _has_words(features)
        return cls._from_examples(
            features[has_words], examples["label"].to_numpy()[has_words]
        )

    @classmethod
    def _from_examples(cls, features: np.ndarray, labels: np.ndarray) -> TextClassifier:
        base_log_odds = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        if len(np.unique(labels)) < 2:
            return cls(
                np.zeros((2, _N_FEATURES)),
                np.zeros(_N_FEATURES),
                base_log_odds,
                base_log_odds,
            )
        knots = np.quantile(features, [0, *_KNOT_QUANTILES, 1], axis=0)
        basis = _piecewise_linear_basis(features, knots)
        mean = basis.mean(axis=0)
        std = np.maximum(basis.std(axis=0), 1e-3)
        design = np.column_stack([np.ones(len(labels)), (basis - mean) / std])

        coefficients = np.zeros(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = (1 + np.tanh(design @ coefficients / 2)) / 2
            gradient = design.T @ (probs - labels) + _RIDGE_PENALTY * coefficients
            hessian = (
                design.T * probs * (1 - probs)
            ) @ design + _RIDGE_PENALTY * np.eye(len(coefficients))
            coefficients -= np.linalg.solve(hessian, gradient)
        weights = coefficients[1:] / std
        return cls(
            knots, weights, float(coefficients[0] - mean @ weights), base_log_odds
        )

    def evidence(self, text: Column | str) -> Column:
        """Return the log-likelihood ratio of high to low quality, or null for a text without words."""

        @arrow_udf("double")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for features in map(text_features, iter_text_slices(batch)):
                    log_odds = (
                        _piecewise_linear_basis(features, self.knots) @ self.weights
                        + self.intercept
                    )
                    yield pa.array(
                        log_odds - self.base_log_odds, mask=~_has_words(features)
                    )

        return score_batches(utf8_bytes(text))


def text_features(texts: RaggedArray) -> np.ndarray:
    """Compute word count, word length, repetition and byte distribution features for each text."""
    byte_counts = np.array([np.bincount(text, minlength=256) for text in texts])
    byte_freqs = byte_counts / np.maximum(texts.lengths, 1)[:, None]
    entropy = -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(axis=1)

    spans = word_spans(texts)
    words = word_hashes(texts, spans)
    word_bytes = spans[1]
    word_totals = [
        words.sums(word_bytes),
        words.sums(word_bytes == 1),
        words.sums(word_bytes <= 3),
        words.sums(~run_starts(words.values, words.owners())),
        words.lengths - shingle_sets(words, 1).lengths,
        np.maximum(words.lengths - 2 - shingle_sets(words, 3).lengths, 0),
    ]
    per_word = np.column_stack(word_totals) / np.maximum(words.lengths, 1)[:, None]
    return np.column_stack(
        [np.log1p(words.lengths), per_word, entropy, byte_freqs @ _BYTE_CLASS_MATRIX]
    )


def _has_words(features: np.ndarray) -> np.ndarray:
    return features[:, 0] > 0


def _extract_feature_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for features in map(text_features, iter_text_slices(batch)):
            yield RaggedArray.of_lengths(
                features.ravel(), [_N_FEATURES] * len(features)
            ).to_lists()


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Build a linear spline basis by clipping each feature to each interval between consecutive knots."""
    return np.clip(features[:, None, :], knots[:-1], knots[1:]).reshape(
        len(features), -1
    )
