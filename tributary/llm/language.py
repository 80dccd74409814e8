"""Language identification by sparse multinomial logistic regression.

Each text is represented as a TF-IDF vector of hashed character n-grams. Weights are trained with
follow-the-regularised-leader (FTRL) and L1 and L2 penalties (McMahan et al., 2013), which leaves
most of them exactly zero. Probabilities are calibrated by temperature scaling on a holdout set.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.calibration import fit_temperature, log_softmax
from tributary.llm.tokens import (
    LETTER,
    MARK,
    classify_characters,
    hash_ngrams_to_buckets,
)
from tributary.llm.training import (
    TrainingSample,
    take_bounded_sample,
    count_document_frequencies,
)
from tributary.llm.workers import apply_text_udf

UNDETERMINED = "und"

_ORDER = 3
_HASH_BITS = 18
_CALIBRATION_FOLDS = 5

# A sparse vector as (indices, values).
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer for the softmax loss, with per-coordinate learning rates.

    Attributes:
        alpha, beta: Each learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
        min_steps: Minimum number of training steps. Small samples run extra epochs to reach it.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.05
    min_steps: int = 3000

    def fit(
        self, vectors: Sequence[SparseVector], labels: np.ndarray, shape: tuple
    ) -> np.ndarray:
        """Train and return a weight matrix of shape (features, classes)."""
        linear_accum = np.zeros(shape, np.float32)
        squared_accum = np.zeros(shape, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(math.ceil(self.min_steps / len(vectors))):
            for i in rng.permutation(len(vectors)):
                features, values = vectors[i]
                linear = linear_accum.take(features, axis=0)
                squared = squared_accum.take(features, axis=0)
                weights = self._leader(linear, squared)
                errors = np.exp(log_softmax(values @ weights))
                errors[labels[i]] -= 1
                gradient = np.outer(values, errors)
                squared_accum[features] = new_squared = squared + gradient**2
                sigma = (np.sqrt(new_squared) - np.sqrt(squared)) / self.alpha
                linear_accum[features] = linear + gradient - sigma * weights
        return self._leader(linear_accum, squared_accum)

    def _leader(
        self, linear_accum: np.ndarray, squared_accum: np.ndarray
    ) -> np.ndarray:
        """Return the weights that minimize the cumulative linearized loss plus both penalties."""
        soft_thresholded = linear_accum - np.clip(linear_accum, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_accum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model with at most ``2**18`` weights per language, regardless of corpus size.

    Attributes:
        rows: Maps each feature to its row in ``weights``. All zero-weight features share row 0.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        max_rows: int = 8000,
        max_bytes: int = 32 * 2**20,
        optimizer: FtrlOptimizer = FtrlOptimizer(),
    ) -> LanguageIdentifier:
        """Train on the ``text`` of documents with a non-null ``lang``.

        Document frequencies are computed over all labelled documents, not just the sample.

        Args:
            max_rows, max_bytes: Size limits for the training sample. Texts are not truncated.
        """
        labelled_df = docs_df.select("text", F.col("lang").alias("label")).dropna(
            subset="label"
        )
        single_class_df = labelled_df.withColumn("label", F.lit(0))
        [doc_frequencies] = count_document_frequencies(
            single_class_df, _distinct_ngrams, 1, 2**_HASH_BITS
        )
        idf = 1 + np.log(
            (1 + labelled_df.count()) / (1 + doc_frequencies), dtype=np.float32
        )
        return cls._from_sample(
            take_bounded_sample(labelled_df, max_rows, max_bytes), idf, optimizer
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's most likely ``lang`` and its probability, ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model had no
        training data. Ties are broken by language name, in ascending order.
        """
        return apply_text_udf(
            self.identify, text, "struct<lang: string, score: double>"
        )

    def identify(self, text: str) -> tuple[str, float]:
        """Return the language and probability for a single text; see ``predict``."""
        vector = _tf_idf(text, self.idf)
        if not self.languages or not vector[0].size:
            return UNDETERMINED, 0.0
        log_probs = log_softmax(self._logits(vector) / self.temperature)
        return self.languages[log_probs.argmax()], math.exp(log_probs.max())

    def _logits(self, vector: SparseVector) -> np.ndarray:
        features, values = vector
        return (values @ self.weights.take(self.rows.take(features), axis=0)).astype(
            float
        )

    @classmethod
    def _from_sample(
        cls, sample: TrainingSample, idf: np.ndarray, optimizer: FtrlOptimizer
    ) -> LanguageIdentifier:
        feature_to_row = np.zeros(len(idf), np.int32)
        num_classes = len(sample.classes)
        if not sample.texts:
            return cls((), idf, feature_to_row, np.zeros((1, 0), np.float32))
        vectors = [_tf_idf(text, idf) for text in sample.texts]
        is_holdout = sample.folds(_CALIBRATION_FOLDS) == _CALIBRATION_FOLDS - 1
        train_vectors = [vectors[i] for i in np.flatnonzero(~is_holdout)]
        dense_weights = optimizer.fit(
            train_vectors, sample.labels[~is_holdout], (len(idf), num_classes)
        )
        active_features = np.flatnonzero(dense_weights.any(axis=1))
        feature_to_row[active_features] = 1 + np.arange(len(active_features))
        model = cls(
            tuple(sample.classes),
            idf,
            feature_to_row,
            np.insert(dense_weights[active_features], 0, 0, axis=0),
        )
        logits = [model._logits(vectors[i]) for i in np.flatnonzero(is_holdout)]
        temperature = fit_temperature(
            np.reshape(logits, (-1, num_classes)), sample.labels[is_holdout]
        )
        return replace(model, temperature=temperature)


def _count_ngrams(text: str) -> SparseVector:
    """Count hashed character n-grams, treating anything but letters and marks as a space.

    Returns an empty vector if the text has no letters.
    """
    code_points, char_classes = classify_characters(f" {text} ")
    normalized = (
        np.where(char_classes >= MARK, code_points, ord(" "))
        if char_classes.max() >= LETTER
        else code_points[:0]
    )
    ngrams = np.concatenate([*hash_ngrams_to_buckets(normalized, _ORDER, _HASH_BITS)])
    return np.unique(ngrams, return_counts=True)


def _distinct_ngrams(text: str) -> np.ndarray:
    return _count_ngrams(text)[0]


def _tf_idf(text: str, idf: np.ndarray) -> SparseVector:
    """Compute TF-IDF with sublinear term frequency, so that a repeated word cannot dominate."""
    features, counts = _count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, values / max(math.sqrt(values @ values), 1)
