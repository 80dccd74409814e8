"""A text quality classifier: a support vector machine with naive Bayes features (NBSVM).

Each n-gram indicator is scaled by the log ratio of its counts in good and bad texts (Wang and
Manning, 2012), and a linear hinge-loss model is fitted by dual coordinate descent (Hsieh et al.,
2008). Features are n-grams of tokens and of token shapes. Shape features detect all-caps text,
symbol-heavy text and repetition, even in out-of-vocabulary words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from tributary.llm.calibration import SigmoidCalibrator
from tributary.llm.tokens import Tokens, distinct, hash_ngrams_to_buckets
from tributary.llm.training import (
    TrainingSample,
    take_bounded_sample,
    count_document_frequencies,
)
from tributary.llm.workers import apply_text_udf

_TOKEN_ORDER, _TOKEN_BITS = 2, 18
_SHAPE_ORDER, _SHAPE_BITS = 3, 16
_NUM_FEATURES = 2**_TOKEN_BITS + 2**_SHAPE_BITS

# Token length buckets used in shape features: 1, 2-3, 4-15 and 16 or more.
_LENGTH_CLASSES = np.searchsorted([1, 3, 15], np.arange(17)).astype(np.uint32)

_NUM_FOLDS = 4
_MAX_EPOCHS = 50
_TOLERANCE = 0.05


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model whose size is independent of the corpus."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    calibration: SigmoidCalibrator = SigmoidCalibrator(1.0, 0.0)

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_rows: int = 6000,
        max_bytes: int = 24 * 2**20,
        cost: float = 1.0,
    ) -> QualityClassifier:
        """Train on ``text`` and ``label`` (1 is good, 0 is bad), ignoring rows with other labels.

        Log-count ratios are computed over all rows. Unless both labels are present, every text
        scores the smoothed fraction of good examples, which is 0.5 for an empty table.

        Args:
            max_rows, max_bytes: Limits on the sample of whole texts used to fit the weights.
            cost: The weight of the hinge loss relative to the L2 penalty (the SVM's C parameter).
        """
        labelled = labelled.where("label IN (0, 1)")
        counts = count_document_frequencies(
            labelled, ngram_indicators, 2, _NUM_FEATURES
        )
        return cls._from_sample(
            take_bounded_sample(labelled, max_rows, max_bytes), counts, cost
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is good. Null is treated as empty text."""
        return apply_text_udf(self.probability, text, "double")

    def probability(self, text: str) -> float:
        """Compute ``score`` for a single text."""
        return self.calibration(self._margin(ngram_indicators(text)))

    def _margin(self, features: np.ndarray) -> float:
        return (
            float(
                _normalize_feature_ratios(features, self.ratios)
                @ self.weights.take(features)
            )
            + self.bias
        )

    @classmethod
    def _from_sample(
        cls, sample: TrainingSample, counts: np.ndarray, cost: float
    ) -> QualityClassifier:
        """Fit and calibrate on out-of-fold margins, holding texts out of both weights and ratios."""
        features = [ngram_indicators(text) for text in sample.texts]
        labels = np.array(sample.classes, int)[sample.labels]

        def fit_subset(
            indices: np.ndarray, counts: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray, float]:
            ratios = log_count_ratios(counts)
            vectors = [
                (features[i], _normalize_feature_ratios(features[i], ratios))
                for i in indices
            ]
            return ratios, *fit_linear_svm(
                vectors, 2 * labels[indices] - 1, _NUM_FEATURES, cost
            )

        folds = sample.folds(_NUM_FOLDS)
        margins = np.zeros(len(labels))
        for fold in np.unique(folds):
            held_out, train_counts = np.flatnonzero(folds == fold), counts.copy()
            for example in held_out:
                train_counts[labels[example]][features[example]] -= 1
            model = cls(*fit_subset(np.flatnonzero(folds != fold), train_counts))
            margins[held_out] = [
                model._margin(features[example]) for example in held_out
            ]
        calibration = SigmoidCalibrator.fit(margins, labels, sample.weights)
        return cls(*fit_subset(np.arange(len(labels)), counts), calibration)


def ngram_indicators(text: str) -> np.ndarray:
    """Return the distinct hashed n-grams of a text's tokens and token shapes."""
    tokens = Tokens(text)
    hashes = tokens.hashes()
    shapes = _LENGTH_CLASSES.take(tokens.ends - tokens.starts, mode="clip")
    shapes = 4 * (64 * shapes + 8 * tokens.first_kinds + tokens.last_kinds)
    for distance in (1, 2):
        shapes[distance:] += np.uint32(distance) * (
            hashes[distance:] == hashes[:-distance]
        )
    token_ngrams = hash_ngrams_to_buckets(hashes, _TOKEN_ORDER, _TOKEN_BITS)
    shape_ngrams = hash_ngrams_to_buckets(shapes, _SHAPE_ORDER, _SHAPE_BITS)
    return distinct(
        np.concatenate(
            [*token_ngrams, *(2**_TOKEN_BITS + buckets for buckets in shape_ngrams)]
        )
    )


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each feature's log-likelihood ratio of label 1 to label 0.

    Two pseudo-counts are split in proportion to the class totals, so an unseen feature is neutral.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    log_prob_bad, log_prob_good = np.log(counts / totals + 2 / totals.sum())
    return (log_prob_good - log_prob_bad).astype(np.float32)


def fit_linear_svm(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    size: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM to sparse vectors by dual coordinate descent; return its weights and bias.

    The bias is the weight of a constant feature. Examples whose dual variable stays at a bound are
    skipped until the others converge (shrinking); then all examples are checked again.
    """
    weights = np.zeros(size, np.float32)
    bias = 0.0
    duals = [0.0] * len(vectors)
    rng = np.random.default_rng(0)
    signs = signs.tolist()
    active = all_examples = list(range(len(vectors)))
    for _ in range(_MAX_EPOCHS):
        updated, max_update = [], 0.0
        for example in rng.permutation(active):
            (features, values), sign = vectors[example], signs[example]
            gradient = sign * (float(values @ weights.take(features)) + bias) - 1
            curvature = float(values @ values) + 1
            step = (
                min(max(duals[example] - gradient / curvature, 0), cost)
                - duals[example]
            )
            if step:
                duals[example] += step
                weights[features] += step * sign * values
                bias += step * sign
                updated.append(example)
                max_update = max(max_update, abs(step) * curvature)
        if max_update < _TOLERANCE and active is all_examples:
            break
        active = all_examples if max_update < _TOLERANCE else updated
    return weights, bias


def _normalize_feature_ratios(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Return the features' ratios, capped at unit L2 norm so length does not inflate margins."""
    values = ratios.take(features)
    return values / max(math.sqrt(values @ values), 1)
