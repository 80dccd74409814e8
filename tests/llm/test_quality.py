"""Tests for the quality classifier, SVM solver and sampling. Low-quality texts are synthetic."""

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_labelled_df, prose
from tests.samples import values
from tributary.llm.calibration import SigmoidCalibrator
from tributary.llm.quality import QualityClassifier, fit_linear_svm, log_count_ratios
from tributary.llm.queries import document_quality
from tributary.llm.training import take_bounded_sample
from tributary.sources.tables import read_table


def make_low_quality_text(text: str) -> str:
    return text.upper().replace(" ", "!!! ")


def test_classifier_separates_low_and_high_quality_holdout_documents(spark, data_root):
    labels = read_table(spark, data_root / "sf0.01", "labels")
    rows = (
        document_quality(spark, data_root / "sf0.01").join(labels, "doc_id").collect()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    predictions = [
        [row.predicted for row in rows if row.held_out and row.quality == q]
        for q in (0, 1)
    ]
    assert np.mean(predictions[0]) < 0.15 and np.mean(predictions[1]) > 0.98


def test_training_and_scoring_handle_edge_case_rows(spark):
    examples = [(prose(n), 1) for n in range(12)] + [
        (make_low_quality_text(prose(n)), 0) for n in range(12, 20)
    ]
    examples += [(None, 0), (prose(0), 1), (prose(1), None), (prose(2), 7)]
    model = QualityClassifier.fit(make_labelled_df(spark, examples))
    good_text = prose(50, 30_000)
    text_with_bad_suffix = (
        prose(51, 200) + " " + make_low_quality_text(prose(52, 30_000))
    )
    docs = documents(spark, [*EDGE_CASE_TEXTS, good_text, text_with_bad_suffix])
    scores = dict(values(docs.select("text", model.score("text"))))
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""]
    assert scores[text_with_bad_suffix] < 0.3 < scores[good_text]


@pytest.mark.parametrize(
    ("examples", "score"), [([], 0.5), ([("a", 1), ("b", 1)], 0.75)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, examples, score):
    model = QualityClassifier.fit(make_labelled_df(spark, examples))
    assert model.probability("a") == model.probability("") == pytest.approx(score)


def test_sample_respects_size_limits_and_retains_minority_class(spark):
    examples = (
        [(f"{n:010}", 1) for n in range(200)]
        + [("much copied", 1)] * 100
        + [("rare", 0)]
    )
    row_limited = take_bounded_sample(
        make_labelled_df(spark, examples), max_rows=20, max_bytes=10**6
    )
    byte_limited = take_bounded_sample(
        make_labelled_df(spark, examples[::-1]), max_rows=20, max_bytes=55
    )
    assert 5 < len(set(row_limited.texts)) == len(row_limited.texts) <= 20
    assert "rare" in row_limited.texts
    assert row_limited.weights[row_limited.labels == 0] == pytest.approx(
        len(row_limited.texts) / 301
    )
    assert 44 < sum(map(len, byte_limited.texts)) <= 55
    assert byte_limited.texts == row_limited.texts[: len(byte_limited.texts)]


def test_coordinate_descent_finds_maximum_margin():
    points = [(2.0, 0.0), (5.0, 1.0), (-2.0, 0.0), (-4.0, -3.0)]
    vectors = [(np.arange(2), np.array(point)) for point in points]
    weights, bias = fit_linear_svm(vectors, np.array([1, 1, -1, -1]), size=2, cost=10)
    assert [*weights, bias] == pytest.approx([0.5, 0, 0], abs=0.05)


def test_unseen_feature_is_neutral_under_class_imbalance():
    negative, positive, unseen = log_count_ratios(np.array([[9, 0, 0], [0, 900, 0]]))
    assert negative < unseen == 0 < positive


def test_platt_scaling_recovers_known_sigmoid():
    rng = np.random.default_rng(0)
    scores = rng.standard_normal(20_000)
    labels = rng.random(len(scores)) < 1 / (1 + np.exp(1 - 2 * scores))
    calibrator = SigmoidCalibrator.fit(scores, labels, np.ones(len(scores)))
    assert (calibrator.slope, calibrator.intercept) == pytest.approx((2, -1), abs=0.1)
