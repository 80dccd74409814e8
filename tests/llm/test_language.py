"""Test language identification: accuracy on held-out documents and edge cases."""

import zlib

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.samples import values
from tributary.llm.calibration import fit_temperature, log_softmax
from tributary.llm.language import FtrlOptimizer, LanguageIdentifier
from tributary.llm.queries import document_languages
from tributary.sources.tables import read_table

GREEK_TRANSLITERATION = str.maketrans("tanerimokuslv", "τανεριμοκυσλβ")


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    docs = read_table(spark, data_root / "sf0.01", "documents").select("doc_id", "lang")
    rows = (
        document_languages(spark, data_root / "sf0.01").join(docs, "doc_id").collect()
    )
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    accuracy = np.mean([row.lang_pred == row.lang for row in rows if row.held_out])
    assert accuracy > 0.98
    assert np.mean([row.score for row in rows if row.held_out]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_predicts_from_full_text_and_returns_undetermined_without_letters(spark):
    texts = [
        *map(prose, range(6)),
        prose(6).translate(GREEK_TRANSLITERATION),
        prose(7),
        None,
    ]
    train_df = documents(spark, texts, lang=["latin"] * 6 + ["greek", None, "latin"])
    model = LanguageIdentifier.fit(train_df, optimizer=FtrlOptimizer(min_steps=100))
    assert model.languages == ("greek", "latin")

    mostly_greek = (
        prose(8, 300) + " " + prose(9, 30_000).translate(GREEK_TRANSLITERATION)
    )
    docs = documents(spark, [*EDGE_CASE_TEXTS, mostly_greek])
    predictions = dict(values(docs.select("text", model.predict("text"))))
    assert {predictions[text] for text in (None, "", " \t\n", "12 %")} == {("und", 0.0)}
    assert (
        predictions["x"].lang in model.languages and 0.5 <= predictions["x"].score <= 1
    )
    assert predictions[mostly_greek].lang == "greek"


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = documents(spark, [])
    model = LanguageIdentifier.fit(empty_df)
    assert model.identify("some text") == ("und", 0.0)
    assert empty_df.select(model.predict("text")).isEmpty()


def test_l1_penalty_keeps_uninformative_weights_at_zero():
    labels = np.arange(200) % 2
    vectors = [
        (np.array([label, 2 + n]), np.array([1, 0.1])) for n, label in enumerate(labels)
    ]
    weights = FtrlOptimizer(l1=0.2, min_steps=1).fit(vectors, labels, (202, 2))
    assert weights[:2].argmax(axis=1).tolist() == [0, 1]
    assert not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.standard_normal((4000, 3))
    labels = np.array([rng.choice(3, p=probs) for probs in np.exp(log_softmax(logits))])
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
