"""Tests for toxic passage detection and scoring. The toxic terms are made-up words."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_labelled_df,
    prose,
    with_conflicting_columns,
)
from tests.samples import values
from tributary.llm.queries import document_toxicity
from tributary.llm.segments import ExtremeValueModel, find_maximal_segments
from tributary.llm.tokens import Tokens
from tributary.llm.toxicity import ToxicityScorer
from tributary.sources.tables import read_table


def brute_force_segments(scores: list[int], low: int, high: int) -> list[tuple]:
    spans = [
        (start, end) for start in range(low, high) for end in range(start + 1, high + 1)
    ]
    candidates = (
        (sum(scores[start:end]), start - end, start, end) for start, end in spans
    )
    score, _, start, end = max(candidates, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    left, right = (
        brute_force_segments(scores, *bounds) for bounds in ((low, start), (end, high))
    )
    return [*left, (start, end, score), *right]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(scores) == brute_force_segments(scores, 0, len(scores))


def test_evidence_increases_with_segment_score_and_count_and_decreases_with_length():
    null_model = ExtremeValueModel.fit(floor=1, items=10**6, segments=9, excess=4)
    assert (null_model.rate, null_model.decay) == pytest.approx((1e-5, 2))
    assert null_model.evidence([], 100) == 0
    assert (
        null_model.evidence([3], 10_000)
        < null_model.evidence([3], 100)
        < null_model.evidence([4], 100)
    )
    assert null_model.evidence([3], 100) < null_model.evidence([3, 3], 100)


def test_holdout_has_high_recall_and_low_false_positive_rate(spark, data_root):
    labels = read_table(spark, data_root / "sf0.1", "labels")
    holdout_df = (
        document_toxicity(spark, data_root / "sf0.1")
        .where("held_out")
        .join(labels, "doc_id")
    )
    flagged_rates = dict(holdout_df.groupBy("toxic").avg("predicted").collect())
    assert flagged_rates[0] < 0.01 and flagged_rates[1] > 0.85


def test_detects_toxic_passages_anywhere_in_long_text(spark):
    examples = [(prose(n), 0) for n in range(150)] + [
        (None, 0),
        (None, 1),
        ("zorgling", None),
    ]
    examples += [(f"{prose(n)} zorgling blarg", 1) for n in range(150, 180)]
    examples += [(f"{prose(180)} blarg harmless", 1)] * 100
    model = ToxicityScorer.fit(make_labelled_df(spark, examples))

    toxic_text = (
        f"{prose(200, 20_000)} “Zorglings” ta BLARG! {prose(201, 20_000)} blarg"
    )
    clean_text = f"{prose(202, 40_000)} harmless"
    docs = documents(spark, [*EDGE_CASE_TEXTS, toxic_text, clean_text])
    assessments = dict(values(docs.select("text", model.assess("text"))))
    score, passages = assessments.pop(toxic_text)
    assert score > 0.5
    assert [toxic_text[start:end] for start, end, *_ in passages] == [
        "Zorglings” ta BLARG",
        "blarg",
    ]
    assert all(
        not passages and 0 <= score < 0.1 for score, passages in assessments.values()
    )
    assert np.ptp([score for score, _ in assessments.values()]) == 0


def test_repeated_term_is_reported_per_occurrence_with_diminishing_score_gains(spark):
    examples = [(prose(n), 0) for n in range(150)]
    examples += [(f"{prose(n)} zorgling blarg", 1) for n in range(150, 180)]
    model = ToxicityScorer.fit(make_labelled_df(spark, examples))
    padding = " so" * 100
    (single_score, _), (repeated_score, passages), (distinct_score, _) = (
        model.examine(f"blarg{padding} {last_word}")
        for last_word in ("so", "blarg", "zorgling")
    )
    assert single_score < repeated_score < distinct_score
    assert len(passages) == 2
    texts = (
        f"blarg{padding} " * count + f"so{padding} " * (20 - count)
        for count in range(1, 21)
    )
    gains = np.diff([model.examine(text)[0] for text in texts])
    assert (gains > 0).all() and (np.diff(gains) < 0).all()


def test_learns_rare_toxic_term_in_large_vocabulary(spark):
    filler = " ".join(f"{n:05x}" for n in range(60_000))
    long_texts_df = spark.range(200).selectExpr(
        f"replace('{filler}', ' ', concat(' n', id, ' ')) AS text",
        "int(id % 2) AS label",
    )
    rare_term_df = make_labelled_df(
        spark, [(f"{prose(n, 3)} zorgling", 1) for n in range(10)]
    )
    model = ToxicityScorer.fit(
        long_texts_df.union(rare_term_df.select("text", "label"))
    )
    assert model.lexicon.hits(Tokens("zorgling")).places.size == 1


def test_distributed_lexicon_matches_broadcast_lexicon(spark):
    examples = [(prose(n), 0) for n in range(150)] + [(None, 0), (None, 1)]
    examples += [(f"{prose(n)} zorgling blarg", 1) for n in range(150, 180)]
    broadcast_model = ToxicityScorer.fit(make_labelled_df(spark, examples))
    distributed_model = ToxicityScorer.fit(
        make_labelled_df(spark, examples), max_broadcast_bytes=0
    )
    assert (distributed_model.chance, distributed_model.calibration) == (
        broadcast_model.chance,
        broadcast_model.calibration,
    )

    texts = [
        *EDGE_CASE_TEXTS,
        "so blarg",
        "Zorglings",
        "so " * 800_000 + "blarg zorgling",
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    for df in (docs.union(docs), docs.where("text IS NULL"), docs.limit(0)):
        distributed_df, broadcast_df = (
            m.with_assessment(df, "text", "found")
            for m in (distributed_model, broadcast_model)
        )
        assert distributed_df.columns == broadcast_df.columns
        assert sorted(map(repr, distributed_df.collect())) == sorted(
            map(repr, broadcast_df.collect())
        )
    with pytest.raises(ValueError, match="with_assessment"):
        distributed_model.assess("text")


@pytest.mark.parametrize("examples", [[], [("blarg", 1)]])
def test_toxicity_is_zero_when_a_class_is_missing(spark, examples):
    assert ToxicityScorer.fit(make_labelled_df(spark, examples)).examine("blarg") == (
        0.0,
        [],
    )
