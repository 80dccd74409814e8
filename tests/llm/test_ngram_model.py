"""Test the Bloom filter language model against exact n-gram counts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_tables_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.samples import values
from tributary.llm.bloom import LogFrequencyCode
from tributary.llm.ngram_model import NgramModel, NgramSettings
from tributary.llm.queries import document_likelihoods
from tributary.llm.tokens import mix64
from tributary.sources.tables import read_table

START, END = object(), object()


def tokens(text: str | None) -> list:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), END]


def reference_score(
    text: str | None, train_texts: list[str | None], settings: NgramSettings
) -> float:
    """Compute the model's log10 likelihood from exact counts, without hashing or quantization."""
    counts = Counter()
    contexts = Counter()
    padding = [START] * (settings.order - 1)
    for padded in (padding + tokens(train_text) for train_text in train_texts):
        for end in range(settings.order, len(padded) + 1):
            counts.update(
                tuple(padded[end - n - 1 : end]) for n in range(settings.order)
            )
            contexts.update(
                tuple(padded[end - n - 1 : end - 1]) for n in range(settings.order)
            )
    vocab_size, padded, score = (
        sum(len(ngram) == 1 for ngram in counts),
        padding + tokens(text),
        0,
    )
    for end in range(settings.order, len(padded) + 1):
        prob = (counts[(padded[end - 1],)] + 1) / (contexts[()] + vocab_size + 1)
        for ngram in (
            tuple(padded[end - n : end]) for n in range(2, settings.order + 1)
        ):
            ctx_count = contexts[ngram[:-1]]
            weight = (
                settings.context_weight
                * ctx_count
                / (ctx_count + settings.half_weight_count)
            )
            prob = weight * counts[ngram] / max(ctx_count, 1) + (1 - weight) * prob
        score += math.log10(prob)
    return score


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    code = LogFrequencyCode()
    keys = mix64(np.arange(40_000, dtype=np.uint64))
    counts = np.random.default_rng(0).zipf(1.5, 20_000)
    stored, absent = code.estimate(code.build(keys[:20_000], counts), keys).reshape(
        2, -1
    )
    assert (stored > counts / code.base).all()
    assert np.mean(stored > counts * code.base) < 0.02
    assert np.mean(absent > 0) < 0.02


def test_base_score_is_exact_and_context_improves_held_out_likelihood(spark, data_root):
    texts = dict(
        values(read_table(spark, data_root / "sf0.01", "documents"), "doc_id", "text")
    )
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens(texts[doc_id])
    )
    total = counts.total()
    rows = document_likelihoods(spark, data_root / "sf0.01").collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        freqs = np.array([counts[token] for token in tokens(texts[row.doc_id])])
        assert row[1:5] == (
            row.doc_id in held_out,
            len(freqs),
            np.count_nonzero(freqs),
            total,
        )
        probs = (freqs + 1) / (total + len(counts) + 1)
        assert row.base_score == pytest.approx(np.log10(probs).sum())
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_broadcast_and_sharded_lookups_match_reference_model(spark):
    code = LogFrequencyCode(base=1.05, bits_per_entry=64)
    settings = NgramSettings(
        order=3, half_weight_count=2, code=code, shard_bytes=100_000
    )
    train_texts = [*map(prose, range(8)), *EDGE_CASE_TEXTS]
    texts = [prose(0), prose(20), "never seen", *EDGE_CASE_TEXTS]
    model = NgramModel.fit(documents(spark, train_texts), settings)
    docs = documents(spark, texts)
    assert model.shards.count() > 1
    broadcast_scores = model.score(docs).toArrow()
    assert_tables_equal(model.score(docs, max_broadcast_bytes=0), broadcast_scores)
    expected = [reference_score(text, train_texts, settings) for text in texts]
    assert broadcast_scores.sort_by("doc_id")["score"].to_pylist() == pytest.approx(
        expected, rel=0.02
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, -1])
def test_empty_training_set_treats_all_tokens_as_unknown(spark, max_broadcast_bytes):
    empty_df = documents(spark, [])
    model = NgramModel.fit(empty_df)
    docs = documents(spark, ["a b"] * 2, doc_id=[None] * 2)
    assert (
        values(model.score(docs, max_broadcast_bytes)) == [(None, 3, 0, 0.0, 0.0)] * 2
    )
    assert model.score(empty_df, max_broadcast_bytes).isEmpty()
