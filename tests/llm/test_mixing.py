"""Test source mixing against reference targets and the guarantees of systematic sampling."""

import math
import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_tables_equal, to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tributary.llm.mixing import MixSettings, sample_copy_counts, mix_documents
from tributary.llm.queries import SOURCE_MIX, source_mix
from tributary.sources.tables import read_table


def reference_source_targets(sizes: Counter) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, budget, targets = (
        dict(zip(names, cycle((5, 2, 1)))),
        1.5 * sizes.total(),
        {},
    )
    while True:
        shares = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def assert_mix_matches_targets(rows: list, docs: list) -> None:
    doc_sizes = [
        (doc.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", doc.text or "")))
        for doc in docs
    ]
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(doc_sizes)
    sizes = Counter()
    for doc, (_, size) in zip(docs, doc_sizes):
        sizes[doc.source] += size
    for source, target in reference_source_targets(sizes).items():
        source_rows, rate = [row for row in rows if row.source == source], target / max(
            sizes[source], 1
        )
        [source_stats] = {(row.source_size, row.target) for row in source_rows}
        assert source_stats == (sizes[source], pytest.approx(target))
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= max(
            r.size for r in source_rows
        )


def test_each_sample_source_is_within_one_document_of_target(spark, data_root):
    rows = source_mix(spark, data_root / "sf0.01").collect()
    assert_mix_matches_targets(
        rows, read_table(spark, data_root / "sf0.01", "documents").collect()
    )
    assert all(row.taken == row.size * row.copies for row in rows)


def test_sampling_is_partition_independent_with_edge_cases_and_skew(spark):
    texts = [None, *(prose(n, 1 + n % 40) for n in range(200)), *EDGE_CASE_TEXTS]
    sources = ["wordless", *["hot", "Z", "hot", "\uffff", "hot", "𝔸", "", None] * 30]
    docs = documents(spark, texts, source=sources)
    docs = docs.union(
        documents(spark, ["a", "a"], doc_id=[None, None], source=["hot"] * 2)
    )
    sampled_df = sample_copy_counts(docs, SOURCE_MIX)
    assert_mix_matches_targets(sampled_df.collect(), docs.collect())
    assert_tables_equal(sample_copy_counts(docs.repartition(5), SOURCE_MIX), sampled_df)


def test_named_weights_upsample_rows_and_exclude_unlisted_sources(spark):
    docs = documents(spark, ["a b", "c d", "e f"], source=["books", None, "spam"])
    mixed_df = mix_documents(docs, MixSettings({"books": 2, None: 1}, total_share=1))
    books_row, null_source_row, _ = docs.collect()
    assert mixed_df.columns == docs.columns
    assert to_multiset(mixed_df) == {books_row: 2, null_source_row: 1}


def test_duplicate_rows_are_sampled_individually(spark):
    docs = documents(spark, ["a b"] * 1001, doc_id=[7] * 600 + [None] * 400 + [8])
    docs = docs.withColumns(
        {"source": F.lit("web"), "note": F.monotonically_increasing_id()}
    )
    settings = MixSettings([1], total_share=0.5)
    copy_counts = Counter(
        row.copies for row in sample_copy_counts(docs, settings).collect()
    )
    assert set(copy_counts) == {0, 1}
    assert abs(sum(copy_counts.elements()) - 1001 / 2) < 1
    mixed_rows = to_multiset(mix_documents(docs, settings))
    assert sorted(mixed_rows.values()) == sorted(filter(None, copy_counts.elements()))
    assert to_multiset(mix_documents(docs.repartition(5), settings)) == mixed_rows


def test_empty_input_returns_no_rows(spark):
    assert sample_copy_counts(documents(spark, []), SOURCE_MIX).isEmpty()
