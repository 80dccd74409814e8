"""Test SimHash fingerprints and multi-index hashing against brute-force implementations."""

import random
import re
from itertools import combinations, pairwise

import pytest
from xxhash import xxh64

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    reference_connected_components,
)
from tests.samples import make_df, values
from tributary.llm.components import EDGE_SCHEMA, connected_components
from tributary.llm.joins import BROADCAST_ROWS_KEY
from tributary.llm.queries import document_duplicates
from tributary.llm.simhash import drop_near_duplicates, group_fingerprints


def fingerprint_by_definition(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(fingerprints: list[int]) -> dict[int, int]:
    pairs = combinations(range(len(fingerprints)), 2)
    edges = (
        pair
        for pair in pairs
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 4
    )
    return reference_connected_components(range(len(fingerprints)), edges)


def test_job_matches_reference_on_edge_cases_and_near_duplicates(spark, folder):
    long_text = prose(0, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper() + " more",
        prose(1),
        "a b c d",
        "a b c d e",
        "a " * 9,
    ]
    (folder / "documents.parquet").write(documents(spark, texts))
    fingerprints = [*map(fingerprint_by_definition, texts)]
    roots = brute_force_components(fingerprints)
    assert roots[len(EDGE_CASE_TEXTS) + 1] == len(EDGE_CASE_TEXTS)
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in enumerate(fingerprints)
    ]
    assert values(document_duplicates(spark, folder.path)) == expected


@pytest.mark.parametrize("segments", [2, 3])
def test_grouping_matches_brute_force_with_skewed_buckets(spark, segments):
    rng = random.Random(segments)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    hot_fingerprint, *others = (rng.getrandbits(64) for _ in range(200))
    fingerprints = [
        flip_random_bits(hot_fingerprint, rng.randint(2, 4)) for _ in range(200)
    ] + [others[0]] * 50
    fingerprints += others + [
        flip_random_bits(value, rng.choice([4, 5])) for value in others
    ]
    rows = [
        {"doc_id": n, "fingerprint": (fp + 2**63) % 2**64 - 2**63}
        for n, fp in enumerate(fingerprints)
    ]
    fingerprints_df = make_df(spark, "doc_id bigint, fingerprint bigint", rows)
    groups = group_fingerprints(fingerprints_df, 4, segments, chunk_rows=8)
    assert dict(values(groups, "doc_id", "component_id")) == brute_force_components(
        fingerprints
    )


def test_deduplication_keeps_one_full_row_per_group_without_broadcast(spark, configure):
    configure(BROADCAST_ROWS_KEY, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    a, b, c = map(prose, range(3))
    docs = documents(
        spark, [a, a, a.upper(), a, b, c, c], doc_id=[1, 1, 2, None, 1, None, None]
    )
    rows = docs.collect()
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.collect(), key=str) == sorted(
        [rows[0], rows[4], rows[5]], key=str
    )


def test_connected_components_merges_long_chains_across_tasks(spark):
    nodes = random.Random(0).sample(range(-40, 40), 80)
    edges = [*pairwise(nodes[:50]), *pairwise(nodes[50:])]
    edges_df = make_df(
        spark,
        EDGE_SCHEMA,
        [{"child": max(edge), "parent": min(edge)} for edge in edges],
    )
    roots = reference_connected_components(nodes, edges)
    node_root_pairs = values(connected_components(edges_df, links_per_task=30))
    assert node_root_pairs == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
