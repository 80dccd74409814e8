"""Tests for tracking lineage across primary key changes."""

import random
from itertools import pairwise

import pytest

from tests.samples import event, make_df, values
from tributary.operators.lineage import connected_components, compute_key_lineages
from tributary.operators.state import BRONZE_ORDER


def reference_components(edges) -> list[tuple[int, int]]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(component)) for node, component in components.items())


@pytest.mark.parametrize("at_once", [1, 1_000_000])
def test_connected_components_of_path_cycle_and_star_graphs(spark, configure, at_once):
    # One edge per Arrow batch prevents local contraction, so the distributed steps do all the work.
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", at_once)
    path_nodes = random.Random(0).sample(range(-10, 14), 24)
    star_edges = [(node, 2**40) for node in range(200, 260)]
    edges = [*pairwise(path_nodes), *pairwise([100, 102, 101, 100]), *star_edges]
    rows = [{"high": max(edge), "low": min(edge)} for edge in edges]
    components = connected_components(
        make_df(spark, "high bigint, low bigint", rows), at_once
    )
    assert values(components) == reference_components(edges)


def test_links_keys_only_for_delete_and_insert_with_same_lsn(spark):
    changes = [
        (5, "d", 1),
        (3, "c", 1),
        (3, "d", 2),
        (8, "c", 2),
        (8, "d", 3),
        (20, "c", 4),
        (21, "c", 4),
        (30, "d", 5),
        (30, "c", 5),
        (40, "d", None),
        (41, "c", None),
    ]
    events = [
        event(n, key, op, n, cdc_lsn=lsn) for n, (key, op, lsn) in enumerate(changes)
    ]
    lineages = compute_key_lineages(
        make_df(spark, "emp_bronze", events), "emp_id", BRONZE_ORDER
    )
    assert values(lineages) == [(3, 3, 3, 8), (5, 3, 3, 8), (8, 3, 3, 8)]
