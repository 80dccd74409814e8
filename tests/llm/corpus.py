"""Test corpus builders and brute-force reference implementations. All data is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df

DOCUMENTS = "doc_id bigint, text string, lang string, source string"
EMBEDDINGS = "vec_id bigint, embedding array<double>, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12 %",
    "ÉA b\x0bC 𝔸\x00",
    "twice",
    "twice",
    "y" * 200_000,
]
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 20,
    [None] * 20,
    [np.nan] * 20,
    [1.0] * 19 + [-np.inf],
]

# Names that the operators use for their own output and temporary columns.
_CONFLICTING_COLUMNS = (
    "score label size copies row lot digest count id offset weight _salt".split()
)


def prose(seed: int, words: int = 120) -> str:
    """Generate text from random syllables, with minimal n-gram overlap between seeds."""
    rng = random.Random(seed)
    syllables = ["ta", "ne", "ri", "mo", "ku", "sa", "le", "vi"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words)
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], **columns: Iterable
) -> DataFrame:
    """Build documents with extra conflicting columns. ``doc_id`` defaults to the row index."""
    data = {"text": texts, **columns}
    rows = [
        {"doc_id": n} | dict(zip(data, row))
        for n, row in enumerate(zip(*data.values()))
    ]
    return with_conflicting_columns(make_df(spark, DOCUMENTS, rows))


def make_labelled_df(
    spark: SparkSession, examples: Iterable[tuple[str | None, int | None]]
) -> DataFrame:
    rows = [{"text": text, "label": label} for text, label in examples]
    return with_conflicting_columns(make_df(spark, "text string, label int", rows))


def embeddings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    records = [dict(zip(("vec_id", "embedding", "label"), row)) for row in rows]
    return with_conflicting_columns(make_df(spark, EMBEDDINGS, records))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = {
        name: F.lit("extra") for name in _CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_cols).coalesce(2)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T
