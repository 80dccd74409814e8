"""Training samples and feature counts for classifiers, from a ``text`` and ``label`` table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.folders import materialize, scratch_space
from tributary.llm.workers import Batches, decode_utf8, map_batches, encode_utf8

MAX_CLASSES = 256


@dataclass(frozen=True)
class TrainingSample:
    """Distinct labelled texts in random order.

    Attributes:
        classes: The distinct ``label`` values in the full table, in ascending order.
        labels: The index in ``classes`` of each text's label.
        weights: Sample weights proportional to the number of source rows each text represents,
            normalized to a mean of 1.
    """

    classes: list
    texts: list[str]
    labels: np.ndarray
    weights: np.ndarray

    def folds(self, num_folds: int) -> np.ndarray:
        """Assign stratified folds round-robin within each class, starting with fold 0."""
        fold_ids = np.zeros(len(self.labels), int)
        for label in range(len(self.classes)):
            indices = np.flatnonzero(self.labels == label)
            fold_ids[indices] = np.arange(len(indices)) % num_folds
        return fold_ids


def take_bounded_sample(
    labelled_df: DataFrame, max_rows: int, max_bytes: int
) -> TrainingSample:
    """Sample untruncated texts within the row and byte limits, balancing classes where possible.

    Sampling is based on each text's hash, so duplicates count once and reruns are deterministic.
    """
    class_sizes = dict(
        labelled_df.groupBy("label").count().limit(MAX_CLASSES + 1).collect()
    )
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} distinct values")
    classes, rows = sorted(class_sizes), []
    if classes:
        size_map = F.create_map(
            *(F.lit(part) for entry in class_sizes.items() for part in entry)
        )
        sample_key = (F.xxhash64("text") / 2.0**64 + 0.5) * size_map[F.col("label")]
        hashed_df = labelled_df.select(
            encode_utf8("text").alias("text"), "label"
        ).withColumn("draw", sample_key)
        with scratch_space(labelled_df.sparkSession):
            candidates_df = materialize(
                hashed_df.where(F.col("draw") <= max_rows).distinct()
            )
            rows = _collect_lowest_hash_rows(candidates_df, max_rows, max_bytes)
    labels = np.array([classes.index(row.label) for row in rows], int)
    weights = (
        np.array([class_sizes[row.label] for row in rows]) / np.bincount(labels)[labels]
    )
    texts = [row.text.decode(errors="replace") for row in rows]
    return TrainingSample(
        classes, texts, labels, weights * len(rows) / max(weights.sum(), 1)
    )


def count_document_frequencies(
    labelled_df: DataFrame,
    featurize: Callable[[str], np.ndarray],
    num_classes: int,
    num_features: int,
) -> np.ndarray:
    """Count the texts that contain each feature, per class, over the full table.

    Args:
        labelled_df: Rows with ``text`` and a ``label`` from 0 to ``num_classes - 1``.
        featurize: Returns a text's distinct feature indices, each from 0 to ``num_features - 1``.
    """

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros((num_classes, num_features), np.int64)
        for batch in batches:
            for text, label in zip(
                decode_utf8(batch["text"]), batch["label"].to_pylist()
            ):
                counts[label][featurize(text)] += 1
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "texts": counts.flat[flat_indices]}
        )

    texts_df = labelled_df.select(encode_utf8("text").alias("text"), "label")
    partial_counts_df = map_batches(
        texts_df, count_partition, "cell bigint, texts bigint"
    )
    flat_indices, sums = (
        partial_counts_df.groupBy("cell").sum("texts").toArrow().columns
    )
    totals = np.zeros((num_classes, num_features), np.int64)
    totals.flat[flat_indices.to_numpy()] = sums.to_numpy()
    return totals


def _collect_lowest_hash_rows(
    candidates_df: DataFrame, max_rows: int, max_bytes: int
) -> list:
    size = F.octet_length("text")
    eligible_df = candidates_df.where(size <= max_bytes)
    ranked = (
        eligible_df.select("draw", "label", size.alias("size"))
        .sort("draw", "label")
        .take(max_rows)
    )
    num_rows = int(
        np.searchsorted(np.cumsum([row.size for row in ranked]), max_bytes, "right")
    )
    if not num_rows:
        return []
    rows = eligible_df.where(
        F.col("draw") <= ranked[num_rows - 1].draw
    ).toLocalIterator()
    return sorted(rows, key=lambda row: (row.draw, row.label))[:num_rows]
