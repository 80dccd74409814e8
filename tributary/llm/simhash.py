"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Fingerprints within a small Hamming distance are within an even smaller distance in at least one
segment. Each segment therefore keys a hash table, every bucket probes the Hamming ball around its
key, and candidates are verified on all 64 bits (Norouzi et al., 2012). No matching pair is missed.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tributary.folders import materialize, scratch_space, new_scratch_folder
from tributary.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    compute_star_edges,
)
from tributary.llm.joins import join_lookup, with_chunk_count
from tributary.llm.workers import Batches, map_batches, apply_text_udf
from tributary.operators.keys import join_salted, with_group_totals

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_PAIRS_PER_BATCH = 2**19

# Longer segments need larger Hamming balls but give sparser buckets. At or above this many distinct
# fingerprints, two segments are cheaper than three.
_TWO_SEGMENT_THRESHOLD = 2**26


class _Segment(NamedTuple):
    """A contiguous bit range of a fingerprint and its Hamming search radius."""

    shift: int
    width: int
    radius: int

    def key(self, fingerprint: Column) -> Column:
        leading = _FINGERPRINT_BITS - self.shift - self.width
        return F.shiftrightunsigned(
            F.shiftleft(fingerprint, leading), _FINGERPRINT_BITS - self.width
        )

    def ball(self) -> Column:
        """Return all XOR masks that flip up to ``radius`` bits."""
        bits = [1 << position for position in range(self.width)]
        masks = [
            sum(flipped)
            for n in range(self.radius + 1)
            for flipped in combinations(bits, n)
        ]
        return F.lit(masks).cast("array<bigint>")


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash from the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null or blank text has fingerprint 0.
    """
    return apply_text_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words), text, "bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` for each row of ``doc_id`` and ``text``.

    ``component_id`` is the smallest id reachable through fingerprints that differ in at most
    ``max_distance`` bits. Blank texts are matched like any others. Rows with a duplicate or null id
    are treated as separate documents; a component with only null ids has a null ``component_id``.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return group_fingerprints(materialize(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row per near-duplicate group, choosing the smallest ``doc_id``."""
    digest = F.xxhash64("text").alias("digest")
    # This composite key distinguishes texts that share an id and sorts null ids last.
    doc_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", digest).alias(
        "doc_id"
    )
    groups = find_near_duplicate_groups(
        docs.select(doc_key, "text"), shingle_words, max_distance
    )
    canonical = (
        groups.where("doc_id = component_id")
        .groupBy("doc_id.doc_id", "doc_id.digest")
        .count()
    )
    join_keys = ["doc_id", "digest"]
    wrapped = docs.select("doc_id", digest, F.struct("*").alias("row"))
    matched = join_lookup(wrapped, canonical, join_keys, "inner")
    deduplicated = matched.where("count > 1").dropDuplicates(join_keys)
    return matched.where("count = 1").unionByName(deduplicated).select("row.*")


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int | None = None,
    chunk_rows: int = 128,
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated before the search, skewed buckets are split into chunks, and each
    task emits only the edges needed to connect its matches.

    Args:
        segments: Number of segments, at least two; by default chosen from the number of
            fingerprints. Like ``chunk_rows``, it affects only performance.
    """
    spark = fingerprints.sparkSession
    roots_folder = new_scratch_folder(spark)
    with scratch_space(spark):
        unique = materialize(fingerprints.select("fingerprint").distinct())
        segments = segments or (3 if unique.count() < _TWO_SEGMENT_THRESHOLD else 2)
        matches = _find_matching_chunks(
            unique,
            _split_into_segments(segments, max_distance),
            max_distance,
            chunk_rows,
        )
        edges = map_batches(
            matches, partial(_find_edges, max_distance=max_distance), EDGE_SCHEMA
        )
        roots = roots_folder.store(
            connected_components(edges).toDF("fingerprint", "root")
        )
    with_roots = join_salted(fingerprints, roots, ["fingerprint"], ["doc_id"], "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    aggregations = {"component_id": (F.min, "doc_id")}
    return with_group_totals(with_roots, ["root"], ["doc_id"], aggregations).select(
        "doc_id", "fingerprint", "component_id"
    )


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    columns = (words[offset:] for offset in range(min(shingle_words, len(words))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*columns)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _split_into_segments(count: int, max_distance: int) -> list[_Segment]:
    """Split the fingerprint bits so that the sum of ``radius + 1`` exceeds ``max_distance``."""
    boundaries = [-(-_FINGERPRINT_BITS * index // count) for index in range(count + 1)]
    return [
        _Segment(low, high - low, (max_distance - index) // count)
        for index, (low, high) in enumerate(pairwise(boundaries))
        if index <= max_distance
    ]


def _find_matching_chunks(
    fingerprints: DataFrame,
    segments: list[_Segment],
    max_distance: int,
    chunk_rows: int,
) -> DataFrame:
    """Return the ``probing`` and ``found`` fingerprints of each chunk pair containing a match."""
    value = F.col("fingerprint")
    keys = F.array(*(segment.key(value) for segment in segments))
    entries = fingerprints.select(value, F.posexplode(keys).alias("segment", "key"))
    hash_table = (
        with_chunk_count(entries, ["segment", "key"], chunk_rows)
        .groupBy("segment", "key", F.pmod(F.xxhash64(value), "chunks").alias("chunk"))
        .agg(F.collect_list(value).alias("found"))
    )
    masks = F.array(*(segment.ball() for segment in segments))[F.col("segment")]
    probe_key = F.col("key").bitwiseXOR(F.col("mask"))
    # Compare each chunk pair once: probe from the lower key, breaking ties by chunk number.
    probes = (
        hash_table.withColumn("mask", F.explode(masks))
        .where(probe_key >= F.col("key"))
        .select(
            "segment",
            probe_key.alias("key"),
            F.when(F.col("mask") == 0, F.col("chunk"))
            .otherwise(0)
            .alias("first_chunk"),
            F.col("found").alias("probing"),
        )
    )

    def has_match(probe: Column) -> Column:
        return F.exists(
            "found",
            lambda other: F.bit_count(probe.bitwiseXOR(other)).between(1, max_distance),
        )

    return (
        probes.join(hash_table, ["segment", "key"])
        .where(
            (F.col("chunk") >= F.col("first_chunk")) & F.exists("probing", has_match)
        )
        .select("probing", "found")
    )


def _find_edges(batches: Batches, max_distance: int) -> Batches:
    for batch in batches:
        sizes = [
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        ]
        slice_ids = np.cumsum(sizes[0] * sizes[1]) // _PAIRS_PER_BATCH
        _, offsets, lengths = np.unique(
            slice_ids, return_index=True, return_counts=True
        )
        for sub_batch in map(batch.slice, offsets, lengths):
            left, right = _expand_candidate_pairs(
                sub_batch["probing"], sub_batch["found"]
            )
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            child, parent = compute_star_edges(left[is_match], right[is_match])
            yield pa.record_batch({"child": child, "parent": parent})


def _expand_candidate_pairs(
    probes: pa.ListArray, candidates: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-row Cartesian product of probes and candidates as two aligned arrays."""
    sizes = candidates.value_lengths().to_numpy()
    rows = probes.value_parent_indices().to_numpy()
    pair_counts = sizes[rows]
    offsets = np.cumsum(sizes)[rows] - np.cumsum(pair_counts)
    indices = np.arange(pair_counts.sum()) + offsets.repeat(pair_counts)
    return (
        probes.flatten().to_numpy().repeat(pair_counts),
        candidates.flatten().to_numpy()[indices],
    )
