"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

Every n-gram in the corpus is counted, with no pruning. The filter is built in shards of bounded
size, each covering one range of 64-bit n-gram hashes. If its measured size allows, the filter is
broadcast and texts are scored without a shuffle. A larger filter stays distributed and lookups are
routed to its shards. Both strategies produce the same results.

Text is tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tributary.folders import materialize
from tributary.llm.bloom import LogFrequencyCode
from tributary.llm.tally import merge_counts_in_batches, merge_counts
from tributary.llm.tokens import distinct, extend
from tributary.llm.workers import (
    BLOCK_BYTES,
    Batches,
    map_batches,
    split_text_batches,
    encode_utf8,
)

_SHARD_SCHEMA = (
    "shard int, filter binary, words binary, word_counts binary, "
    "size bigint, tokens bigint, vocabulary bigint, texts bigint"
)
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

# Unigram hashes are odd, higher-order hashes even. The end token is empty, so no word equals it.
_WORD_FLAG = np.uint64(1)
_END_TOKEN = b""

# Caps the request rows per task to limit skew: every block looks up the most frequent words.
_BLOCKS_PER_TASK = 100_000

# Maps sorted hashes to one row each: the estimated count and, for unigrams, the exact count.
_LookupFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NgramSettings:
    """Configuration for an n-gram model.

    A token's probability is interpolated between its relative frequency given a context and its
    probability given the next shorter context, down to unigrams with add-one smoothing.

    Attributes:
        order: Maximum n-gram length.
        context_weight: Interpolation weight of the relative frequency for a very frequent context.
        half_weight_count: Context count at which the weight is half of ``context_weight``.
        shard_bytes: Input budget per shard, measured as bytes of training text times the order.
    """

    order: int = 2
    context_weight: float = 0.5
    half_weight_count: float = 50.0
    code: LogFrequencyCode = LogFrequencyCode()
    shard_bytes: int = 24 * 2**20


@dataclass(frozen=True)
class NgramModel:
    """A fitted model, with its materialized ``shards`` and their total ``size`` in bytes."""

    shards: DataFrame
    size: int
    scorer: _Scorer

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: NgramSettings = NgramSettings()
    ) -> NgramModel:
        """Count the n-grams in ``text``. Nulls are treated as empty; duplicate rows all count."""
        texts = docs.select(encode_utf8("text").alias("text"))
        num_shards = 1 + settings.order * _total_bytes(texts) // settings.shard_bytes
        partial_counts = map_batches(
            texts,
            partial(_count_ngrams, order=settings.order, shards=num_shards),
            "shard int, keys binary, counts binary",
        )

        def build_shard(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Batches:
            yield _build_shard(key[0], batches, settings.code)

        by_shard = partial_counts.repartition(num_shards, "shard").groupBy("shard")
        shards = materialize(by_shard.applyInArrow(build_shard, _SHARD_SCHEMA))
        totals = shards.groupBy().sum("size", "tokens", "vocabulary", "texts").first()
        size, *totals = (total or 0 for total in totals)
        return cls(shards, size, _Scorer(settings, num_shards, *totals))

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return self.scorer.tokens

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = 256 * 2**20
    ) -> DataFrame:
        """Score each (``doc_id``, ``text``) row. A null text consists of only the end token.

        ``score`` is the model's log10 probability of the whole text. ``base_score`` uses exact
        add-one unigram counts, as a baseline for the gain from context and the filter's error.
        ``n_known`` of the ``n_tokens`` were seen in training. An empty model gives 0 for both scores.
        """
        texts = docs.select(
            F.col("doc_id").cast("bigint"), encode_utf8("text").alias("text")
        )
        if self.size <= max_broadcast_bytes:
            return self._score_by_broadcast(texts)
        return self._score_by_routing(texts)

    def _score_by_broadcast(self, texts: DataFrame) -> DataFrame:
        scorer = self.scorer
        broadcast = texts.sparkSession.sparkContext.broadcast
        shards = {
            row.shard: broadcast(row.asDict()) for row in self.shards.toLocalIterator()
        }

        def lookup_counts(keys: np.ndarray) -> np.ndarray:
            counts = np.zeros((len(keys), 2))
            for shard_id, span in _shard_slices(keys, scorer.shards):
                if shard_id in shards:
                    counts[span] = scorer.probe(shards[shard_id].value, keys[span])
            return counts

        def score_batches(batches: Batches) -> Batches:
            return (
                scorer.score(block, lookup_counts)
                for block in split_text_batches(batches)
            )

        return map_batches(texts, score_batches, _SCORE_SCHEMA)

    def _score_by_routing(self, texts: DataFrame) -> DataFrame:
        """Score texts in blocks, routing one lookup per block and distinct n-gram to its shard."""
        scorer = self.scorer
        total_bytes = _total_bytes(texts)
        num_blocks = 1 + total_bytes // BLOCK_BYTES
        load = (
            scorer.settings.order
            * total_bytes
            / (scorer.shards * scorer.settings.shard_bytes)
        )
        num_replicas = math.ceil(max(load, num_blocks / _BLOCKS_PER_TASK))
        blocks = texts.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), num_blocks)
        )
        requests = (
            blocks.groupBy("block")
            .applyInArrow(
                lambda block: scorer.ask(block), "block bigint, shard int, keys binary"
            )
            .withColumn("replica", (F.col("block") % num_replicas).cast("int"))
        )
        replica = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        responses = (
            requests.groupBy("shard", "replica")
            .cogroup(
                self.shards.withColumn("replica", replica).groupBy("shard", "replica")
            )
            .applyInArrow(
                lambda shard_requests, shard: scorer.answer(shard_requests, shard),
                "block bigint, shard int, counts binary",
            )
        )
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, counts: scorer.finish(block, counts), _SCORE_SCHEMA
        )


@dataclass(frozen=True)
class _Scorer:
    """The scoring logic and model metadata that tasks need in addition to the shards."""

    settings: NgramSettings
    shards: int
    tokens: int
    vocabulary: int
    texts: int

    def probe(self, shard: dict, keys: np.ndarray) -> np.ndarray:
        """Look up the estimated counts and exact unigram counts of ``keys`` in one shard."""
        counts = np.zeros((len(keys), 2))
        counts[:, 0] = self.settings.code.estimate(
            _decode_uint64_array(shard["filter"]), keys
        )
        words = _decode_uint64_array(shard["words"])
        unigram_indices = np.flatnonzero(keys & _WORD_FLAG)
        if words.size:
            positions = np.minimum(
                np.searchsorted(words, keys[unigram_indices]), len(words) - 1
            )
            is_known = words[positions] == keys[unigram_indices]
            counts[unigram_indices, 1] = (
                _decode_uint64_array(shard["word_counts"])[positions] * is_known
            )
        return counts

    def score(self, block: pa.RecordBatch, lookup_counts: _LookupFn) -> pa.RecordBatch:
        """Score a block of texts, returning one row per text."""
        keys, starts = _hash_ngrams(block["text"], self.settings.order)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        estimated, exact = lookup_counts(unique_keys).T
        probabilities = self._interpolate(estimated[inverse], starts)
        exact = exact[inverse[0]]
        per_token = {
            "n_tokens": np.ones(len(exact), np.int64),
            "n_known": (exact > 0).astype(np.int64),
            "base_score": np.log10(self._add_one(exact)),
            "score": np.log10(probabilities),
        }
        sums = {
            name: np.add.reduceat(values, starts) for name, values in per_token.items()
        }
        return pa.record_batch({"doc_id": block["doc_id"], **sums})

    def ask(self, block: pa.Table) -> pa.Table:
        """Build one lookup request per shard from a block's distinct keys."""
        keys = distinct(_hash_ngrams(block["text"], self.settings.order)[0].ravel())
        requests = pa.table(_split_by_shard(self.shards, keys=keys))
        return requests.add_column(
            0, "block", pa.repeat(block["block"][0], len(requests))
        )

    def answer(self, requests: pa.Table, shard: pa.Table) -> pa.Table:
        """Replace the requested keys with their counts. A shard with no n-grams has no row."""
        shard_rows = shard.to_pylist()
        counts = [
            (
                self.probe(shard_rows[0], keys)
                if shard_rows
                else np.zeros((len(keys), 2))
            ).tobytes()
            for keys in map(_decode_uint64_array, requests["keys"].to_pylist())
        ]
        responses = requests.select(["block", "shard"])
        return responses.append_column("counts", pa.array(counts, pa.binary()))

    def finish(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Score a block using the responses to its lookup requests."""
        counts = np.frombuffer(
            b"".join(responses.sort_by("shard")["counts"].to_pylist())
        )
        [texts] = block.combine_chunks().to_batches()
        return pa.table(self.score(texts, lambda _: counts.reshape(-1, 2)))

    def _add_one(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.tokens + self.vocabulary + 1)

    def _interpolate(self, counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
        settings = self.settings
        capped_counts = np.minimum(counts[0], self.tokens)
        probabilities = self._add_one(capped_counts)
        for estimate in counts[1:]:
            context = np.roll(capped_counts, 1)
            context[starts] = self.texts
            # An n-gram cannot be more frequent than its parts; this removes many false positives.
            capped_counts = np.minimum(estimate, np.minimum(capped_counts, context))
            weight = (
                settings.context_weight
                * context
                / (context + settings.half_weight_count)
            )
            probabilities = (
                weight * capped_counts / np.maximum(context, 1)
                + (1 - weight) * probabilities
            )
        return probabilities


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram ending at each token for every n, and each text's offset."""
    token_hashes = [
        np.fromiter(
            map(xxh3_64_intdigest, [*text.lower().split(), _END_TOKEN]), np.uint64
        )
        for text in texts.to_pylist()
    ]
    starts = np.cumsum([0, *map(len, token_hashes[:-1])])
    keys = [np.concatenate(token_hashes) | _WORD_FLAG]
    for _ in range(1, order):
        contexts = np.roll(keys[-1], 1)
        contexts[starts] = len(keys)
        keys.append(extend(contexts, keys[0]) & ~_WORD_FLAG)
    return np.stack(keys), starts


def _count_ngrams(batches: Batches, order: int, shards: int) -> Batches:
    block_counts = (
        np.unique(_hash_ngrams(block["text"], order)[0], return_counts=True)
        for block in split_text_batches(batches)
    )
    for keys, counts in merge_counts_in_batches(block_counts):
        # Each batch covers a bounded amount of text, so its counts fit in 32 bits.
        yield pa.record_batch(
            _split_by_shard(shards, keys=keys, counts=counts.astype(np.uint32))
        )


def _build_shard(
    shard_id: pa.Scalar, batches: Batches, code: LogFrequencyCode
) -> pa.RecordBatch:
    partial_counts = (
        (_decode_uint64_array(keys.as_py()), np.frombuffer(counts.as_py(), np.uint32))
        for batch in batches
        for keys, counts in zip(batch["keys"], batch["counts"])
    )
    keys = counts = np.zeros(0, np.uint64)
    for batch_counts in merge_counts_in_batches(partial_counts):
        keys, counts = merge_counts([(keys, counts), batch_counts])
    is_word = (keys & _WORD_FLAG).astype(bool)
    arrays = {
        "filter": code.build(keys, counts),
        "words": keys[is_word],
        "word_counts": counts[is_word],
    }
    totals = {
        "size": sum(array.nbytes for array in arrays.values()),
        "tokens": counts[is_word].sum(),
        "vocabulary": is_word.sum(),
        "texts": counts[keys == xxh3_64_intdigest(_END_TOKEN) | _WORD_FLAG].sum(),
    }
    return pa.record_batch(
        {"shard": pa.repeat(shard_id, 1)}
        | {name: [array.tobytes()] for name, array in arrays.items()}
        | {name: [int(total)] for name, total in totals.items()}
    )


def _shard_slices(keys: np.ndarray, shards: int) -> list[tuple[int, slice]]:
    """Partition sorted keys by shard, returning (shard id, slice of ``keys``) pairs."""
    shard_ids = (((keys >> 32) * np.uint64(shards)) >> 32).view(np.int64)
    boundaries = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=shards)).tolist()
    return [
        (int(shard_ids[start]), slice(start, end))
        for start, end in pairwise(boundaries)
    ]


def _split_by_shard(shards: int, **arrays: np.ndarray) -> dict[str, pa.Array]:
    """Return one row per shard of the sorted ``keys``, with its slice of each array as bytes."""
    shard_ids, spans = zip(*_shard_slices(arrays["keys"], shards))
    return {"shard": pa.array(shard_ids, pa.int32())} | {
        name: pa.array([array[span].tobytes() for span in spans])
        for name, array in arrays.items()
    }


def _decode_uint64_array(content: bytes) -> np.ndarray:
    return np.frombuffer(content, np.uint64)


def _total_bytes(texts: DataFrame) -> int:
    """Sum text bytes, plus 8 per end token so empty texts count toward block and shard sizes."""
    return texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
