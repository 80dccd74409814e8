"""Detect toxic passages and use them to score texts.

Each token is scored by its log-odds of coming from a toxic text, smoothed by a Dirichlet prior
(Monroe et al., 2008). A scan finds all maximal-scoring segments of a text. An extreme-value null
model fitted on clean texts then gives their significance for that text length, so a long text
neither dilutes an insult nor becomes a false positive by chance. Since writers tend to repeat
words, a repeated word counts as evidence only within a significant passage, and its k-th counted
occurrence contributes 1/k of its log-odds.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tributary.folders import materialize, scratch_space, new_scratch_folder
from tributary.llm.calibration import SigmoidCalibrator
from tributary.llm.joins import join_lookup
from tributary.llm.segments import ExtremeValueModel, Segment, find_maximal_segments
from tributary.llm.tally import Counts, merge_counts_in_batches
from tributary.llm.tokens import Tokens, distinct, extend
from tributary.llm.workers import (
    BLOCK_BYTES,
    Batches,
    decode_utf8,
    map_batches,
    apply_text_udf,
    encode_utf8,
)
from tributary.operators.keys import with_group_totals

_ASSESSMENT_SCHEMA = (
    "struct<score: double, "
    "passages: array<struct<start: bigint, end: bigint, log_odds: double, e_value: double>>>"
)
_HITS_SCHEMA = (
    "struct<places: array<bigint>, words: array<bigint>, scores: array<double>>"
)
_HITS_ARROW_TYPE = pa.struct(
    {
        "places": pa.list_(pa.int64()),
        "words": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
_SCAN_SCHEMA = f"label int, weight double, tokens bigint, scores array<double>, hits {_HITS_SCHEMA}"

# Each token has two forms: its full spelling and its stem, which covers unseen inflections.
_FORM_STEM_LENGTHS = (None, 5)

# A form's log-odds on all data, plus leave-one-out variants excluding one clean or one toxic text.
_VARIANTS = ("all", "less_one_clean", "less_one_toxic")
_BYTES_PER_FORM = 8 * (1 + len(_VARIANTS))

# Per-row overhead, so that empty texts also count towards the block size.
_ROW_BYTES = 64

_SHINGLE_TOKENS = 5
_EVIDENCE_DECIMALS = 2


@dataclass(frozen=True)
class TokenScoring:
    """Parameters for converting counts into token scores.

    Attributes:
        prior: Dirichlet pseudo-counts per form, split in proportion to class size.
        caution: Number of standard errors subtracted from the log-odds.
        floor: Minimum log-odds for a token to count as toxic.
        neutral: Score of all other tokens. Controls how far a passage extends.
    """

    prior: float = 4.0
    caution: float = 1.5
    floor: float = 0.5
    neutral: float = -0.2

    def log_odds(self, toxic: Column, clean: Column, toxic_share: float) -> Column:
        """Compute a form's score from its toxic and clean document frequencies."""
        toxic = F.greatest(toxic, F.lit(0)) + self.prior * toxic_share
        clean = F.greatest(clean, F.lit(0)) + self.prior * (1 - toxic_share)
        estimate = F.log(toxic / clean) - math.log(toxic_share / (1 - toxic_share))
        return estimate - self.caution * F.sqrt(1 / toxic + 1 / clean)


class Hits(NamedTuple):
    """Token positions, hashes and scores of the toxic tokens in a text."""

    places: np.ndarray
    words: np.ndarray
    scores: np.ndarray

    def segments(self, neutral_score: float) -> list[Segment]:
        """Return the maximal-scoring segments, giving all other tokens ``neutral_score``."""
        if not self.places.size:
            return []
        # Collapse each run of neutral tokens into one item preceding the next toxic token.
        gap_scores = neutral_score * (np.diff(self.places, prepend=-1) - 1)
        items = np.column_stack([gap_scores, self.scores]).ravel().tolist()
        positions = self.places.tolist()
        return [
            Segment(positions[start // 2], positions[end // 2 - 1] + 1, score)
            for start, end, score in find_maximal_segments(items)
        ]

    def counted(self, passages: Sequence[Segment] = ()) -> Hits:
        """Keep the first occurrence of each word and all occurrences within ``passages``."""
        boundaries = [
            boundary for start, end, _ in passages for boundary in (start, end)
        ]
        keep_mask = np.searchsorted(boundaries, self.places, "right") % 2 == 1
        keep_mask[np.unique(self.words, return_index=True)[1]] = True
        return Hits(*(column[keep_mask] for column in self))

    def pooled(self) -> Hits:
        """Merge each word's hits into its first occurrence, weighting the k-th hit by 1/k."""
        _, first_indices, counts = np.unique(
            self.words, return_index=True, return_counts=True
        )
        order = np.argsort(first_indices)
        first_indices = first_indices[order]
        counts = counts[order]
        weights = np.cumsum(1 / np.arange(1, counts.max(initial=0) + 1))[counts - 1]
        return Hits(
            self.places[first_indices],
            self.words[first_indices],
            self.scores[first_indices] * weights,
        )


@dataclass(frozen=True)
class Lexicon:
    """Hashes of potentially toxic token ``forms``, in ascending order, and their log-odds."""

    forms: np.ndarray
    log_odds: np.ndarray
    scoring: TokenScoring

    def hits(self, tokens: Tokens) -> Hits:
        """Return the tokens that have a form scoring at least ``scoring.floor``."""
        if not self.forms.size:
            return Hits(*np.zeros((3, 0), np.int64))
        forms = _hash_token_forms(tokens)
        indices = np.minimum(np.searchsorted(self.forms, forms), len(self.forms) - 1)
        scores = np.where(
            self.forms[indices] == forms, self.log_odds[indices], -np.inf
        ).max(axis=0)
        positions = np.flatnonzero(scores >= self.scoring.floor)
        return Hits(positions, forms[0, positions], scores[positions])


@dataclass(frozen=True)
class StoredLexicon:
    """A lexicon too large to broadcast, stored as a ``table`` of each ``form`` and its log-odds."""

    table: DataFrame
    scoring: TokenScoring

    def map_blocks(
        self,
        texts: DataFrame,
        func: Callable[[pa.Table, list[Lexicon]], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to each block of rows and the lexicons for the forms in its ``text``.

        Each form is looked up once per block. Rows are assigned to blocks by position rather than
        content, so duplicates cause no skew, and are materialized so retries see the same blocks.
        """
        indexed = materialize(
            texts.withColumn("block", F.monotonically_increasing_id())
        )
        total_bytes = (
            indexed.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
        )
        blocks = indexed.withColumn(
            "block", F.pmod(F.xxhash64("block"), 1 + total_bytes // BLOCK_BYTES)
        )

        def extract_forms(block: pa.Table) -> pa.Table:
            per_row = [
                _hash_token_forms(Tokens(text)).ravel()
                for text in decode_utf8(block["text"])
            ]
            forms = distinct(np.concatenate(per_row))
            return pa.table(
                {"asker": pa.repeat(block["block"][0], len(forms)), "form": forms}
            )

        by_block = blocks.select("block", "text").groupBy("block")
        matches = by_block.applyInArrow(
            extract_forms, "asker bigint, form bigint"
        ).join(self.table, "form")
        to_lexicons = partial(_build_lexicons, scoring=self.scoring)
        cogrouped = blocks.groupBy("block").cogroup(matches.groupBy("asker"))
        return cogrouped.applyInArrow(
            lambda block, entries: func(block, to_lexicons(entries)), schema
        )


@dataclass(frozen=True)
class ToxicityScorer:
    """A fitted toxicity model covering every form whose log-odds meet the scoring floor."""

    lexicon: Lexicon | StoredLexicon
    chance: ExtremeValueModel
    calibration: SigmoidCalibrator

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        scoring: TokenScoring = TokenScoring(),
        max_broadcast_bytes: int = 32 * 2**20,
    ) -> ToxicityScorer:
        """Fit on all rows of ``text`` and ``label`` (1 for toxic, 0 for clean).

        Rows with other labels are ignored. A group of exact or near duplicates counts as about one
        text. If either class is missing, every text scores 0. A lexicon larger than
        ``max_broadcast_bytes`` stays in storage and is queried with a join, with the same results.
        """
        folder = new_scratch_folder(labelled.sparkSession)
        with scratch_space(labelled.sparkSession):
            texts = _with_duplicate_weights(labelled.where("label IN (0, 1)"))
            partial_counts = map_batches(
                texts, _count_forms, "form bigint, clean double, toxic double"
            )
            sums = (F.round(F.sum(name), 6).alias(name) for name in ("clean", "toxic"))
            counts = materialize(partial_counts.groupBy("form").agg(*sums))
            clean_total, toxic_total = counts.agg(
                F.sum("clean"), F.sum("toxic")
            ).first()
            if not clean_total or not toxic_total:
                empty_lexicon = Lexicon(np.zeros(0, np.int64), np.zeros(0), scoring)
                return cls(
                    empty_lexicon,
                    ExtremeValueModel(scoring.floor, 1, 1),
                    SigmoidCalibrator(0, -math.inf),
                )
            table = _select_toxic_forms(
                counts, round(clean_total, 3), round(toxic_total, 3), scoring
            )
            size_bytes, table = _BYTES_PER_FORM * folder.write(table), folder.read(
                table.schema
            )
            if size_bytes <= max_broadcast_bytes:
                lexicons = _build_lexicons(table.toArrow(), scoring)
                lexicon, scanned = lexicons[0], _scan_by_broadcast(texts, lexicons)
            else:
                lexicon = StoredLexicon(table, scoring)
                scanned = lexicon.map_blocks(texts, _scan_texts, _SCAN_SCHEMA)
            return cls(lexicon, *_calibrate(materialize(scanned), scoring))

    def with_assessment(
        self, df: DataFrame, text: Column | str, output_col: str
    ) -> DataFrame:
        """Add the result of ``assess`` as ``output_col``. Supports lexicons of any size."""
        if isinstance(self.lexicon, Lexicon):
            return df.withColumn(output_col, self.assess(text))
        null_model = self.chance
        calibration = self.calibration
        return_type = DataType.fromDDL(_ASSESSMENT_SCHEMA)
        arrow_type = to_arrow_type(return_type)

        def assess_block(block: pa.Table, lexicons: list[Lexicon]) -> pa.Table:
            examine = ToxicityScorer(lexicons[0], null_model, calibration).examine
            assessments = pa.array(map(examine, decode_utf8(block["text"])), arrow_type)
            return block.select(["row"]).append_column("found", assessments)

        wrapped = df.select(encode_utf8(text).alias("text"), F.struct("*").alias("row"))
        schema = wrapped.select("row").schema.toNullable().add("found", return_type)
        assessed = self.lexicon.map_blocks(wrapped, assess_block, schema)
        output_row = F.col("row").withField(output_col, F.col("found"))
        return assessed.select(output_row.alias("row")).select("row.*")

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (the probability that the text is toxic) and ``passages``.

        Passages are segments with an ``e_value`` below 1, i.e. expected less than once in a clean
        text of the same length. ``start`` and ``end`` are zero-based character offsets, with
        ``end`` exclusive. Null or empty text has no passages and scores like any text without
        toxic tokens. A stored lexicon cannot be used in a column expression; use
        ``with_assessment`` instead.
        """
        self._require_local_lexicon()
        return apply_text_udf(self.examine, text, _ASSESSMENT_SCHEMA)

    def examine(self, text: str) -> tuple[float, list[tuple[int, int, float, float]]]:
        """Return the score and passages for a single string, as described in ``assess``."""
        self._require_local_lexicon()
        tokens = Tokens(text)
        hits = self.lexicon.hits(tokens)
        neutral_score = self.lexicon.scoring.neutral
        evidence, significant = _compute_evidence(
            hits, len(tokens), self.chance, neutral_score
        )
        passages = []
        for start, end, score in significant:
            e_value = math.exp(-self.chance.surprise(score, len(tokens)))
            passages.append(
                (int(tokens.starts[start]), int(tokens.ends[end - 1]), score, e_value)
            )
        return self.calibration(math.log1p(evidence)), passages

    def _require_local_lexicon(self) -> None:
        if isinstance(self.lexicon, StoredLexicon):
            raise ValueError(
                "the lexicon is too large to broadcast: use with_assessment"
            )


def _compute_evidence(
    hits: Hits, num_tokens: int, null_model: ExtremeValueModel, neutral_score: float
) -> tuple[float, list[Segment]]:
    """Return a text's toxicity evidence and its significant passages, which all contribute."""
    if not hits.places.size:
        return 0.0, []
    passages = [
        seg
        for seg in hits.segments(neutral_score)
        if null_model.surprise(seg.score, num_tokens) > 0
    ]
    segments = hits.counted(passages).pooled().segments(neutral_score)
    return null_model.evidence((seg.score for seg in segments), num_tokens), passages


def _hash_token_forms(tokens: Tokens) -> np.ndarray:
    return np.array([tokens.hashes(length) for length in _FORM_STEM_LENGTHS]).view(
        np.int64
    )


def _min_shingle_hash(text: str) -> int:
    """Return a MinHash value shared by exact duplicates and most near duplicates."""
    hashes = Tokens(text).hashes()
    width = min(_SHINGLE_TOKENS, len(hashes))
    if not width:
        return 0
    columns = (
        hashes[offset : len(hashes) - width + offset + 1] for offset in range(width)
    )
    return int(reduce(extend, columns).view(np.int64).min())


def _with_duplicate_weights(labelled: DataFrame) -> DataFrame:
    """Add a ``weight`` column holding the inverse size of each text's near-duplicate group.

    Without it, every rare word in a heavily duplicated toxic text would look toxic.
    """
    texts = labelled.select(
        encode_utf8("text").alias("text"), F.col("label").cast("int")
    )
    texts = texts.withColumn("digest", F.xxhash64("text", "label"))
    minhash = apply_text_udf(
        _min_shingle_hash, F.col("text").cast("string"), "bigint"
    ).alias("family")
    keyed = texts.select("digest", "label", minhash)
    digest_counts = materialize(keyed.groupBy(*keyed.columns).count())
    group_sizes = with_group_totals(
        digest_counts, ["family", "label"], ["digest"], {"size": (F.sum, "count")}
    )
    weights = group_sizes.where("size > 1").select(
        "digest", (1 / F.col("size")).alias("weight")
    )
    return (
        join_lookup(texts, weights, ["digest"], "left")
        .fillna(1.0, "weight")
        .drop("digest")
    )


def _count_forms(batches: Batches) -> Batches:
    """Compute weighted document frequencies by label, counting each form once per text."""

    def count_text_forms(text: str, label: int, weight: float) -> Counts:
        forms = distinct(_hash_token_forms(Tokens(text)).ravel())
        counts = np.zeros((len(forms), 2))
        counts[:, label] = weight
        return forms, counts

    partials = (
        count_text_forms(*row)
        for batch in batches
        for row in zip(
            decode_utf8(batch["text"]),
            batch["label"].tolist(),
            batch["weight"].tolist(),
        )
    )
    for forms, counts in merge_counts_in_batches(partials):
        yield pa.record_batch(
            {"form": forms, "clean": counts[:, 0], "toxic": counts[:, 1]}
        )


def _select_toxic_forms(
    counts: DataFrame, clean_total: float, toxic_total: float, scoring: TokenScoring
) -> DataFrame:
    """Select all forms, however rare, with any log-odds variant at or above ``scoring.floor``."""
    log_odds = partial(
        scoring.log_odds, toxic_share=toxic_total / (clean_total + toxic_total)
    )
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    return counts.select(
        "form",
        log_odds(toxic_count, clean_count).alias("all"),
        log_odds(toxic_count, clean_count - 1).alias("less_one_clean"),
        log_odds(toxic_count - 1, clean_count).alias("less_one_toxic"),
    ).where(F.greatest(*_VARIANTS) >= scoring.floor)


def _build_lexicons(table: pa.Table, scoring: TokenScoring) -> list[Lexicon]:
    """Build one lexicon per log-odds variant."""
    table = table.sort_by("form")
    forms = table["form"].to_numpy()
    return [Lexicon(forms, table[variant].to_numpy(), scoring) for variant in _VARIANTS]


def _scan_texts(texts: pa.Table, lexicons: list[Lexicon]) -> pa.Table:
    """Replace each text with its token count, ``hits`` and first-occurrence segment ``scores``."""
    _, *lexicon_by_label = lexicons
    token_counts, scores, hit_records = [], [], []
    for tokens, label in zip(
        map(Tokens, decode_utf8(texts["text"])), texts["label"].to_pylist()
    ):
        lexicon = lexicon_by_label[label]
        hits = lexicon.hits(tokens)
        token_counts.append(len(tokens))
        scores.append(
            [seg.score for seg in hits.counted().segments(lexicon.scoring.neutral)]
        )
        hit_records.append(hits._asdict())
    return (
        texts.select(["label", "weight"])
        .append_column("tokens", pa.array(token_counts, pa.int64()))
        .append_column("scores", pa.array(scores, pa.list_(pa.float64())))
        .append_column("hits", pa.array(hit_records, _HITS_ARROW_TYPE))
    )


def _scan_by_broadcast(texts: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    broadcast_lexicons = texts.sparkSession.sparkContext.broadcast(lexicons)

    def scan(batches: Batches) -> Batches:
        for batch in batches:
            yield from _scan_texts(
                pa.table(batch), broadcast_lexicons.value
            ).to_batches()

    return map_batches(texts, scan, _SCAN_SCHEMA)


def _calibrate(
    scanned: DataFrame, scoring: TokenScoring
) -> tuple[ExtremeValueModel, SigmoidCalibrator]:
    """Fit the null model on clean texts, then the evidence-to-probability calibrator on all."""
    floor = scoring.floor
    excess = F.aggregate(
        "scores", F.lit(0.0), lambda total, score: total + score - floor
    )
    terms = (F.col("tokens"), F.size("scores"), excess)
    totals = scanned.where("label = 0").agg(
        *(F.sum(F.col("weight") * term) for term in terms)
    )
    null_model = ExtremeValueModel.fit(
        floor, *(round(total, 3) for total in totals.first())
    )

    def compute_row_evidence(hit_record: dict[str, list], num_tokens: int) -> float:
        hits = Hits(**{name: np.array(column) for name, column in hit_record.items()})
        return _compute_evidence(hits, num_tokens, null_model, scoring.neutral)[0]

    def add_evidence(batches: Batches) -> Batches:
        for batch in batches:
            evidence = map(
                compute_row_evidence, batch["hits"].tolist(), batch["tokens"].tolist()
            )
            # Log scaling and rounding leave at most a few thousand distinct values to collect.
            rounded = np.log1p(np.fromiter(evidence, float)).round(_EVIDENCE_DECIMALS)
            yield batch.select(["label", "weight"]).append_column(
                "evidence", pa.array(rounded)
            )

    scored = map_batches(
        scanned, add_evidence, "label int, weight double, evidence double"
    )
    histogram = (
        scored.groupBy("evidence", "label").agg(F.round(F.sum("weight"), 6)).collect()
    )
    return null_model, SigmoidCalibrator.fit(*np.array(sorted(histogram)).T)
