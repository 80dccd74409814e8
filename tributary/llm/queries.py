"""Jobs that apply the operators, with production settings, to the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html). Jobs that fit a model
exclude a fixed fold of the documents from training, flag it as ``held_out`` and score it with the
rest, so that accuracy can be evaluated from the output.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.embedding_dedup import find_near_duplicate_vectors
from tributary.llm.extraction import extract_main_text
from tributary.llm.joins import join_lookup
from tributary.llm.language import LanguageIdentifier
from tributary.llm.mixing import MixSettings, sample_copy_counts
from tributary.llm.neighbours import find_nearest_neighbours
from tributary.llm.ngram_model import NgramModel
from tributary.llm.packing import pack_pieces
from tributary.llm.pieces import tokenize_and_split
from tributary.llm.quality import QualityClassifier
from tributary.llm.simhash import find_near_duplicate_groups
from tributary.llm.toxicity import ToxicityScorer
from tributary.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SOURCE_MIX = MixSettings(weights=(5, 2, 1), total_share=1.5, max_repeats=2)
SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50
DUPLICATE_COSINE_THRESHOLD = 0.98


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's most likely language, with its probability."""
    docs = read_table(spark, data_dir, "documents")
    prediction = LanguageIdentifier.fit(docs.where(~_is_held_out())).predict("text")
    return docs.select("doc_id", _is_held_out(), prediction.alias("best")).select(
        "doc_id", "held_out", F.col("best.lang").alias("lang_pred"), "best.score"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under an n-gram model of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7, fold=2)
    model = NgramModel.fit(docs.where(~held_out))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality and its predicted label."""
    score = fit_quality(spark, data_dir).score("text").alias("score")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(), score
    )
    return scored.select("*", _predict_label(QUALITY_THRESHOLD))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and supporting passages."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = fit_toxicity(spark, data_dir).with_assessment(docs, "text", "found")
    return scored.select("doc_id", "found.*").select(
        "doc_id",
        _is_held_out(),
        "score",
        _predict_label(TOXICITY_THRESHOLD),
        "passages",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to the training mix, including repeats."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    sampled = sample_copy_counts(read_table(spark, data_dir, "documents"), SOURCE_MIX)
    return sampled.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbours, among all vectors, of each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(queries, vectors, NUM_NEIGHBOURS)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to a group of near duplicates with the same label."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), DUPLICATE_COSINE_THRESHOLD
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, without its token ids."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces, each with an ``ids_crc32`` checksum of its token ids.

    Args:
        tokenizer_dir: Directory containing the tokenizer file. Defaults to ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_and_split(docs, path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def fit_quality(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the quality model on the labelled documents that are not held out."""
    return QualityClassifier.fit(_load_training_texts(spark, data_dir, "quality"))


def fit_toxicity(spark: SparkSession, data_dir: str) -> ToxicityScorer:
    """Fit the toxicity model on the labelled documents that are not held out."""
    return ToxicityScorer.fit(_load_training_texts(spark, data_dir, "toxic"))


def _load_training_texts(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load labelled training texts, deduplicating identical labels but keeping conflicting ones."""
    labels = read_table(spark, data_dir, "labels").where(~_is_held_out())
    labels = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return join_lookup(docs, labels, ["doc_id"], "inner").drop("doc_id")


def _is_held_out(folds: int = 5, fold: int = 0) -> Column:
    """Return whether a document is in the held-out fold; false if ``doc_id`` is null."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _predict_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
