"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory described in
``queries``, which holds the filters' training tables. All but the last return rows of ``docs``
unchanged, including any extra columns. Null text is treated as empty, and empty input produces
empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.folders import Folder, scratch_space, new_scratch_folder
from tributary.llm import queries
from tributary.llm.mixing import mix_documents
from tributary.llm.packing import pack_pieces
from tributary.llm.simhash import drop_near_duplicates
from tributary.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents more likely clean than toxic, or all if there is no usable training data."""
    wrapped = docs.select(F.struct("*").alias("doc"))
    assessed = queries.fit_toxicity(spark, data_dir).with_assessment(
        wrapped, "doc.text", "found"
    )
    return assessed.where(F.col("found.score") < queries.TOXICITY_THRESHOLD).select(
        "doc.*"
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold, or all if there are no labels."""
    return docs.where(
        queries.fit_quality(spark, data_dir).score("text") >= queries.QUALITY_THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per group of exact or near duplicates, including identical rows."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents according to the training mix, preserving their ids."""
    return mix_documents(docs, queries.SOURCE_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's pieces with their token ids and positions in the packed sequences."""
    return pack_pieces(queries.training_pieces(docs), queries.SEQUENCE_TOKENS)


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply named stages to ``documents``, writing each result as Parquet for the next to read.

    Args:
        out_dir: Output directory, with a new subfolder per stage. Defaults to a scratch folder
            that lasts for the lifetime of the application.
    """
    output_folder = (
        Folder(spark, str(out_dir)) if out_dir else new_scratch_folder(spark)
    )
    docs = read_table(spark, data_dir, "documents")
    for name, stage in stages:
        with scratch_space(spark):
            docs = (output_folder / name).store(stage(spark, docs, data_dir))
    return docs
