"""Test the pipeline end to end on a corpus with synthetic toxic, low-quality and duplicate text."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.samples import make_df, values
from tributary.llm.queries import fit_toxicity

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def write_corpus(folder, docs, labels: list[dict]) -> str:
    (folder / "documents.parquet").write(docs)
    (folder / "labels.parquet").write(make_df(folder.spark, LABELS_SCHEMA, labels))
    return folder.path


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean = [prose(n, 600) for n in range(100)]
    toxic = [f"{prose(n, 600)} zorgling" for n in range(100, 130)]
    low_quality = [prose(n, 600).replace(" ", "$$$ ") for n in range(130, 160)]
    duplicates = [clean[0], f"{clean[1]} ta", clean[2].replace(" ", "\n")]
    texts = [*clean, *toxic, *low_quality, *duplicates, *EDGE_CASE_TEXTS]
    docs = documents(spark, texts, source=["web", "books", None] * len(texts))
    docs = docs.union(docs.where("doc_id = 3"))
    labels = [
        {"doc_id": n, "quality": int(n < 130), "toxic": int(100 <= n < 130)}
        for n in range(160)
        if n % 4
    ]
    data_dir = write_corpus(folder, docs, [*labels, {}, {"doc_id": 4}])
    out_dir = folder / "out"

    pieces = corpus_pipeline.run(spark, data_dir, out_dir.path)
    results = [
        spark.read.parquet((out_dir / name).path)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(result.dtypes == docs.dtypes for result in results)
    non_toxic_ids, high_quality_ids, deduped_ids, mixed_ids = (
        values(result, "doc_id") for result in results
    )
    generated_ids = set(range(len(texts) - len(EDGE_CASE_TEXTS)))
    assert non_toxic_ids == sorted([3, *range(100), *range(130, len(texts))])
    assert generated_ids.intersection(high_quality_ids) == {*range(100), 160, 161, 162}
    assert [doc_id for doc_id in deduped_ids if doc_id in generated_ids] == [
        *range(100)
    ]
    assert set(mixed_ids) <= set(deduped_ids) and {
        *map(mixed_ids.count, mixed_ids)
    } == {1, 2}
    assert values(pieces.where("piece = 0"), "doc_id") == mixed_ids
    assert pieces.where("length(ids) != 4 * length OR offset + length > 2048").isEmpty()


def test_empty_corpus_passes_through_all_stages(spark, folder):
    assert corpus_pipeline.run(
        spark, write_corpus(folder, documents(spark, []), [])
    ).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, folder):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = documents(spark, map(prose, range(150)))
    toxic_ids = set(values(docs.where(is_held_out), "doc_id"))
    docs = docs.withColumn(
        "text", F.concat_ws(" ", "text", F.when(is_held_out, "zorgling"))
    )
    labels = [{"doc_id": n, "toxic": int(n in toxic_ids)} for n in range(150)]
    assert fit_toxicity(spark, write_corpus(folder, docs, labels)).examine(
        "zorgling"
    ) == (0.0, [])
