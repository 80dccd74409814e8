"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
        AND IF(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), 0) >= 0.98
),
reached AS (
    SELECT vec_id, vec_id AS relative FROM embeddings
    UNION SELECT links.vec_id, relative FROM links JOIN reached ON reached.vec_id = other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(relative) AS component_id, vec_id = component_id AS kept
FROM reached GROUP BY vec_id
"""
