"""DuckDB statements for the corpus queries whose whole result SQL can state; the tests compare the two."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, min(list_transform(embedding, lambda x: floor(64 * x::DOUBLE)::BIGINT)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    GROUP BY vec_id
), scores AS (
    SELECT asking.vec_id AS query_id, offered.vec_id,
        list_sum(list_transform(list_zip(asking.vector, offered.vector), lambda pair: pair[1] * pair[2])) AS total
    FROM vectors asking JOIN vectors offered ON offered.vec_id != asking.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY coalesce(total, 0) DESC, vec_id)::INT AS rank,
    vec_id, coalesce(total, 0)::BIGINT AS score
FROM scores
QUALIFY rank <= 20
"""
