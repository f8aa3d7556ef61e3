-- The 20 highest integer inner products of every twentieth embedding, by scoring all pairs.
WITH integers AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT
        asked.vec_id AS query_id,
        other.vec_id,
        CAST(list_inner_product(asked.vector, other.vector) AS BIGINT) AS score
    FROM integers AS asked
    JOIN integers AS other ON other.vec_id <> asked.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER best AS INT) AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
