-- Every query is scored against every other vector, without an index.
WITH quantised AS (
    SELECT vec_id, list_resize([floor(64 * x::DOUBLE) FOR x IN embedding], max(len(embedding)) OVER (), 0) AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, found.vec_id, list_inner_product(asking.vector, found.vector)::BIGINT AS score
    FROM quantised asking JOIN quantised found ON asking.vec_id <> found.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
