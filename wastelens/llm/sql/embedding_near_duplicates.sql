-- Every pair of usable vectors is compared, without cells.
WITH RECURSIVE usable AS (
    SELECT vec_id, list_resize(embedding::DOUBLE[], max(len(embedding)) OVER (), 0) AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT links.vec_id, reached.other FROM links JOIN reached ON links.other = reached.vec_id
    WHERE reached.other < links.vec_id
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM (SELECT vec_id, min(other) AS component_id FROM reached GROUP BY vec_id)
LEFT JOIN (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id) USING (vec_id)
