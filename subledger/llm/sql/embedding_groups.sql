WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one JOIN usable AS other ON one.vec_id <> other.vec_id
    WHERE CASE WHEN len(one.vector) = len(other.vector)
        THEN list_cosine_similarity(one.vector, other.vector) >= 0.9 END
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT links.partner, reached.other
    FROM reached JOIN links USING (vec_id)
    WHERE reached.other < links.partner
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
