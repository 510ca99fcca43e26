-- The groups that comparing all equally labelled embeddings gives.
WITH RECURSIVE
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([part FOR part IN embedding IF isfinite(part)]) = len(embedding)
      AND len([part FOR part IN embedding IF part != 0]) > 0),
links AS MATERIALIZED (
    SELECT one.vec_id, two.vec_id AS other
    FROM usable AS one JOIN usable AS two USING (label)
    WHERE CASE WHEN one.vec_id != two.vec_id AND len(one.vector) = len(two.vector)
               THEN list_cosine_similarity(one.vector, two.vector) >= 0.98 END),
reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
