-- The groups that comparing the word pairs of all documents gives.
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT this.doc_id, concat_ws(' ', this.word, following.word) AS shingle
    FROM words AS this
    LEFT JOIN words AS following
        ON following.doc_id = this.doc_id AND following.place = this.place + 1
    WHERE following.word IS NOT NULL OR this.place = 1),
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT one.doc_id, two.doc_id AS other
    FROM sized AS one JOIN sized AS two USING (shingle)
    GROUP BY one.doc_id, two.doc_id, one.size, two.size
    HAVING 100 * count(*) >= 80 * (one.size + two.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id,
       min(other) = doc_id AS kept
FROM reached
GROUP BY doc_id
