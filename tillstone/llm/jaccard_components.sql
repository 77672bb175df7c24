-- Documents link if they share 85% of their four-word shingles. Here shingles are compared as texts, not as hashes.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingled AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward) AS shingle
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sized AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT x.doc_id, y.doc_id AS other_id, count(*) AS common
    FROM shingled AS x JOIN shingled AS y ON x.shingle = y.shingle AND x.doc_id != y.doc_id
    GROUP BY ALL
), linked AS (
    SELECT x.doc_id, other_id
    FROM overlapping JOIN sized AS x USING (doc_id) JOIN sized AS y ON y.doc_id = other_id
    WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sized
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN linked ON linked.doc_id = reached
)
SELECT doc_id, n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sized.doc_id) AS component_id,
    (SELECT count(*) FROM linked WHERE linked.doc_id = sized.doc_id) AS n_links
FROM sized
