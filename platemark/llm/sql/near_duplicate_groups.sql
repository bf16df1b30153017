-- uses: document_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM document_words)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY ALL
), overlapping AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT o.doc_id, other_id, 2 * common = a.n_shingles + b.n_shingles AS is_equal
    FROM overlapping o JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT r.doc_id, l.other_id FROM reached r JOIN links l ON l.doc_id = r.other_id
)
SELECT doc_id, n_shingles,
       (SELECT min(other_id) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
       coalesce((SELECT min(other_id) FROM links l WHERE l.doc_id = s.doc_id AND is_equal), doc_id)
           AS class_id
FROM sizes s
