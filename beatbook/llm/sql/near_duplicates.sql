WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT doc_id, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle FROM texts
),
weights AS (
    SELECT doc_id, shingle, length(bin(count(*))) AS weight, sum(weight) OVER (PARTITION BY doc_id) AS size
    FROM shingles
    GROUP BY doc_id, shingle
),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM weights a JOIN weights b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 9 * sum(least(a.weight, b.weight)) >= 4 * (a.size + b.size)
),
reached AS (SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b)
SELECT a AS doc_id, min(b) AS class_id, count(*) AS class_size, a = min(b) AS kept
FROM reached
GROUP BY a
