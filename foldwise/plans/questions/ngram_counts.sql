-- The words and word pairs of each document.
WITH listed AS (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS words FROM documents),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM listed),
terms AS (
    SELECT doc_id, word AS term, 1 AS n FROM placed
    UNION ALL
    SELECT doc_id, word || ' ' || lead(word) OVER (PARTITION BY doc_id ORDER BY place), 2 FROM placed
)
SELECT doc_id, term, n, count(*) AS term_count FROM terms WHERE term IS NOT NULL GROUP BY ALL
