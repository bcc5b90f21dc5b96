-- Smoothed TF-IDF weights of unit length per document.
WITH listed AS (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df FROM listed GROUP BY doc_id, term),
raw AS (SELECT *, tf * (ln((1 + (SELECT count(*) FROM documents)) / (1 + df)) + 1) AS w FROM counts)
SELECT doc_id, term, tf, df, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM raw
