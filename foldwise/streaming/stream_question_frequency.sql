-- Each question's appearance and duplicate counts once all pairs have arrived.
WITH occurrences AS (
    SELECT qid1 AS qid, 1 AS side, is_duplicate FROM question_pairs WHERE qid1 IS NOT NULL
    UNION ALL
    SELECT qid2, 2, is_duplicate FROM question_pairs WHERE qid2 IS NOT NULL
)
SELECT qid, count(*) AS occurrences, count(*) FILTER (is_duplicate = 1) AS n_duplicate, count(*) > 1 AS repeated
FROM occurrences
GROUP BY qid
