-- How often each question appears on either side of a pair.
WITH occurrences AS (
    SELECT qid1 AS qid, 1 AS side, is_duplicate FROM question_pairs WHERE qid1 IS NOT NULL
    UNION ALL
    SELECT qid2, 2, is_duplicate FROM question_pairs WHERE qid2 IS NOT NULL
)
SELECT qid, count(*) FILTER (side = 1) AS n_first, count(*) FILTER (side = 2) AS n_second, count(*) AS occurrences
FROM occurrences
GROUP BY qid
