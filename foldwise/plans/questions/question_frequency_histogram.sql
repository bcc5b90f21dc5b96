-- The questions' appearance counts in 50 equal-width bins.
WITH occurrences AS (
    SELECT qid1 AS qid, 1 AS side, is_duplicate FROM question_pairs WHERE qid1 IS NOT NULL
    UNION ALL
    SELECT qid2, 2, is_duplicate FROM question_pairs WHERE qid2 IS NOT NULL
),
questions AS (SELECT count(*) AS n, min(count(*)) OVER () AS lo, max(count(*)) OVER () AS hi FROM occurrences GROUP BY qid),
bins AS (SELECT lo, hi, unnest(range(if(lo = hi, 1, 50))) AS bin FROM (SELECT DISTINCT lo, hi FROM questions)),
filled AS (SELECT if(lo = hi, 0, least(49, (50 * (n - lo)) // (hi - lo))) AS bin, count(*) AS n FROM questions GROUP BY 1)
SELECT bin::INTEGER AS bin,
       lo + bin * (hi - lo) / 50 AS lower_edge,
       lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
       coalesce(n, 0) AS n_questions
FROM bins LEFT JOIN filled USING (bin)
