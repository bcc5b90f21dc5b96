-- The size of the pair table, its duplicate share and how often questions recur.
WITH occurrences AS (
    SELECT qid1 AS qid, 1 AS side, is_duplicate FROM question_pairs WHERE qid1 IS NOT NULL
    UNION ALL
    SELECT qid2, 2, is_duplicate FROM question_pairs WHERE qid2 IS NOT NULL
),
questions AS (SELECT count(*) AS n FROM occurrences GROUP BY qid),
labelled AS (
    SELECT is_duplicate AS y,
           least(greatest(avg(is_duplicate) OVER (), 1e-15::DOUBLE), 1 - 1e-15::DOUBLE) AS clipped
    FROM question_pairs WHERE is_duplicate IN (0, 1)
)
SELECT (SELECT count(*) FROM question_pairs) AS n_pairs,
       count(*) AS n_labelled,
       round_even(10000 * sum(y) / count(*), 0) / 100 AS duplicate_pct,
       (SELECT count(*) FROM questions) AS n_questions,
       (SELECT count(*) FROM questions WHERE n > 1) AS n_repeated,
       avg(-ln(if(y = 1, clipped, 1 - clipped))) AS prior_log_loss
FROM labelled
