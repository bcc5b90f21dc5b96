-- Each row's mean probability once all scores have arrived.
WITH valid AS (
    SELECT DISTINCT row_id, model_name, probability AS p, scored_at FROM member_scores WHERE probability BETWEEN 0 AND 1
)
SELECT row_id, count(*)::INTEGER AS n_members, avg(p) AS probability FROM valid GROUP BY row_id
