-- The weighted mean of the models' probabilities.
WITH valid AS (
    SELECT DISTINCT row_id, model_name, probability AS p, scored_at FROM member_scores WHERE probability BETWEEN 0 AND 1
),
weighted AS (SELECT *, if(starts_with(model_name, 'lr_'), 2, 1) AS w FROM valid)
SELECT row_id, count(*)::INTEGER AS n_members, sum(w * (1 - p)) / sum(w) AS p0, sum(w * p) / sum(w) AS p1,
       (round(p1, 9) > 0.5)::INTEGER AS prediction
FROM weighted
GROUP BY row_id
