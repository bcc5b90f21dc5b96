-- The weighted majority of the models' labels.
WITH valid AS (
    SELECT DISTINCT row_id, model_name, probability AS p, scored_at FROM member_scores WHERE probability BETWEEN 0 AND 1
),
weighted AS (SELECT *, if(starts_with(model_name, 'lr_'), 2, 1) AS w FROM valid)
SELECT row_id, count(*)::INTEGER AS n_members,
       sum(if(p > 0.5, 0, w))::INTEGER AS weight_0,
       sum(if(p > 0.5, w, 0))::INTEGER AS weight_1,
       (weight_1 > weight_0)::INTEGER AS prediction
FROM weighted
GROUP BY row_id
