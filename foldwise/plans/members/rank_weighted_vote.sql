-- The mean of the models' probabilities, weighted by the rank of their log loss.
WITH valid AS (
    SELECT DISTINCT row_id, model_name, probability AS p, scored_at FROM member_scores WHERE probability BETWEEN 0 AND 1
),
labelled AS (
    SELECT valid.*, target AS y, least(greatest(p, 1e-15::DOUBLE), 1 - 1e-15::DOUBLE) AS clipped
    FROM valid JOIN training_rows USING (row_id)
    WHERE target IN (0, 1)
),
weights AS (
    SELECT model_name, rank() OVER (ORDER BY round(avg(-ln(if(y = 1, clipped, 1 - clipped))), 9) DESC) AS w
    FROM labelled GROUP BY model_name
)
SELECT row_id, count(*)::INTEGER AS n_members, sum(w)::BIGINT AS total_weight, sum(w * p) / sum(w) AS probability
FROM valid JOIN weights USING (model_name)
GROUP BY row_id
