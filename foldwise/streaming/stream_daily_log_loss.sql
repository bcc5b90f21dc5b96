-- Each model's daily log loss and accuracy once all scores have arrived.
WITH valid AS (
    SELECT DISTINCT row_id, model_name, probability AS p, scored_at FROM member_scores WHERE probability BETWEEN 0 AND 1
),
labelled AS (
    SELECT valid.*, target AS y, least(greatest(p, 1e-15::DOUBLE), 1 - 1e-15::DOUBLE) AS clipped
    FROM valid JOIN training_rows USING (row_id)
    WHERE target IN (0, 1)
)
SELECT model_name, scored_at::DATE AS score_date, count(*) AS n_rows,
       avg(-ln(if(y = 1, clipped, 1 - clipped))) AS log_loss, avg(((p > 0.5)::INTEGER = y)::INTEGER) AS accuracy
FROM labelled
GROUP BY ALL
