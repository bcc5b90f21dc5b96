-- Each model's log loss, Brier score, accuracy and AUC, the last from the mid-ranks of its positives.
WITH valid AS (
    SELECT DISTINCT row_id, model_name, probability AS p, scored_at FROM member_scores WHERE probability BETWEEN 0 AND 1
),
labelled AS (
    SELECT valid.*, target AS y, least(greatest(p, 1e-15::DOUBLE), 1 - 1e-15::DOUBLE) AS clipped
    FROM valid JOIN training_rows USING (row_id)
    WHERE target IN (0, 1)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY p) + (count(*) OVER (PARTITION BY model_name, p) - 1) / 2 AS place
    FROM labelled
)
SELECT model_name, count(*) AS n_rows, sum(y)::BIGINT AS n_positive,
       avg(-ln(if(y = 1, clipped, 1 - clipped))) AS log_loss,
       avg((p - y) * (p - y)) AS brier,
       avg(((p > 0.5)::INTEGER = y)::INTEGER) AS accuracy,
       (sum(place * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0) AS auc
FROM ranked
GROUP BY model_name
