-- Each model's ROC curve, one point per distinct score.
WITH valid AS (
    SELECT DISTINCT row_id, model_name, probability AS p, scored_at FROM member_scores WHERE probability BETWEEN 0 AND 1
),
labelled AS (
    SELECT valid.*, target AS y, least(greatest(p, 1e-15::DOUBLE), 1 - 1e-15::DOUBLE) AS clipped
    FROM valid JOIN training_rows USING (row_id)
    WHERE target IN (0, 1)
),
points AS (SELECT model_name, p, sum(y) AS positives, sum(1 - y) AS negatives FROM labelled GROUP BY ALL)
SELECT model_name, p AS threshold,
       (sum(positives) OVER higher)::BIGINT AS true_positives,
       (sum(negatives) OVER higher)::BIGINT AS false_positives,
       true_positives / nullif(sum(positives) OVER model, 0) AS tpr,
       false_positives / nullif(sum(negatives) OVER model, 0) AS fpr
FROM points
WINDOW model AS (PARTITION BY model_name), higher AS (PARTITION BY model_name ORDER BY p DESC)
