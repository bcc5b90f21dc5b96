-- Gaussian naive Bayes, fitted on the usable training rows.
WITH training AS (
    SELECT row_id, target,
           [feature1, feature2, feature3, feature4, feature5, feature6,
            feature7, feature8, feature9, feature10, feature11, feature12] AS x
    FROM training_rows
),
scoring AS (
    SELECT t_id,
           [feature1, feature2, feature3, feature4, feature5, feature6,
            feature7, feature8, feature9, feature10, feature11, feature12] AS x
    FROM scoring_rows
),
known AS (
    SELECT target, 'feature' || generate_subscripts(x, 1) AS feature, unnest(x) AS v FROM training
    WHERE target IN (0, 1) AND len(list_filter(x, lambda v: isfinite(v))) = 12
),
model AS (
    SELECT target, feature, count(*) AS n, avg(v) AS mean,
           var_pop(v) + 1e-9 * (SELECT max(overall) FROM (SELECT var_pop(v) AS overall FROM known GROUP BY feature)) AS variance
    FROM known GROUP BY target, feature
),
asked AS (
    SELECT t_id, 'feature' || generate_subscripts(x, 1) AS feature, unnest(x) AS v FROM scoring
    WHERE len(list_filter(x, lambda v: isfinite(v))) = 12
),
scores AS (
    SELECT t_id, target, ln(max(n)) - sum(ln(variance) + pow(v - mean, 2) / variance) / 2 AS score
    FROM asked JOIN model USING (feature) GROUP BY t_id, target
),
odds AS (SELECT *, exp(score - max(score) OVER (PARTITION BY t_id)) AS weight FROM scores),
chances AS (SELECT t_id, sum(weight * target) / sum(weight) AS probability FROM odds GROUP BY t_id)
SELECT t_id, probability, (probability > 0.5)::INTEGER AS prediction FROM scoring LEFT JOIN chances USING (t_id)
