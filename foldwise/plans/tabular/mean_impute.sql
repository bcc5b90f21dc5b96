-- Scoring values with the gaps filled by training means.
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
means AS (
    SELECT feature, avg(v) AS mean
    FROM (SELECT row_id, 'feature' || generate_subscripts(x, 1) AS feature, unnest(x) AS v FROM training)
    WHERE isfinite(v) GROUP BY feature
)
SELECT t_id, feature, if(isfinite(v), v, mean) AS filled_value, isfinite(v) IS NOT TRUE AS imputed
FROM (SELECT t_id, 'feature' || generate_subscripts(x, 1) AS feature, unnest(x) AS v FROM scoring)
LEFT JOIN means USING (feature)
