-- Four scalers, fitted on the finite training values and applied to the scoring values.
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
statistics AS (
    SELECT feature, max(abs(v)) AS magnitude, min(v) AS lo, max(v) AS hi, avg(v) AS mean, stddev_pop(v) AS deviation,
           quantile_cont(v, [0.25, 0.5, 0.75]) AS q
    FROM (SELECT row_id, 'feature' || generate_subscripts(x, 1) AS feature, unnest(x) AS v FROM training)
    WHERE isfinite(v) GROUP BY feature
),
scored AS (
    SELECT t_id, feature, if(isfinite(v), v, NULL) AS v
    FROM (SELECT t_id, 'feature' || generate_subscripts(x, 1) AS feature, unnest(x) AS v FROM scoring)
)
SELECT t_id, feature,
       v / if(magnitude = 0, 1, magnitude) AS max_abs,
       (v - lo) / if(lo = hi, 1, hi - lo) AS min_max,
       (v - q[2]) / if(q[1] = q[3], 1, q[3] - q[1]) AS robust,
       (v - mean) / if(lo = hi, 1, deviation) AS standard
FROM scored LEFT JOIN statistics USING (feature)
