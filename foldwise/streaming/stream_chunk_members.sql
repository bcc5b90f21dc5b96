-- One Gaussian naive Bayes member per thousand row ids once all rows have arrived.
WITH training AS (
    SELECT row_id, target,
           [feature1, feature2, feature3, feature4, feature5, feature6,
            feature7, feature8, feature9, feature10, feature11, feature12] AS x
    FROM training_rows
),
listed AS (
    SELECT (row_id - (row_id % 1000 + 1000) % 1000) // 1000 AS chunk_id, target,
           'feature' || generate_subscripts(x, 1) AS feature, unnest(x) AS v
    FROM training
    WHERE target IN (0, 1) AND len(list_filter(x, lambda v: isfinite(v))) = 12
),
chunks AS (
    SELECT chunk_id, max(n) AS size, max(spread) AS widest
    FROM (SELECT chunk_id, count(*) AS n, var_pop(v) AS spread FROM listed GROUP BY chunk_id, feature)
    GROUP BY chunk_id
)
SELECT chunk_id, target, feature, count(*) AS n_rows, count(*) / max(size) AS prior, avg(v) AS mean,
       var_pop(v) + 1e-9 * max(widest) AS variance
FROM listed JOIN chunks USING (chunk_id)
GROUP BY chunk_id, target, feature
