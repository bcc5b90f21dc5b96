-- Each complete training row divided by its three norms.
WITH training AS (
    SELECT row_id, target,
           [feature1, feature2, feature3, feature4, feature5, feature6,
            feature7, feature8, feature9, feature10, feature11, feature12] AS x
    FROM training_rows
),
listed AS (
    SELECT row_id, 'feature' || generate_subscripts(x, 1) AS feature, unnest(x) AS v FROM training
    WHERE len(list_filter(x, lambda v: isfinite(v))) = 12
)
SELECT row_id, feature,
       coalesce(v / nullif(sum(abs(v)) OVER in_row, 0), 0) AS l1,
       coalesce(v / nullif(sqrt(sum(v * v) OVER in_row), 0), 0) AS l2,
       coalesce(v / nullif(max(abs(v)) OVER in_row, 0), 0) AS max_norm
FROM listed
WINDOW in_row AS (PARTITION BY row_id)
