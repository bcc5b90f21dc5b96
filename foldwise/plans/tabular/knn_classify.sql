-- The five nearest usable training rows of each complete scoring row, by exhaustive search. For small tables only.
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
known AS MATERIALIZED (SELECT * FROM training WHERE target IN (0, 1) AND len(list_filter(x, lambda v: isfinite(v))) = 12),
asked AS MATERIALIZED (SELECT * FROM scoring WHERE len(list_filter(x, lambda v: isfinite(v))) = 12),
found AS (
    SELECT t_id,
           (SELECT min({'distance': round(pow(list_distance(known.x, asked.x), 2), 9), 'id': row_id, 'target': target}, 5)
            FROM known) AS nearest
    FROM asked
)
SELECT t_id, nearest[1].id AS nearest_id, nearest[1].distance AS nearest_distance, nearest[1].target AS label_1,
       len(list_filter(nearest, lambda n: n.target = 1))::INTEGER AS positives_5,
       (2 * positives_5 > len(nearest))::INTEGER AS label_5
FROM found
WHERE len(nearest) > 0
