-- All terms of degree up to two of the complete scoring rows, also scaled by their training ranges.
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
firsts AS (
    SELECT t_id, list_prepend(1::DOUBLE, x) AS x, unnest(range(13)) AS i
    FROM (SELECT t_id, x FROM scoring UNION ALL SELECT NULL, x FROM training)
    WHERE len(list_filter(x, lambda v: isfinite(v))) = 12
),
terms AS (SELECT t_id, i, j, x[i + 1] * x[j + 1] AS v FROM (SELECT *, unnest(range(i, 13)) AS j FROM firsts)),
ranges AS (SELECT i, j, min(v) AS lo, max(v) AS hi FROM terms WHERE t_id IS NULL GROUP BY i, j)
SELECT t_id, i::INTEGER AS i, j::INTEGER AS j, v AS term_value, (v - lo) / if(lo = hi, 1, hi - lo) AS scaled
FROM terms LEFT JOIN ranges USING (i, j)
WHERE t_id IS NOT NULL
