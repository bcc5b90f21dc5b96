-- Dense indicators over the levels seen in training.
WITH listed AS (
    SELECT DISTINCT obs_id, observed_at, unnest(['weather', 'district']) AS factor, unnest([weather, district]) AS own
    FROM demand_log
),
levels AS (
    SELECT factor, own AS level, (row_number() OVER (PARTITION BY factor ORDER BY own) - 1)::INTEGER AS level_index
    FROM listed WHERE observed_at < TIMESTAMP '2020-06-01' AND own IS NOT NULL GROUP BY factor, own
)
SELECT obs_id, factor, level, level_index, (own IS NOT DISTINCT FROM level)::INTEGER AS indicator
FROM listed JOIN levels USING (factor)
