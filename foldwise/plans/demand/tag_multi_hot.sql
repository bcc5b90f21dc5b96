-- Sparse indicators over the tags seen in training.
WITH listed AS (SELECT DISTINCT obs_id, observed_at, unnest(tags) AS tag FROM demand_log),
vocabulary AS (
    SELECT tag, (row_number() OVER (ORDER BY tag) - 1)::INTEGER AS tag_index, (count(*) OVER ())::INTEGER AS n_tags
    FROM listed WHERE observed_at < TIMESTAMP '2020-06-01' AND tag IS NOT NULL GROUP BY tag
)
SELECT obs_id, tag, tag_index, n_tags FROM listed JOIN vocabulary USING (tag)
