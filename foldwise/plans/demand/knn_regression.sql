-- The mean demand of the five nearest training rows, by exhaustive search. For small tables only.
WITH usable AS (
    SELECT DISTINCT * EXCLUDE (tags), observed_at < TIMESTAMP '2020-06-01' AS trains
    FROM demand_log
    WHERE observed_at IS NOT NULL
      AND isfinite(temperature) AND isfinite(humidity) AND isfinite(wind) AND isfinite(demand)
),
points AS (SELECT obs_id, trains, demand, [temperature, humidity, wind] AS x FROM usable),
found AS (
    SELECT obs_id,
           (SELECT min({'distance': round(pow(list_distance(known.x, asked.x), 2), 6), 'id': known.obs_id, 'demand': known.demand}, 5)
            FROM points AS known WHERE known.trains) AS nearest
    FROM points AS asked WHERE NOT trains
)
SELECT obs_id, list_avg(list_transform(nearest, lambda n: n.demand)) AS prediction,
       nearest[1].id AS nearest_id, nearest[-1].distance AS last_distance
FROM found
