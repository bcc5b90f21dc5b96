-- Normalised fields, indicators, the hour and the growth trend of each usable row.
WITH usable AS (
    SELECT DISTINCT * EXCLUDE (tags), observed_at < TIMESTAMP '2020-06-01' AS trains
    FROM demand_log
    WHERE observed_at IS NOT NULL
      AND isfinite(temperature) AND isfinite(humidity) AND isfinite(wind) AND isfinite(demand)
),
timed AS (
    SELECT *, (epoch_us(observed_at) - epoch_us(TIMESTAMP '2018-01-01')) / 86400e6 AS t,
           coalesce(nullif(sqrt(temperature * temperature + humidity * humidity + wind * wind), 0), 1) AS norm
    FROM usable
),
line AS (
    SELECT if(min(t) = max(t), 0, regr_slope(demand, t)) AS slope, avg(demand) - slope * avg(t) AS intercept
    FROM timed WHERE trains
),
listed AS (
    SELECT obs_id, trains, unnest(['weather', 'district', 'weekday', 'month']) AS factor,
           unnest([weather, district, (isodow(observed_at) - 1)::VARCHAR, month(observed_at)::VARCHAR]) AS own
    FROM usable
),
levels AS (SELECT DISTINCT factor, own AS level FROM listed WHERE trains AND own IS NOT NULL)
SELECT obs_id, factor || '=' || level AS feature, (own IS NOT DISTINCT FROM level)::DOUBLE AS feature_value
FROM listed JOIN levels USING (factor)
UNION ALL
SELECT obs_id, unnest(['temperature', 'humidity', 'wind', 'hour', 'growth']),
       unnest([temperature / norm, humidity / norm, wind / norm, hour(observed_at), (SELECT intercept + slope * t FROM line)])
FROM timed
