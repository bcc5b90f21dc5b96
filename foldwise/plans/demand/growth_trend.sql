-- The least-squares line of demand on time.
WITH timed AS (
    SELECT DISTINCT obs_id, observed_at, demand, (epoch_us(observed_at) - epoch_us(TIMESTAMP '2018-01-01')) / 86400e6 AS t
    FROM demand_log
),
line AS (
    SELECT if(min(t) = max(t), 0, regr_slope(demand, t)) AS slope, avg(demand) - slope * avg(t) AS intercept
    FROM timed WHERE observed_at < TIMESTAMP '2020-06-01' AND isfinite(demand)
)
SELECT obs_id, (SELECT slope FROM line) AS slope_per_day, (SELECT intercept + slope * t FROM line) AS trend FROM timed
