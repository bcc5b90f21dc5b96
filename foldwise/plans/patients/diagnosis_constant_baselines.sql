-- The class report and log loss of predicting cancer for everyone, and for no one.
WITH stacks AS (
    SELECT DISTINCT path, split_part(path, '_', 3) AS token
    FROM patient_maps
    WHERE height > 0 AND width > 0 AND len(pixels) = height::BIGINT * width
      AND len(list_filter(pixels, lambda v: isfinite(v))) = len(pixels)
),
guesses AS (
    SELECT cancer, unnest(['all_positive', 'all_negative']) AS baseline, unnest([1, 0]) AS guess,
           unnest([1 - 1e-15::DOUBLE, 1e-15::DOUBLE]) AS clipped
    FROM stacks JOIN patient_truth ON regexp_full_match(token, '[0-9]{1,18}') AND patient_id = try_cast(token AS BIGINT)
    WHERE cancer IN (0, 1)
),
classes AS (
    SELECT baseline, label, count(*) FILTER (cancer = class) AS support,
           coalesce(avg((cancer = class)::INTEGER) FILTER (guess = class), 0) AS p,
           coalesce(avg((guess = class)::INTEGER) FILTER (cancer = class), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1,
           avg(-ln(if(cancer = 1, clipped, 1 - clipped))) AS log_loss
    FROM (SELECT *, unnest([0, 1]) AS class, unnest(['No Cancer', 'Cancer']) AS label FROM guesses)
    GROUP BY baseline, label
)
SELECT baseline, label, p AS precision, r AS recall, f1, support, log_loss FROM classes
UNION ALL
SELECT baseline, 'total', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT, max(log_loss)
FROM classes GROUP BY baseline
