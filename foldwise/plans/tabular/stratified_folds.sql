-- Unshuffled stratified folds and an alternating split.
SELECT row_id, target,
       (ntile(3) OVER in_class - 1)::INTEGER AS fold_of_3,
       (ntile(5) OVER in_class - 1)::INTEGER AS fold_of_5,
       if(row_number() OVER (ORDER BY row_id) % 2 = 1, 'train', 'test') AS alternating
FROM training_rows
WHERE target IN (0, 1)
WINDOW in_class AS (PARTITION BY target ORDER BY row_id)
