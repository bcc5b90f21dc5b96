-- Multinomial naive Bayes on TF-IDF weights and three counts. Test pairs have the label -1 here.
WITH texts AS (
    SELECT pair_id AS id, is_duplicate AS y, coalesce(question1, '') || ' ' || coalesce(question2, '') AS text
    FROM question_pairs WHERE is_duplicate IN (0, 1)
    UNION
    SELECT test_id, -1, coalesce(question1, '') || ' ' || coalesce(question2, '') FROM question_tests
),
listed AS (SELECT id, y, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM texts),
counts AS (SELECT id, y, term, count(*) AS tf FROM listed GROUP BY ALL),
vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM texts WHERE y >= 0)) / (1 + count(*))) + 1 AS idf
    FROM counts WHERE y >= 0 GROUP BY term
),
features AS (
    SELECT id, y, term, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY id, y)) AS v
    FROM counts JOIN vocabulary USING (term)
    UNION ALL SELECT id, y, '#chars', length(text) FROM texts
    UNION ALL SELECT id, y, unnest(['#words', '#misspelled']), 0 FROM texts
    UNION ALL SELECT id, y, '#words', tf FROM counts
    UNION ALL SELECT id, y, '#misspelled', tf FROM counts
    WHERE term NOT IN (SELECT lower(trim(word, ' ')) FROM lexicon WHERE word IS NOT NULL)
),
masses AS (SELECT term, 1 + sum(v * (1 - y)) AS m0, 1 + sum(v * y) AS m1 FROM features WHERE y >= 0 GROUP BY term),
ratios AS (SELECT term, ln(m1 / sum(m1) OVER ()) - ln(m0 / sum(m0) OVER ()) AS ratio FROM masses)
SELECT id AS test_id,
       1 / (1 + exp(least(700, -sum(v * ratio) - (SELECT ln(sum(y) / sum(1 - y)) FROM texts WHERE y >= 0)))) AS probability
FROM features JOIN ratios USING (term)
WHERE y = -1
GROUP BY id
