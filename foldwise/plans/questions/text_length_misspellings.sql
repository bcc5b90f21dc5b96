-- The length of each question and the number of its words outside the lexicon.
WITH questions AS (
    SELECT pair_id, 1 AS side, coalesce(question1, '') AS text FROM question_pairs
    UNION ALL
    SELECT pair_id, 2, coalesce(question2, '') FROM question_pairs
),
listed AS (SELECT pair_id, side, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM questions),
counts AS (
    SELECT pair_id, side, count(*) AS n_words,
           count(*) FILTER (term NOT IN (SELECT lower(trim(word, ' ')) FROM lexicon WHERE word IS NOT NULL)) AS n_misspelled
    FROM listed GROUP BY pair_id, side
)
SELECT pair_id, side, length(text)::INTEGER AS n_chars,
       coalesce(n_words, 0)::INTEGER AS n_words, coalesce(n_misspelled, 0)::INTEGER AS n_misspelled
FROM questions LEFT JOIN counts USING (pair_id, side)
