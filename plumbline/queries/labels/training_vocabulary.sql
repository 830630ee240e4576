WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY feature, subset) AS n FROM {{training_examples}}
)
SELECT feature, subset, term, count(DISTINCT example_id) AS examples, 1 + ln((1 + n) / (1 + examples)) AS idf
FROM (SELECT *, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{2,}')) AS term FROM sized)
GROUP BY feature, subset, term, n
