SELECT record_id, term, count(*)::INTEGER AS occurrences,
       count(*) * idf / sqrt(sum(pow(count(*) * idf, 2)) OVER (PARTITION BY record_id)) AS weight
FROM (SELECT record_id, unnest(regexp_extract_all(lower(clean_text), '[\pL\pN_]{2,}')) AS term FROM {{clean_permit_descriptions}})
JOIN {{training_vocabulary}} USING (term)
WHERE feature = 'Category' AND subset = 'None'
GROUP BY record_id, term, idf
