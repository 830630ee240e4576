WITH texts AS (
    SELECT record_id, regexp_extract_all(lower(extracted_description || ' ' || pmt_descrp), '[\pL\pN_]+') AS all_words
    FROM permits
), cleaned AS (
    SELECT record_id, string_agg(coalesce(lemma, word), ' ' ORDER BY place) AS text, count(*) AS kept
    FROM (SELECT record_id, unnest(all_words) AS word, generate_subscripts(all_words, 1) AS place FROM texts)
    LEFT JOIN lexicon USING (word)
    WHERE is_stop IS NOT TRUE
    GROUP BY record_id
)
SELECT record_id, coalesce(text, '') AS clean_text, coalesce(kept, 0)::INTEGER AS words
FROM permits LEFT JOIN cleaned USING (record_id)
