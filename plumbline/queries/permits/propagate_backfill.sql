WITH delivered AS MATERIALIZED (
    SELECT folder || '/' || file_name AS source_file, records.* EXCLUDE (file_id)
    FROM (SELECT folder, file_name, file_id FROM {{land_permit_files}}) JOIN {{delivered_records}} records USING (file_id)
),
final_records AS MATERIALIZED (
    SELECT *, CASE WHEN source_file IN (SELECT source_file FROM permits) THEN 'replaced' ELSE 'added' END AS origin
    FROM delivered
    UNION ALL BY NAME
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY record_id) - 1 AS row_no, 'kept' AS origin
    FROM permits ANTI JOIN delivered USING (source_file)
)
FROM (
    -- The final records take the place of the permits table in the statements below.
    WITH permits AS (FROM final_records),
    matches AS (
        SELECT source_file, row_no, count(*) AS pairs, sum(survey_count)::BIGINT AS survey_units
        FROM {{permit_survey_pairs}} GROUP BY ALL
    )
    SELECT source_file, row_no, origin, permit_month, unit_group, jurisdiction, permit_dwellings,
           coalesce(pairs, 0) AS survey_matches, survey_units
    FROM {{modelled_permits}} LEFT JOIN matches USING (source_file, row_no)
)
