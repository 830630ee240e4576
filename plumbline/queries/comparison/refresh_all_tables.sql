WITH complete_records AS MATERIALIZED (
    SELECT folder, partition_key, records.*
    FROM {{discover_permit_files}} JOIN {{delivered_records}} records USING (file_id)
    WHERE file_id IN (SELECT file_id FROM {{check_permit_layouts}} WHERE missing_required = '')
)
FROM (
    -- The ingested records take the place of the permits table in the statements below.
    WITH permits AS (FROM complete_records),
    matches AS (
        SELECT file_id, row_no, count(*) AS pairs, sum(survey_count)::BIGINT AS survey_units
        FROM {{permit_survey_pairs}} GROUP BY ALL
    )
    SELECT folder, partition_key, row_no, permit_month, unit_group, jurisdiction, permit_dwellings,
           coalesce(pairs, 0) AS survey_matches, survey_units
    FROM {{modelled_permits}} LEFT JOIN matches USING (file_id, row_no)
)
