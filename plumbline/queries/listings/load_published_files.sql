WITH announced AS (
    FROM {{discover_published_files}} QUALIFY row_number() OVER (PARTITION BY partition_set, filename ORDER BY url) = 1
), published AS (
    SELECT 'survey_releases' AS partition_set, file_name AS filename, status = 'ok' AS is_usable, stored_rows, survey_units
    FROM {{validate_survey_files}} LEFT JOIN (
        SELECT file_name, count(*) AS stored_rows, (sum(counted) FILTER (measure = 'Units'))::BIGINT AS survey_units
        FROM {{counted_survey_rows}} GROUP BY ALL
    ) USING (file_name)
    UNION ALL
    SELECT 'county_codes', file_name, true, count(row_no), NULL
    FROM county_code_files LEFT JOIN {{ingest_county_codes}} USING (file_name) GROUP BY file_name
)
SELECT partition_set, filename, file_url, last_modified, size,
       CASE WHEN is_usable IS NULL THEN 'not_found' WHEN NOT is_usable THEN 'unusable'
            WHEN stored_rows > 0 THEN 'loaded' ELSE 'empty' END AS status,
       coalesce(stored_rows, 0) AS stored_rows, survey_units
FROM announced LEFT JOIN published USING (partition_set, filename)
