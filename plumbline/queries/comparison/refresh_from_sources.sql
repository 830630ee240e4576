WITH landed AS MATERIALIZED (
    FROM permit_files WHERE file_id IN (
        SELECT file_id FROM {{land_permit_files}} JOIN {{route_release_files}} USING (folder, file_name)
        WHERE is_new AND status = 'landed'
    )
), counting AS MATERIALIZED (
    SELECT partition_set, filename FROM {{load_published_files}} WHERE status = 'loaded'
    UNION SELECT partition_set, partition_key FROM partition_registry
), releases AS MATERIALIZED (
    FROM survey_lines WHERE file_name IN (SELECT filename FROM counting WHERE partition_set = 'survey_releases')
), code_files AS MATERIALIZED (
    FROM county_code_files WHERE file_name IN (SELECT filename FROM counting WHERE partition_set = 'county_codes')
)
FROM (
    -- These take the place of the input tables in the statement below.
    WITH permit_files AS (FROM landed), survey_lines AS (FROM releases), county_code_files AS (FROM code_files)
    FROM {{stream_all_tables}}
)
