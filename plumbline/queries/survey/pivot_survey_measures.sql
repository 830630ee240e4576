SELECT file_name, survey_date, state_code, county_code, place_name, unit_group,
       count(DISTINCT line_no) AS source_lines,
       source_lines > 1 AS is_duplicate,
       CASE WHEN source_lines = 1 THEN max(value) FILTER (measure = 'Bldgs') END AS bldgs,
       CASE WHEN source_lines = 1 THEN max(value) FILTER (measure = 'Units') END AS units,
       CASE WHEN source_lines = 1 THEN max(value) FILTER (measure = 'Value') END AS dollars
FROM {{ingest_survey_releases}}
GROUP BY file_name, survey_date, state_code, county_code, place_name, unit_group
