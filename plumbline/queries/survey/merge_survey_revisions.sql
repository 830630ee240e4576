SELECT survey_date, state_code, county_code, place_name, unit_group, file_name, line_no,
       max(counted) FILTER (measure = 'Bldgs') AS bldgs,
       max(counted) FILTER (measure = 'Units') AS units,
       max(counted) FILTER (measure = 'Value') AS dollars
FROM (
    FROM {{counted_survey_rows}}
    WHERE survey_date IS NOT NULL AND state_code IS NOT NULL AND place_name IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY survey_date, state_code, county_code, place_name ORDER BY file_name DESC, line_no DESC
    ) = 1
)
GROUP BY ALL
