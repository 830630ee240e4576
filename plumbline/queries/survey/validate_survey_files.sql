WITH files AS (
    SELECT file_name, count(*) FILTER (line_no IN (0, 1)) AS header_lines FROM survey_lines GROUP BY file_name
)
SELECT file_name, ends_with(file_name, 'c.txt') AS is_monthly,
       CASE WHEN header_lines < 2 THEN 'no_header' WHEN data.width IS NULL THEN 'no_data'
            WHEN data.width < 13 THEN 'too_narrow' ELSE 'ok' END AS status,
       data.width::INTEGER AS width,
       count(line) AS data_lines,
       count(*) FILTER (len(cells) < data.width) AS short_lines,
       count(*) FILTER (len(cells) > data.width) AS long_lines,
       count(line) - count(DISTINCT line) AS repeated_lines
FROM files LEFT JOIN {{survey_data_lines}} data USING (file_name)
GROUP BY file_name, header_lines, data.width
