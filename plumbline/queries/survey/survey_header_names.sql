WITH id_columns AS (
    SELECT file_name, unnest(range(width - 12))::INTEGER AS column_no FROM {{validate_survey_files}} WHERE status = 'ok'
), named AS (
    SELECT file_name, column_no, translate(trim(string_agg(
        regexp_replace(split_part(line, ',', column_no + 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '_' ORDER BY line_no
    ), '_'), ' -', '__') AS name
    FROM id_columns JOIN survey_lines USING (file_name)
    WHERE line_no IN (0, 1)
    GROUP BY file_name, column_no
)
SELECT file_name, column_no,
       concat(name, '_' || nullif(row_number() OVER (PARTITION BY file_name, name ORDER BY column_no), 1)) AS column_name
FROM named
