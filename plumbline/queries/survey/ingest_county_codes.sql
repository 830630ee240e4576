WITH files AS (
    SELECT file_name, list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: trim(line, ' ') <> '') AS lines,
           ARRAY{{missing_markers}} AS markers
    FROM county_code_files
), code_lines AS (
    SELECT file_name, markers, string_split(lines[1], '|') AS header, unnest(lines) AS line,
           generate_subscripts(lines, 1) - 2 AS row_no
    FROM files
)
SELECT file_name, row_no,
       cells[list_position(header, 'STATE')] AS state,
       cells[list_position(header, 'STATEFP')] AS state_fips,
       cells[list_position(header, 'COUNTYFP')] AS county_fips,
       cells[list_position(header, 'COUNTYNAME')] AS county_name,
       cells[list_position(header, 'CLASSFP')] AS class_code
FROM (
    SELECT *, list_transform(
        string_split(line, '|'), lambda cell: CASE WHEN NOT list_contains(markers, cell) THEN cell END
    ) AS cells
    FROM code_lines WHERE row_no >= 0
)
