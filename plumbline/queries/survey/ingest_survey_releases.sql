WITH headers AS (
    SELECT file_name, list(column_name ORDER BY column_no) AS names, ARRAY{{missing_markers}} AS markers
    FROM {{survey_header_names}}
    WHERE ends_with(file_name, 'c.txt')
    GROUP BY file_name
), lines AS (
    SELECT file_name, line_no, names, width, unnest(range(12)) AS figure,
           list_transform(cells, lambda cell: CASE WHEN NOT list_contains(markers, cell) THEN cell END) AS filled
    FROM {{survey_data_lines}} JOIN headers USING (file_name)
    WHERE len(cells) <= width
)
SELECT file_name, line_no,
       ['1_unit', '2_units', '3_4_units', '5+_units'][figure // 3 + 1] AS unit_group,
       ['Bldgs', 'Units', 'Value'][figure % 3 + 1] AS measure,
       filled[list_position(names, 'Survey_Date')] AS survey_date,
       filled[list_position(names, 'State_Code')] AS state_code,
       filled[list_position(names, 'County_Code')] AS county_code,
       filled[list_position(names, 'Place_Name')] AS place_name,
       filled[width - 11 + figure] AS value
FROM lines
