-- The cells of every data line, with the width of its file.
SELECT *, first_value(len(cells)) OVER (PARTITION BY file_name ORDER BY line_no) AS width
FROM (
    SELECT file_name, line_no, line, list_transform(
        regexp_extract_all(',' || line, ',((?:"[^"]*"|[^,])*)', 1),
        lambda cell: CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
    ) AS cells
    FROM survey_lines
    WHERE line_no >= 3 AND trim(line, ' ') <> ''
)
