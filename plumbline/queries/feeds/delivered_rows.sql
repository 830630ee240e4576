-- The non-blank rows of every delivery as cells; the header has row_no -1.
-- A line starts a row if an even number of quotes stands before it.
WITH texts AS (
    SELECT file_id, string_split(array_to_string(
        list_transform(regexp_extract_all(hex(content), '..'), lambda byte: chr(('0x' || byte)::INTEGER)), ''
    ), chr(10)) AS lines
    FROM permit_files
), lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS n FROM texts
), starts AS (
    SELECT *, coalesce(sum(length(line) - length(replace(line, '"', ''))) OVER (
        PARTITION BY file_id ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), 0) % 2 = 0 AS starts_row
    FROM lines
), numbered AS (
    SELECT *, count_if(starts_row) OVER (PARTITION BY file_id ORDER BY n) AS r FROM starts
), joined AS (
    SELECT file_id, r, regexp_replace(string_agg(line, chr(10) ORDER BY n), '\r$', '') AS text
    FROM numbered GROUP BY file_id, r
)
SELECT file_id,
       row_number() OVER (PARTITION BY file_id ORDER BY r) - 2 AS row_no,
       regexp_full_match(',' || text, '(,("([^"]|"")*"|[^",]*))*') AS is_well_quoted,
       list_transform(
           regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
       ) AS cells
FROM joined
WHERE trim(text, ' ') <> ''
