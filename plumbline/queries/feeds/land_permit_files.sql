WITH newest AS (
    SELECT *, ARRAY{{missing_markers}} AS markers
    FROM {{delivered_files}}
    WHERE regexp_full_match(file_name, 'data-feed-\d{4}-\d+\.csv')
    QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY modified_at DESC, file_id DESC) = 1
), counted AS (
    SELECT folder, file_name, file_id, is_malformed,
           CASE WHEN NOT is_malformed THEN len(records) END AS n,
           CASE WHEN NOT is_malformed THEN len(header)::INTEGER END AS width,
           len(list_filter(flatten(records), lambda cell: NOT list_contains(markers, cell))) AS filled
    FROM newest
)
SELECT folder, file_name, file_id,
       CASE WHEN is_malformed THEN 'malformed' WHEN n = 0 THEN 'empty' ELSE 'landed' END AS status,
       n AS records, width AS column_count, n * width - filled AS missing_cells
FROM counted
