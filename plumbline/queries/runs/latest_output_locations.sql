WITH newest AS (
    FROM run_events WHERE event_type = 'materialized'
    QUALIFY row_number() OVER (PARTITION BY folder, asset_name ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT folder, asset_name,
       CASE WHEN event_id IS NULL THEN 'never_materialized' WHEN output_path <> '' THEN 'ok' ELSE 'no_path' END AS status,
       event_id, row_count,
       regexp_extract(replace(nullif(output_path, ''), '\', '/'), '(?s).*/') || '*.parquet' AS wildcard_path
FROM (SELECT DISTINCT folder, asset_name FROM run_events) LEFT JOIN newest USING (folder, asset_name)
