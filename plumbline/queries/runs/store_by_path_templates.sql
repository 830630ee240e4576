WITH templates(asset_name, path_template) AS (VALUES
    ('cm_permit_files', 'share/{filename} {partition_path}.parquet'),
    ('cm_models_permit_month_v0.0.2', 'exports/{filename}/{partition_path}.parquet'),
    ('cm_models_unit_group_v0.0.2', 'exports/{filename}/{partition_path}.parquet'),
    ('cm_models_jurisdiction_v0.0.2', '{upstream_partition_key}/{filename}/{partition_path}.parquet'),
    ('cm_models_permit_dwellings_v0.0.2', NULL)
), run_events AS MATERIALIZED (
    -- Each output takes the place of a planned run in the statement below.
    SELECT row_number() OVER () AS event_id, 'planned' AS event_type, *
    FROM templates, (SELECT source_file AS partition_key, count(*) AS records FROM permits GROUP BY ALL)
), placed AS (
    SELECT asset_name, partition_key AS source_file, records,
           regexp_extract(resolved_path, '(?s)^s3://permit-lake/(.*/)', 1) || left(trim(regexp_replace(
               regexp_extract(resolved_path, '[^/]*$'), '[<>:"/\\|?*;=]|[\s\v\x{85}\pZ]+', '_', 'g'
           ), '._'), 255) AS path
    FROM run_events JOIN {{resolve_output_paths}} USING (event_id)
)
SELECT asset_name, source_file, path, if(count(*) OVER same_path = 1, 'written', 'clash') AS status,
       CASE WHEN count(*) OVER same_path = 1 THEN records END AS row_count
FROM placed WINDOW same_path AS (PARTITION BY path)
