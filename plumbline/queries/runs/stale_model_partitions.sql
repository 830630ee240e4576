WITH latest AS (
    SELECT folder, partition_key, asset_name, max(event_time) AS model_time
    FROM run_events WHERE event_type = 'materialized' AND partition_key IS NOT NULL GROUP BY ALL
), needed AS (
    SELECT folder, partition_key, model_time AS input_time, unnest(ARRAY(
        SELECT DISTINCT 'cm_models_' || field_name || '_' || replace(version_name, '_', '.')
        FROM model_versions WHERE is_active
    )) AS asset_name
    FROM latest WHERE latest.asset_name = 'cm_permit_files'
)
SELECT folder, partition_key, asset_name, if(model_time IS NULL, 'missing', 'outdated') AS reason, input_time, model_time
FROM needed LEFT JOIN latest USING (folder, partition_key, asset_name)
WHERE model_time IS NULL OR model_time < input_time
