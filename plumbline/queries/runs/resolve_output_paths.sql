WITH planned AS (
    SELECT DISTINCT event_id, asset_name, partition_key, path_template, list_transform(
        [asset_name] || string_split(partition_key, '|'),
        lambda text: left(trim(regexp_replace(text, '[<>:"/\\|?*;=]|[\s\v\x{85}\pZ]+', '_', 'g'), '._'), 255)
    ) AS safe
    FROM run_events WHERE event_type = 'planned'
), keyed AS (
    SELECT *, CASE WHEN partition_key IS NOT NULL THEN array_to_string(safe[2:], '/') END AS partition_path FROM planned
)
SELECT event_id, partition_path,
       CASE WHEN partition_key IS NULL THEN NULL
            WHEN coalesce(path_template, '') = '' THEN 's3://permit-lake/' || safe[1] || '/' || partition_path || '.parquet'
            ELSE if(path_template LIKE '/%', '', 's3://permit-lake/') || array_to_string(list_transform(
                regexp_extract_all(path_template, '(?s)\{\w+\}|.'),
                lambda piece: CASE piece WHEN '{filename}' THEN asset_name WHEN '{partition_path}' THEN partition_path
                                         WHEN '{upstream_partition_key}' THEN 'default_upstream' ELSE piece END
            ), '')
       END AS resolved_path
FROM keyed
