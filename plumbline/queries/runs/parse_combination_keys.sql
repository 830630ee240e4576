WITH combination_keys AS (
    SELECT DISTINCT folder, partition_key, split_part(partition_key, '|', 1) AS file_key,
           partition_key[strpos(partition_key, '|') + 1:] AS combination,
           regexp_full_match(combination || ';', '([^;=]*=[^;=]*;)+') AS is_valid,
           string_split(combination, ';') AS pieces
    FROM run_events WHERE asset_name = 'model_combinations' AND contains(partition_key, '|')
)
SELECT folder, partition_key, split_part(piece, '=', 1) AS field_name, file_key, is_valid,
       split_part(piece, '=', 2) AS version_name,
       'cm_models_' || field_name || '_' || replace(version_name, '_', '.') AS input_asset
FROM (SELECT *, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place FROM combination_keys WHERE is_valid)
QUALIFY place = max(place) OVER (PARTITION BY folder, partition_key, field_name)
UNION ALL
SELECT folder, partition_key, NULL, file_key, is_valid, NULL, NULL FROM combination_keys WHERE NOT is_valid
