WITH present AS (
    SELECT partition_set, folder, file_name AS partition_key, true AS is_present FROM {{route_release_files}}
), known AS (
    SELECT partition_set, folder, partition_key, min(registered_at) AS first_registered
    FROM partition_registry
    WHERE partition_set IN ('weekly_files', 'imputation_files', 'issued_date_files')
    GROUP BY ALL
)
SELECT partition_set, folder, partition_key,
       CASE WHEN first_registered IS NULL THEN 'add' WHEN is_present THEN 'keep' ELSE 'remove' END AS action,
       first_registered
FROM present FULL JOIN known USING (partition_set, folder, partition_key)
