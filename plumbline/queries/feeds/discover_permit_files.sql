WITH firsts AS (
    SELECT delivery.*, named.partition_key
    FROM permit_files delivery JOIN {{weekly_names}} named ON name = file_name
    WHERE contains(lower(file_name[2:]), 'csv') AND named.partition_key IS NOT NULL AND NOT EXISTS (
        FROM partition_registry known
        WHERE partition_set = 'raw_files' AND known.folder = delivery.folder
          AND known.partition_key = named.partition_key
    )
    QUALIFY row_number() OVER (PARTITION BY folder, partition_key ORDER BY modified_at, file_id) = 1
)
SELECT folder, partition_key, file_id, folder || '/' || file_name AS file_path,
       replace(strftime(modified_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' AS last_modified,
       octet_length(content) AS file_size,
       (row_number() OVER (PARTITION BY folder ORDER BY modified_at, file_id) + 3) // 4 AS poll_no
FROM firsts
