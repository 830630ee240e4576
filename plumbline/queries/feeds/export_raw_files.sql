SELECT folder, partition_key, partition_key || '.csv' AS dest_name, file_size AS size_bytes, sha256(content) AS sha256
FROM {{discover_permit_files}} JOIN permit_files USING (file_id, folder)
