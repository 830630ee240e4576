SELECT folder, partition_key, records.* EXCLUDE (file_id)
FROM {{discover_permit_files}} JOIN {{delivered_records}} records USING (file_id)
