SELECT source_file, record_id, record_id IS NOT NULL AS found, pmt_id, pmt_date
FROM (
    SELECT DISTINCT folder || '/' || partition_key AS source_file
    FROM partition_registry WHERE partition_set = 'weekly_files' AND folder IS NOT NULL
) LEFT JOIN permits USING (source_file)
