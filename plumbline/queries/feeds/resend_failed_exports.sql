WITH outbox AS (
    SELECT folder, partition_key, failures
    FROM {{pending_transfers}} FULL JOIN {{discover_permit_files}} USING (folder, partition_key)
), firsts AS (
    SELECT folder, partition_key, file_id, content
    FROM permit_files JOIN {{weekly_names}} ON name = file_name
    WHERE contains(lower(file_name[2:]), 'csv')
    QUALIFY row_number() OVER (PARTITION BY folder, partition_key ORDER BY modified_at, file_id) = 1
)
SELECT folder, partition_key, if(failures IS NULL, 'new', 'retry') AS reason, coalesce(failures, 0) AS logged_failures,
       if(file_id IS NULL, 'no_file', 'sent') AS status, file_id,
       CASE WHEN file_id IS NOT NULL THEN partition_key || '.csv' END AS dest_name,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM outbox LEFT JOIN firsts USING (folder, partition_key)
