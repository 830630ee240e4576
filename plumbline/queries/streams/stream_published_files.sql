SELECT url, filename, partition_set, page_id, fetched_at AS first_seen, last_modified, size
FROM {{unregistered_listed_files}}
QUALIFY row_number() OVER (PARTITION BY url, filename ORDER BY fetched_at, page_id, entry_no) = 1
