SELECT url, filename, partition_set, file_url, last_modified, size,
       (row_number() OVER (PARTITION BY url ORDER BY entry_no) + 3) // 4 AS poll_no
FROM (
    FROM {{unregistered_listed_files}} SEMI JOIN {{current_pages}} USING (page_id)
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY url, filename)
)
