WITH entries AS MATERIALIZED {{parse_directory_listings}},
steps AS (
    SELECT page_id, url, lag(page_id) OVER (PARTITION BY url ORDER BY fetched_at, page_id) AS earlier_id
    FROM listing_pages SEMI JOIN entries USING (page_id)
    QUALIFY earlier_id IS NOT NULL
), files AS (
    FROM entries WHERE NOT is_folder QUALIFY entry_no = min(entry_no) OVER (PARTITION BY page_id, filename)
), earlier AS (
    SELECT steps.page_id, filename, url, last_modified AS old_modified, size AS old_size
    FROM steps JOIN files ON files.page_id = earlier_id
), later AS (
    SELECT page_id, filename, url, last_modified AS new_modified, size AS new_size
    FROM steps JOIN files USING (page_id)
)
SELECT page_id, filename, url,
       CASE WHEN old_size IS NULL THEN 'added' WHEN new_size IS NULL THEN 'removed' ELSE 'modified' END AS change,
       old_modified, old_size, new_modified, new_size
FROM earlier FULL JOIN later USING (page_id, filename, url)
WHERE old_modified IS DISTINCT FROM new_modified OR old_size IS DISTINCT FROM new_size
