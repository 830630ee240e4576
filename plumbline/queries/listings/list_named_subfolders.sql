WITH listed AS MATERIALIZED (
    FROM {{current_pages}} LEFT JOIN {{parse_directory_listings}} USING (page_id)
), requested AS (
    SELECT url AS root_url,
           unnest(['Midwest Region/', 'Northeast Region/', 'South Region/', 'West Region/']) AS folder_name
    FROM {{current_pages}} WHERE ends_with(url, '/pub/')
), folders AS (
    SELECT DISTINCT url AS root_url, filename AS folder_name, file_url FROM listed WHERE is_folder
), sizes AS (
    SELECT url AS file_url, count(*) FILTER (NOT is_folder) AS subfiles, count(*) FILTER (is_folder) AS subfolders
    FROM listed GROUP BY url
)
SELECT root_url, folder_name,
       CASE WHEN file_url IS NULL THEN 'not_found' WHEN subfiles IS NULL THEN 'not_fetched' ELSE 'ok' END AS status,
       subfiles, subfolders
FROM requested LEFT JOIN folders USING (root_url, folder_name) LEFT JOIN sizes USING (file_url)
