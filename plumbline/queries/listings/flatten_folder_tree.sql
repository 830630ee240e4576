-- A breadth-first search that visits each page once per root.
WITH RECURSIVE listed AS MATERIALIZED (
    SELECT url, file_url, is_folder FROM {{current_pages}} JOIN {{parse_directory_listings}} USING (page_id)
), reached(root_url, url, hops) USING KEY (root_url, url) AS (
    SELECT DISTINCT url, url, 0 FROM listed WHERE ends_with(url, '/pub/')
    UNION ALL
    SELECT DISTINCT frontier.root_url, file_url, frontier.hops + 1
    FROM reached frontier JOIN listed USING (url)
    WHERE is_folder AND NOT EXISTS (
        FROM recurring.reached seen WHERE seen.root_url = frontier.root_url AND seen.url = file_url
    )
)
SELECT root_url, file_url, is_folder, hops + 1 AS depth, url AS parent_url
FROM reached JOIN listed USING (url)
QUALIFY row_number() OVER (PARTITION BY root_url, file_url, is_folder ORDER BY hops, url) = 1
