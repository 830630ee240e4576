WITH names AS (
    SELECT DISTINCT url, entry.filename, unnest(['.txt', '.TXT']) AS file_ending
    FROM listing_pages JOIN {{parse_directory_listings}} entry USING (page_id)
    WHERE NOT is_folder
)
SELECT url, filename, file_ending, left(stem, 2) AS region_code,
       substr(stem, 3, greatest(length(stem) - 3, 0)) AS date_str, right(stem, 1) AS suffix
FROM (SELECT *, replace(filename, file_ending, '') AS stem FROM names)
