-- Every sighting of a release or code file that the registry doesn't hold.
SELECT * FROM (
    SELECT url, fetched_at, entry.*,
           CASE WHEN ends_with(url, '/codes/') THEN 'county_codes' ELSE 'survey_releases' END AS partition_set
    FROM listing_pages JOIN {{parse_directory_listings}} entry USING (page_id)
    WHERE NOT is_folder AND (ends_with(url, '/codes/') OR ends_with(filename, 'c.txt'))
) listed
WHERE NOT EXISTS (
    FROM partition_registry known
    WHERE known.partition_set = listed.partition_set AND folder = url AND partition_key = listed.filename
)
