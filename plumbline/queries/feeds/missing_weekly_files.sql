WITH files AS (
    SELECT folder, file_name AS name FROM permit_files
    UNION
    SELECT regexp_extract(source_file, '(?s)^(.*)/', 1), regexp_extract(source_file, '[^/]*$') FROM permits
), weeks AS (
    SELECT folder, week_monday, lead(week_monday) OVER (PARTITION BY folder ORDER BY week_monday) AS next_monday
    FROM files JOIN {{weekly_names}} USING (name)
    WHERE week_monday IS NOT NULL
)
SELECT folder, week_monday + 7 AS first_monday, next_monday - 7 AS last_monday,
       ((next_monday - week_monday) // 7 - 1)::INTEGER AS weeks
FROM weeks
WHERE next_monday - week_monday > 7
