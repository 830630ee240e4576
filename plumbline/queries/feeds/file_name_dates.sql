WITH runs AS (
    SELECT name, regexp_extract(name, '\d{4}_\d\d_\d\d') AS day_run, regexp_extract(name, '\d{4}_\d\d') AS week_run
    FROM (SELECT file_name AS name FROM permit_files UNION SELECT partition_key FROM partition_registry)
), parts AS (
    SELECT *, CASE WHEN day_run <> '' THEN 'day' WHEN week_run <> '' THEN 'week' ELSE 'none' END AS date_rule,
           try_cast(coalesce(nullif(day_run, ''), week_run)[1:4] AS INTEGER) AS y,
           try_cast(week_run[6:7] AS INTEGER) AS w
    FROM runs
)
SELECT name, date_rule,
       CASE WHEN y NOT BETWEEN 1678 AND 2261 THEN NULL
            WHEN date_rule = 'day' THEN try_strptime(day_run, '%Y_%m_%d')::DATE
            WHEN w = 0 THEN date_trunc('week', make_date(y, 1, 1))::DATE
            WHEN w <= 53 THEN date_trunc('week', make_date(y, 1, 7))::DATE + 7 * (w - 1)
       END AS file_date,
       strftime(file_date, '%Y-%m') AS file_month
FROM parts
