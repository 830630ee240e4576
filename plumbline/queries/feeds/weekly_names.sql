-- The week and partition key of every delivered or loaded file name.
WITH names AS (
    SELECT file_name AS name FROM permit_files
    UNION
    SELECT regexp_extract(source_file, '[^/]*$') FROM permits
), numbers AS (
    SELECT name,
           try_cast(regexp_extract(name, '^[A-Za-z]+-[A-Za-z]+-(\d{4})-(\d+)', 1) AS INTEGER) AS y,
           try_cast(regexp_extract(name, '^[A-Za-z]+-[A-Za-z]+-(\d{4})-(\d+)', 2) AS INTEGER) AS w
    FROM names
), mondays AS (
    SELECT *, CASE WHEN y >= 1678 AND w <= 53 THEN date_trunc('week', make_date(y, 1, 4))::DATE + 7 * (w - 1) END AS monday
    FROM numbers
)
SELECT name,
       CASE WHEN y IS NULL THEN 'unchanged' WHEN isoyear(monday) = y THEN 'renamed' ELSE 'bad_week' END AS status,
       CASE WHEN isoyear(monday) = y THEN monday END AS week_monday,
       CASE WHEN y IS NULL THEN name ELSE 'cm_orig_' || strftime(week_monday, '%Y_%m_%d') END AS partition_key
FROM mondays
