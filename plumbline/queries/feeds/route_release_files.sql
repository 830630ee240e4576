WITH routed AS (
    SELECT DISTINCT folder, file_name,
           CASE WHEN regexp_full_match(file_name, 'data-feed-\d{4}-\d+\.csv') THEN 'weekly_files'
                WHEN regexp_full_match(file_name, 'data-feed-permit-imputations-\d{4}-\d+\.csv') THEN 'imputation_files'
                WHEN regexp_full_match(file_name, 'data-feed_issued-dates-\d{4}-\d\d-\d\d\.csv') THEN 'issued_date_files'
           END AS partition_set
    FROM permit_files
)
SELECT *,
       NOT EXISTS (
           FROM partition_registry known
           WHERE known.partition_key = file_name AND known.partition_set = routed.partition_set
             AND known.folder = routed.folder
       ) AS is_new,
       count(*) OVER (PARTITION BY folder, partition_set) AS files_in_set
FROM routed
WHERE partition_set IS NOT NULL
