WITH attempts AS (
    SELECT *, row_number() OVER newest_first AS age,
           count(*) FILTER (return_code = 0) OVER newest_first AS later_successes,
           count(*) FILTER (return_code = 0) OVER (PARTITION BY folder, partition_key) > 0 AS ever_sent
    FROM (SELECT DISTINCT transfer_id, started_at, folder, partition_key, return_code FROM transfer_log)
    WINDOW newest_first AS (PARTITION BY folder, partition_key ORDER BY started_at DESC, transfer_id DESC)
)
SELECT folder, partition_key, max(transfer_id) FILTER (age = 1) AS transfer_id,
       max(return_code) FILTER (age = 1) AS return_code, count(*) AS failures, min(started_at) AS failing_since, ever_sent
FROM attempts
WHERE later_successes = 0
GROUP BY folder, partition_key, ever_sent
