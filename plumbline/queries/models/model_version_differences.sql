WITH outputs AS MATERIALIZED {{run_registered_models}}
SELECT field_name, a.version AS version_a, b.version AS version_b, a.value AS value_a, b.value AS value_b,
       count(*) AS permits, min(record_id) AS first_record_id
FROM outputs a JOIN outputs b USING (record_id, field_name)
WHERE a.version < b.version AND a.value IS DISTINCT FROM b.value
GROUP BY ALL
