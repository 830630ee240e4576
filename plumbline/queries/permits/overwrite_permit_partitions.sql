WITH delivered AS MATERIALIZED (
    SELECT folder || '/' || file_name AS source_file, row_no, pmt_id, pmt_date, pmt_units, site_juris
    FROM {{land_permit_files}} JOIN {{delivered_records}} USING (file_id)
)
SELECT source_file, row_no,
       CASE WHEN source_file IN (SELECT source_file FROM permits) THEN 'replaced' ELSE 'added' END AS origin,
       pmt_id, pmt_date, pmt_units, site_juris
FROM delivered
UNION ALL
SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY record_id) - 1, 'kept',
       pmt_id, pmt_date, pmt_units, site_juris
FROM permits ANTI JOIN delivered USING (source_file)
