WITH corrections AS MATERIALIZED (
    SELECT pmt_id, partition_set, CASE WHEN partition_set = 'imputation_files' THEN pmt_units ELSE pmt_date END AS cell
    FROM permit_files
    JOIN {{route_release_files}} USING (folder, file_name)
    JOIN {{delivered_records}} USING (file_id)
    WHERE partition_set <> 'weekly_files' AND pmt_id <> '' AND cell <> ''
    QUALIFY row_number() OVER (PARTITION BY pmt_id, partition_set ORDER BY modified_at DESC, file_id DESC, row_no DESC) = 1
)
SELECT record_id, permits.pmt_id, coalesce(units.cell, pmt_units) AS pmt_units, coalesce(dates.cell, pmt_date) AS pmt_date,
       units.cell IS NOT NULL AS units_corrected, dates.cell IS NOT NULL AS date_corrected
FROM permits
LEFT JOIN (FROM corrections WHERE partition_set = 'imputation_files') units ON units.pmt_id = permits.pmt_id
LEFT JOIN (FROM corrections WHERE partition_set = 'issued_date_files') dates ON dates.pmt_id = permits.pmt_id
