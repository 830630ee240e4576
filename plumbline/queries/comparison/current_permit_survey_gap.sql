WITH current_records AS MATERIALIZED (
    SELECT permits.* REPLACE (corrected.pmt_units AS pmt_units, corrected.pmt_date AS pmt_date)
    FROM permits JOIN {{apply_permit_corrections}} corrected USING (record_id)
    WHERE coalesce(permits.pmt_id, '') = '' OR record_id IN (SELECT record_id FROM {{upsert_latest_permits}})
)
FROM (WITH permits AS (FROM current_records) FROM {{permit_survey_gap}})
