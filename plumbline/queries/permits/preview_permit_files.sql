SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY record_id) - 1 AS row_no,
       record_id, pmt_id, pmt_date, pmt_units, site_juris, pmt_descrp
FROM permits
QUALIFY row_no < 5
