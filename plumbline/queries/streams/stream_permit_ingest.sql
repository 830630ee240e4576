SELECT folder, partition_key, row_no, file_id, pmt_id, pmt_date, pmt_units, site_juris, site_state, pmt_descrp
FROM {{discover_permit_files}} JOIN {{delivered_records}} USING (file_id)
