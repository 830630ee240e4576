-- The records of all well-formed deliveries, with their known cells by name.
WITH records AS (
    SELECT file_id, header, unnest(records) AS cells, generate_subscripts(records, 1) - 1 AS row_no
    FROM {{delivered_files}} WHERE NOT is_malformed
), named AS (
    SELECT file_id, row_no,
           cells[list_position(header, 'PMT_ID')] AS pmt_id,
           cells[list_position(header, 'PMT_DATE')] AS pmt_date,
           cells[list_position(header, 'PMT_UNITS')] AS pmt_units,
           cells[list_position(header, 'PMT_VALUE')] AS pmt_value,
           cells[list_position(header, 'SITE_ADDRS')] AS site_addrs,
           cells[list_position(header, 'SITE_JURIS')] AS site_juris,
           cells[list_position(header, 'SITE_STATE')] AS site_state,
           cells[list_position(header, 'SITE_STATE_FIPS')] AS site_state_fips,
           cells[list_position(header, 'SITE_CNTY_FIPS')] AS site_cnty_fips,
           cells[list_position(header, 'EXTRACTED_DESCRIPTION')] AS extracted_description,
           cells[list_position(header, 'PMT_DESCRP')] AS pmt_descrp
    FROM records
)
SELECT file_id, row_no,
       CASE WHEN NOT list_contains(ARRAY{{missing_markers}}, COLUMNS('^(?:pmt|site|extracted)_.*'))
            THEN COLUMNS('^(?:pmt|site|extracted)_.*') ELSE '' END AS "\0"
FROM named
