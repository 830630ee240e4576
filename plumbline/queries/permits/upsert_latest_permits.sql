SELECT pmt_id, record_id, source_file, pmt_date, pmt_units, pmt_value, site_juris,
       count(*) OVER (PARTITION BY pmt_id) AS times_sent
FROM permits
WHERE pmt_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY pmt_id
    ORDER BY try_cast(regexp_extract(source_file, '-(\d{4})-(\d+)\.csv$', 1) AS INTEGER) DESC NULLS LAST,
             try_cast(regexp_extract(source_file, '-(\d{4})-(\d+)\.csv$', 2) AS HUGEINT) DESC NULLS LAST,
             record_id DESC
) = 1
