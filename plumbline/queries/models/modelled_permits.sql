-- The permits with their cells read as dates and numbers, and the columns of the four standard models.
WITH read AS (
    SELECT *, trim(pmt_date, ' ') AS date_text,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN 'iso'
                WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN 'iso_time'
                WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}') THEN 'slash'
                WHEN regexp_full_match(date_text, '\d{8}') THEN 'compact'
           END AS date_form,
           CASE WHEN date_form LIKE 'iso%' THEN try_strptime(date_text[1:10], '%Y-%m-%d')
                WHEN date_form = 'slash' THEN try_strptime(date_text, '%m/%d/%Y')
                WHEN date_form = 'compact' THEN try_strptime(date_text, '%Y%m%d')
           END::DATE AS any_day,
           CASE WHEN regexp_full_match(pmt_units, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *')
                THEN try_cast(pmt_units AS DOUBLE) END AS units_number,
           CASE WHEN regexp_full_match(pmt_value, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *')
                THEN try_cast(pmt_value AS DOUBLE) END AS value_number
    FROM permits
)
SELECT *,
       CASE WHEN year(any_day) BETWEEN 1678 AND 2261 THEN any_day END AS issued_on,
       CASE WHEN units_number BETWEEN 0 AND 1e12 AND units_number % 1 = 0 THEN units_number::BIGINT ELSE 0 END AS units_count,
       CASE WHEN value_number BETWEEN 0 AND 1e12 AND value_number % 1 = 0 THEN value_number::BIGINT ELSE 0 END AS value_count,
       strftime(issued_on, '%Y%m') AS permit_month,
       CASE WHEN units_number = 1 THEN '1_unit' WHEN units_number = 2 THEN '2_units'
            WHEN units_number BETWEEN 3 AND 4 THEN '3_4_units' WHEN units_number >= 5 THEN '5+_units'
            WHEN units_number = 0 THEN '0' ELSE 'unknown' END AS unit_group,
       -- DuckDB maps single characters, so the one Latin-1 letter whose capital is two is spelt out first.
       upper(replace(site_juris, 'ß', 'ss')) AS jurisdiction,
       upper(replace(site_state, 'ß', 'ss')) AS state,
       coalesce(site_state_fips, '') AS state_fips,
       coalesce(site_cnty_fips, '') AS county_fips,
       coalesce(pmt_units, '0') AS permit_dwellings
FROM read
