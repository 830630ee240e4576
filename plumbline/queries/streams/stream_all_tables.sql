WITH names AS (SELECT state_fips, county_fips, min(county_name) AS county_name FROM {{ingest_county_codes}} GROUP BY ALL),
codes AS (
    SELECT folder, partition_key, row_no, file_id, site_state_fips AS state_fips, site_cnty_fips AS county_fips
    FROM {{discover_permit_files}} JOIN {{delivered_records}} USING (file_id)
)
SELECT folder, partition_key, row_no, file_id, permit_month, unit_group, jurisdiction, permit_dwellings, county_name,
       survey_matches, survey_units
FROM {{refresh_all_tables}} JOIN codes USING (folder, partition_key, row_no) LEFT JOIN names USING (state_fips, county_fips)
