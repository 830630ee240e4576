SELECT source_file, row_number() OVER (PARTITION BY source_file ORDER BY record_id) - 1 AS file_row_number,
       jurisdiction, state, state_fips, county_fips, 'v0.0.2' AS jurisdiction_version,
       permit_dwellings, 'v0.0.2' AS permit_dwellings_version,
       permit_month, 'v0.0.2' AS permit_month_version,
       unit_group, 'v0.0.2' AS unit_group_version
FROM {{modelled_permits}}
