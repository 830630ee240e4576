SELECT record_id, source_file, permit_month, unit_group, permit_dwellings, jurisdiction, state, state_fips, county_fips
FROM {{modelled_permits}}
