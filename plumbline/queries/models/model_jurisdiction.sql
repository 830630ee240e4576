SELECT record_id, source_file, jurisdiction, state, state_fips, county_fips, 'v0.0.2' AS jurisdiction_version
FROM {{modelled_permits}}
