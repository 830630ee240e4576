SELECT record_id, source_file, permit_dwellings, 'v0.0.2' AS permit_dwellings_version FROM {{modelled_permits}}
