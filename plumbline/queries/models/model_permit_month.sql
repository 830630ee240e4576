SELECT record_id, source_file, permit_month, 'v0.0.2' AS permit_month_version FROM {{modelled_permits}}
