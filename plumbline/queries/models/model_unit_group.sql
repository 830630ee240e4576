SELECT record_id, source_file, unit_group, 'v0.0.2' AS unit_group_version FROM {{modelled_permits}}
