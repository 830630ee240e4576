SELECT record_id, survey_file, line_no, source_file, jurisdiction, permit_month, unit_group, permit_dwellings, survey_value
FROM {{permit_survey_pairs}}
