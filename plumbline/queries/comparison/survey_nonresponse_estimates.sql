SELECT state_fips, jurisdiction, permit_month, unit_group, if(presence = 'both', 'no_figure', 'no_report') AS reason,
       permits, dwellings AS estimated_units
FROM {{permit_survey_gap}} SEMI JOIN {{survey_cells}} USING (state_fips, jurisdiction)
WHERE permits > 0 AND survey_units IS NULL
