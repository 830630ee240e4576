-- Each modelled permit with every survey row that it pairs with.
SELECT permit.*, file_name AS survey_file, line_no, value AS survey_value, counted AS survey_count
FROM {{modelled_permits}} permit JOIN {{counted_survey_rows}} survey
  ON jurisdiction = upper(replace(place_name, 'ß', 'ss')) AND permit.unit_group = survey.unit_group
 AND permit_month = survey_date
WHERE measure = 'Units' AND state_fips IN ('', state_code) AND county_fips IN ('', county_code)
