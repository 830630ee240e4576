SELECT survey_file, line_no, unit_group, jurisdiction, permit_month, survey_value,
       count(*) AS permits, sum(units_count)::BIGINT AS dwellings
FROM {{permit_survey_pairs}}
GROUP BY ALL
