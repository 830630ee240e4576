-- The current survey at the grain of the comparison.
SELECT state_code AS state_fips, upper(replace(place_name, 'ß', 'ss')) AS jurisdiction, survey_date AS permit_month,
       unit_group, count(*) AS reports, sum(units)::BIGINT AS survey_units
FROM {{merge_survey_revisions}}
GROUP BY ALL
