SELECT ['county', 'state', NULL, 'total'][grouping(state_code, county_code) + 1] AS level,
       survey_date, unit_group, state_code, county_code, count(*) AS places,
       sum(bldgs)::BIGINT AS bldgs, sum(units)::BIGINT AS units, sum(dollars)::BIGINT AS dollars
FROM {{merge_survey_revisions}}
GROUP BY survey_date, unit_group, ROLLUP (state_code, county_code)
