WITH cells AS (
    SELECT state_fips, permit_month, jurisdiction, coalesce(survey_units, 0) AS units,
           bool_or(presence = 'both') OVER (PARTITION BY state_fips, permit_month, jurisdiction) AS is_covered
    FROM {{permit_survey_gap}}
    WHERE presence <> 'permits_only'
)
SELECT state_fips, permit_month,
       count(DISTINCT jurisdiction) AS survey_places,
       count(DISTINCT jurisdiction) FILTER (is_covered) AS covered_places,
       sum(units)::BIGINT AS survey_units,
       coalesce(sum(units) FILTER (is_covered), 0)::BIGINT AS covered_units,
       covered_units / nullif(survey_units, 0) AS coverage
FROM cells
GROUP BY state_fips, permit_month
