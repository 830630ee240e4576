WITH permit_side AS (
    SELECT state_fips, jurisdiction, permit_month, unit_group, count(*) AS records, sum(units_count) AS units
    FROM {{modelled_permits}}
    WHERE state_fips <> '' AND jurisdiction <> '' AND permit_month IS NOT NULL AND unit_group NOT IN ('0', 'unknown')
    GROUP BY ALL
)
SELECT state_fips, jurisdiction, permit_month, unit_group,
       CASE WHEN reports IS NULL THEN 'permits_only' WHEN records IS NULL THEN 'survey_only' ELSE 'both' END AS presence,
       coalesce(records, 0) AS permits, coalesce(units, 0)::BIGINT AS dwellings, survey_units,
       dwellings - survey_units AS gap
FROM permit_side FULL JOIN {{survey_cells}} USING (state_fips, jurisdiction, permit_month, unit_group)
