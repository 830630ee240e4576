WITH permit_side AS (
    SELECT model_combo, state_fips, chosen.jurisdiction, chosen.permit_month, chosen.unit_group,
           count(*) AS records, sum(units_count) AS dwellings
    FROM {{combination_values}} chosen JOIN {{modelled_permits}} USING (record_id)
    WHERE state_fips <> '' AND chosen.jurisdiction <> '' AND chosen.permit_month IS NOT NULL
      AND chosen.unit_group NOT IN ('0', 'unknown')
    GROUP BY ALL
), survey_side AS (
    SELECT unnest(ARRAY{{wanted_combinations}}) AS model_combo, * FROM {{survey_cells}}
), cells AS (
    FROM permit_side FULL JOIN survey_side USING (model_combo, state_fips, jurisdiction, permit_month, unit_group)
)
SELECT model_combo,
       count(records + reports) AS both_cells,
       count(records) - both_cells AS permits_only_cells,
       count(reports) - both_cells AS survey_only_cells,
       coalesce(sum(records) FILTER (reports > 0), 0)::BIGINT AS matched_permits,
       coalesce(sum(abs(coalesce(dwellings, 0) - survey_units)), 0)::BIGINT AS absolute_gap,
       (rank() OVER (ORDER BY absolute_gap))::INTEGER AS gap_rank
FROM {{wanted_combinations}} LEFT JOIN cells USING (model_combo)
GROUP BY model_combo
