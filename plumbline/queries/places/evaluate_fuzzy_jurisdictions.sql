WITH respelt AS MATERIALIZED (
    SELECT permits.* REPLACE (coalesce(matched_place, permits.site_juris) AS site_juris)
    FROM permits JOIN {{model_jurisdiction}} USING (record_id)
    LEFT JOIN (SELECT * EXCLUDE (permits) FROM {{fuzzy_match_jurisdictions}}) USING (state_fips, jurisdiction)
), cells AS (
    SELECT 'v0_0_2' AS version, * FROM {{permit_survey_gap}}
    UNION ALL
    SELECT 'nearest', * FROM (WITH permits AS (FROM respelt) FROM {{permit_survey_gap}})
)
SELECT 'jurisdiction=' || version || ';permit_dwellings=v0_0_2;permit_month=v0_0_2;unit_group=v0_0_2' AS model_combo,
       count(*) FILTER (presence = 'both') AS both_cells,
       count(*) FILTER (presence = 'permits_only') AS permits_only_cells,
       count(*) FILTER (presence = 'survey_only') AS survey_only_cells,
       sum(if(presence = 'both', permits, 0))::BIGINT AS matched_permits,
       coalesce(sum(abs(gap)), 0)::BIGINT AS absolute_gap,
       (rank() OVER (ORDER BY absolute_gap))::INTEGER AS gap_rank
FROM cells
GROUP BY version
