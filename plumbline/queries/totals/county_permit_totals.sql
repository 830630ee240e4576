WITH codes AS MATERIALIZED {{ingest_county_codes}},
totals AS (
    SELECT state_fips, county_fips, permit_month, count(*) AS permits, sum(units_count)::BIGINT AS dwellings
    FROM {{modelled_permits}} GROUP BY ALL
)
SELECT state_fips, county_fips, permit_month,
       CASE WHEN state_fips = '' OR county_fips = '' THEN 'missing'
            WHEN NOT EXISTS (FROM codes WHERE codes.state_fips = totals.state_fips) THEN 'unknown_state'
            WHEN listed IS NULL THEN 'unknown_county'
            ELSE 'ok'
       END AS code_status,
       county_name, permits, dwellings
FROM totals LEFT JOIN (
    SELECT state_fips, county_fips, count(*) AS listed, min(county_name) AS county_name FROM codes GROUP BY ALL
) USING (state_fips, county_fips)
