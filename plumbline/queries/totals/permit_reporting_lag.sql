WITH lags AS (
    SELECT state, jurisdiction, (week_monday + 6 - issued_on)::INTEGER AS days
    FROM {{modelled_permits}} JOIN {{weekly_names}} ON name = regexp_extract(source_file, '[^/]*$')
), places AS (
    SELECT state, jurisdiction, count(*) FILTER (days >= 0) AS permits, count(*) FILTER (days < 0) AS future_dated,
           count(*) FILTER (days > 30) AS over_30_days, list(days ORDER BY days) FILTER (days >= 0) AS sorted
    FROM lags WHERE days IS NOT NULL GROUP BY state, jurisdiction
)
SELECT * EXCLUDE (sorted), sorted[(permits + 1) // 2] AS median_lag, sorted[(9 * permits + 9) // 10] AS p90_lag,
       sorted[permits] AS max_lag
FROM places
