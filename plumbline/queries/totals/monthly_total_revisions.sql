SELECT state, permit_month, week_monday, count(*) AS added_permits,
       (sum(count(*)) OVER so_far)::BIGINT AS permits_so_far,
       (sum(sum(units_count)) OVER so_far)::BIGINT AS dwellings_so_far,
       permits_so_far / sum(count(*)) OVER (PARTITION BY state, permit_month) AS share_of_final
FROM {{modelled_permits}} JOIN {{weekly_names}} ON name = regexp_extract(source_file, '[^/]*$')
WHERE week_monday IS NOT NULL AND permit_month IS NOT NULL
GROUP BY state, permit_month, week_monday
WINDOW so_far AS (PARTITION BY state, permit_month ORDER BY week_monday)
