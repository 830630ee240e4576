WITH dated AS (
    SELECT state, jurisdiction, permit_month, units_count,
           CASE WHEN issued_on >= min(week_monday) OVER feed THEN floor((week_monday + 6 - issued_on) / 7) END AS delay,
           floor((max(week_monday) OVER feed + 6 - issued_on) / 7) AS age
    FROM {{modelled_permits}} JOIN {{weekly_names}} ON name = regexp_extract(source_file, '[^/]*$')
    WINDOW feed AS (PARTITION BY regexp_replace(source_file, '/?[^/]*$', ''))
), triangle AS (
    SELECT delay, age, count(*) AS arrived FROM dated WHERE delay BETWEEN 0 AND 60 GROUP BY ALL
), steps AS (
    -- How much the total grew in each week of delay, among the permits that are old enough to tell.
    SELECT week, sum(arrived) / sum(arrived) FILTER (delay < week) AS growth
    FROM range(61) weeks(week) JOIN triangle ON week BETWEEN delay AND age
    GROUP BY week
), factors AS (
    SELECT delay, age, product(growth) AS factor FROM triangle JOIN steps ON week > age GROUP BY ALL
)
SELECT state, jurisdiction, permit_month, count(*) AS permits, sum(units_count)::BIGINT AS dwellings,
       sum(coalesce(factor, 1)) AS expected_permits, sum(units_count * coalesce(factor, 1)) AS expected_dwellings
FROM dated LEFT JOIN factors USING (delay, age)
GROUP BY state, jurisdiction, permit_month
