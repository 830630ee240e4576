SELECT state, jurisdiction, permit_month, unit_group, count(*) AS permits,
       sum(units_count)::BIGINT AS dwellings, sum(value_count)::BIGINT AS total_value
FROM {{modelled_permits}}
GROUP BY ALL
