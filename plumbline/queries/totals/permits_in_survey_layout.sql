SELECT permit_month, state_fips, county_fips, jurisdiction,
       count(*) FILTER (unit_group = '1_unit') AS bldgs_1,
       sum(if(unit_group = '1_unit', units_count, 0))::BIGINT AS units_1,
       sum(if(unit_group = '1_unit', value_count, 0))::BIGINT AS value_1,
       count(*) FILTER (unit_group = '2_units') AS bldgs_2,
       sum(if(unit_group = '2_units', units_count, 0))::BIGINT AS units_2,
       sum(if(unit_group = '2_units', value_count, 0))::BIGINT AS value_2,
       count(*) FILTER (unit_group = '3_4_units') AS bldgs_3_4,
       sum(if(unit_group = '3_4_units', units_count, 0))::BIGINT AS units_3_4,
       sum(if(unit_group = '3_4_units', value_count, 0))::BIGINT AS value_3_4,
       count(*) FILTER (unit_group = '5+_units') AS bldgs_5,
       sum(if(unit_group = '5+_units', units_count, 0))::BIGINT AS units_5,
       sum(if(unit_group = '5+_units', value_count, 0))::BIGINT AS value_5
FROM {{modelled_permits}}
WHERE jurisdiction <> '' AND permit_month IS NOT NULL AND unit_group NOT IN ('0', 'unknown')
GROUP BY ALL
