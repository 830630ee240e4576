-- Each record's four values under each combination.
WITH choices AS (
    SELECT model_combo, unnest(string_split(model_combo, ';')) AS choice FROM {{wanted_combinations}}
)
SELECT model_combo, record_id,
       max(value) FILTER (field_name = 'jurisdiction') AS jurisdiction,
       max(value) FILTER (field_name = 'permit_dwellings') AS permit_dwellings,
       max(value) FILTER (field_name = 'permit_month') AS permit_month,
       max(value) FILTER (field_name = 'unit_group') AS unit_group
FROM choices JOIN {{run_registered_models}}
  ON field_name = split_part(choice, '=', 1) AND version = replace(split_part(choice, '=', 2), '_', '.')
GROUP BY model_combo, record_id
