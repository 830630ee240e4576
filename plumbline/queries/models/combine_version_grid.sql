SELECT model_combo, source_file,
       row_number() OVER (PARTITION BY model_combo, source_file ORDER BY record_id) - 1 AS file_row_number,
       jurisdiction, permit_dwellings, permit_month, unit_group
FROM {{combination_values}} JOIN permits USING (record_id)
