SELECT source_file, column_name, count(*) AS records, count(*) - count(cell) AS null_cells,
       count(*) FILTER (cell = '') AS empty_cells, count(DISTINCT cell) AS distinct_values,
       max(length(cell))::INTEGER AS max_length
FROM permits UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, source_file))))
GROUP BY source_file, column_name
