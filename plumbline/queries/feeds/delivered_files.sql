-- Every delivery's header and records, and whether it is malformed.
SELECT file_id, folder, file_name, modified_at,
       coalesce(any_value(cells) FILTER (row_no = -1), []) AS header,
       coalesce(list(cells ORDER BY row_no) FILTER (row_no >= 0), []) AS records,
       coalesce(NOT bool_and(is_well_quoted) OR max(len(cells)) > len(header), false) AS is_malformed
FROM permit_files LEFT JOIN {{delivered_rows}} USING (file_id)
GROUP BY file_id, folder, file_name, modified_at
