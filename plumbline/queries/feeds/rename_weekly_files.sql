SELECT file_id, status, week_monday, partition_key,
       CASE WHEN status = 'renamed' THEN partition_key || '.csv' ELSE partition_key END AS new_name
FROM permit_files JOIN {{weekly_names}} ON name = file_name
