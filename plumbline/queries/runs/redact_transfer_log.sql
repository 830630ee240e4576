SELECT DISTINCT transfer_id,
       regexp_replace(coalesce(nullif(stdout_text, ''), 'No output'),
                      'Authorization: Basic [A-Za-z0-9+/=]+', 'Authorization: Basic ***REDACTED***', 'g') AS stdout_clean,
       regexp_replace(coalesce(nullif(stderr_text, ''), 'No output'),
                      'Authorization: Basic [A-Za-z0-9+/=]+', 'Authorization: Basic ***REDACTED***', 'g') AS stderr_clean,
       return_code, CASE WHEN return_code IS DISTINCT FROM 0 THEN 'File transfer failed.' END AS error
FROM transfer_log
