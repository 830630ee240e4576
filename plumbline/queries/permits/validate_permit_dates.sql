WITH marked AS (
    SELECT source_file, record_id, coalesce(date_text, '') = '' AS is_blank,
           NOT is_blank AND issued_on IS NULL AS is_bad,
           arg_min(date_form, record_id) FILTER (issued_on IS NOT NULL) OVER (PARTITION BY source_file) AS file_form,
           issued_on IS NOT NULL AND date_form <> file_form AS is_other_form
    FROM {{modelled_permits}}
)
SELECT source_file, count(*) AS records, count(*) FILTER (is_blank) AS blank_dates, count(*) FILTER (is_bad) AS bad_dates,
       file_form, count(*) FILTER (is_other_form) AS other_form_dates,
       min(record_id) FILTER (is_bad OR is_other_form) AS first_problem_id, first_problem_id IS NULL AS accepted
FROM marked
GROUP BY source_file, file_form
