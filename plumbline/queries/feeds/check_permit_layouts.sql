WITH files AS (
    SELECT file_id, is_malformed, CASE WHEN NOT is_malformed THEN header END AS names FROM {{delivered_files}}
)
SELECT file_id, is_malformed, len(names)::INTEGER AS column_count,
       CASE WHEN NOT is_malformed THEN coalesce(array_to_string(names, ','), '') END AS header,
       CASE WHEN NOT is_malformed THEN coalesce(array_to_string(list_filter(
           ['PMT_DATE', 'PMT_UNITS', 'SITE_JURIS', 'SITE_STATE'], lambda name: NOT list_contains(names, name)
       ), ','), '') END AS missing_required,
       list_contains(names, 'SITE_STATE_FIPS') AS has_state_fips,
       list_contains(names, 'SITE_CNTY_FIPS') AS has_county_fips,
       list_has_all(names, ['EXTRACTED_DESCRIPTION', 'PMT_DESCRP']) AS can_classify
FROM files
