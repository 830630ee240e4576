WITH usual AS (
    SELECT record_id, pmt_units,
           unnest(['jurisdiction', 'permit_dwellings', 'permit_month', 'unit_group']) AS field_name,
           unnest([jurisdiction, permit_dwellings, permit_month, unit_group]) AS usual_value
    FROM {{modelled_permits}}
)
SELECT record_id, field_name, replace(version_name, '_', '.') AS version,
       'cm_models_' || field_name || '_' || version AS asset_name,
       CASE WHEN field_name = 'jurisdiction' AND version_name = 'v0_1_0'
                THEN regexp_replace(trim(usual_value, ' '), '^CITY OF ', '')
            WHEN field_name = 'unit_group' AND version_name = 'v0_1_0' AND coalesce(pmt_units, '') = '' THEN '1_unit'
            ELSE usual_value
       END AS value
FROM usual JOIN model_versions USING (field_name)
WHERE is_active
