-- The label of every choice of one active version per field, built up one field at a time.
WITH RECURSIVE choices AS (
    SELECT field_name || '=' || version_name AS choice,
           list_position(['jurisdiction', 'permit_dwellings', 'permit_month', 'unit_group'], field_name) AS place
    FROM model_versions WHERE is_active
), chosen AS (
    SELECT choice AS model_combo, place FROM choices WHERE place = 1
    UNION ALL
    SELECT model_combo || ';' || choice, choices.place FROM chosen JOIN choices ON choices.place = chosen.place + 1
)
SELECT model_combo FROM chosen WHERE place = 4
