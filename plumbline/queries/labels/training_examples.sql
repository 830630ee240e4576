-- One row per classifier and example that it learns from.
SELECT * FROM (
    SELECT example_id, subset, description_processed AS text,
           unnest(['Category', 'Type', 'Class']) AS feature, unnest([label_category, label_type, label_class]) AS label
    FROM (
        SELECT *, 'None' AS subset FROM labeled_permits
        UNION ALL
        SELECT *, 'Chicago' FROM labeled_permits WHERE lower(juris_name) = 'chicago'
    )
)
WHERE text IS NOT NULL AND label IS NOT NULL
