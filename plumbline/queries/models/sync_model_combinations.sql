SELECT model_combo, CASE WHEN is_known IS NULL THEN 'add' WHEN is_wanted THEN 'keep' ELSE 'remove' END AS action
FROM (SELECT model_combo, true AS is_wanted FROM {{wanted_combinations}})
FULL JOIN (
    SELECT DISTINCT partition_key AS model_combo, true AS is_known
    FROM partition_registry WHERE partition_set = 'model_combinations'
) USING (model_combo)
