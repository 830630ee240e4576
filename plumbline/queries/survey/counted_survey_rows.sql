-- The long survey table, with each value as a count where it is one.
SELECT * EXCLUDE (number), CASE WHEN number BETWEEN 0 AND 1e12 AND number = floor(number) THEN number::BIGINT END AS counted
FROM (
    SELECT *, CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                   THEN try_cast(value AS DOUBLE) END AS number
    FROM {{ingest_survey_releases}}
)
