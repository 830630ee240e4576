-- Compares every name with every place of its state. DuckDB measures distance in bytes, so each letter
-- beyond ASCII is first swapped for a single byte that no name uses.
WITH names AS (
    SELECT state_fips, jurisdiction, count(*) AS permits
    FROM {{modelled_permits}} WHERE state_fips <> '' AND jurisdiction <> '' GROUP BY ALL
), places AS (
    SELECT DISTINCT state_code AS state_fips, upper(replace(place_name, 'ß', 'ss')) AS matched_place
    FROM {{ingest_survey_releases}}
), measured AS (
    SELECT state_fips, jurisdiction, matched_place,
           regexp_replace(jurisdiction || matched_place, '[[:ascii:]]', '', 'g') AS wide,
           levenshtein(
               translate(jurisdiction, wide, 'abcdefghijklmnopqrstuvwxyz'),
               translate(matched_place, wide, 'abcdefghijklmnopqrstuvwxyz')
           )::INTEGER AS distance
    FROM names JOIN places USING (state_fips)
), nearest AS (
    FROM measured WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY state_fips, jurisdiction ORDER BY distance, matched_place) = 1
)
SELECT state_fips, jurisdiction, permits, matched_place, distance
FROM names LEFT JOIN nearest USING (state_fips, jurisdiction)
