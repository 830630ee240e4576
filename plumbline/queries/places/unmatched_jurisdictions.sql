SELECT state, jurisdiction, count(*) AS permits, count(DISTINCT source_file) AS files,
       min(permit_month) AS first_month, max(permit_month) AS last_month
FROM {{modelled_permits}} ANTI JOIN {{ingest_survey_releases}} ON jurisdiction = upper(replace(place_name, 'ß', 'ss'))
WHERE jurisdiction <> ''
GROUP BY state, jurisdiction
