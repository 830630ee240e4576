FROM {{ingest_survey_releases}}
