"""Explicit schemas for the input tables. Schema inference is not used, so codes keep their leading zeros."""

# Raw columns of a permit record. Weekly file headers use the same names in upper case.
PERMIT_RAW_COLUMNS = (
    "pmt_id",
    "pmt_date",
    "pmt_units",
    "pmt_value",
    "site_addrs",
    "site_juris",
    "site_state",
    "site_state_fips",
    "site_cnty_fips",
    "extracted_description",
    "pmt_descrp",
)

# The last twelve columns of a survey release are ordered by unit group, then by measure.
UNIT_GROUPS = ("1_unit", "2_units", "3_4_units", "5+_units")
MEASURES = ("Bldgs", "Units", "Value")

TABLE_SCHEMAS = {
    "permits": "record_id bigint, source_file string, "
    + ", ".join(f"{c} string" for c in PERMIT_RAW_COLUMNS),
    "permit_files": (
        "file_id bigint, folder string, file_name string, modified_at timestamp_ntz, content binary"
    ),
    "survey_lines": "file_name string, line_no bigint, line string",
    "county_code_files": "file_name string, content string",
    "address_ranges": (
        "range_id bigint, state string, street string, first_number bigint, last_number bigint, "
        "jurisdiction string, county_fips string"
    ),
    "listing_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "labeled_permits": (
        "example_id bigint, juris_name string, description_processed string, "
        "label_category string, label_type string, label_class string"
    ),
    "lexicon": "word string, lemma string, is_stop boolean",
    "model_versions": "field_name string, version_name string, is_active boolean",
    "partition_registry": (
        "partition_key string, partition_set string, folder string, registered_at timestamp_ntz"
    ),
    "run_events": (
        "event_id bigint, event_time timestamp_ntz, event_type string, folder string, asset_name string, "
        "partition_key string, path_template string, output_path string, row_count bigint"
    ),
    "transfer_log": (
        "transfer_id bigint, started_at timestamp_ntz, folder string, partition_key string, "
        "return_code int, stdout_text string, stderr_text string"
    ),
}
