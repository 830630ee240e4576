"""Tests for model versions, their stored outputs and version combinations."""

import pytest
from pyspark.sql import functions as F

from plumbline.models import rules
from plumbline.models.registry import FIELD_COLUMNS, ModelRegistry
from plumbline.operators import survey
from plumbline.plans import modelling
from plumbline.plans.registry import PartitionRegistry
from tests.support import (
    at,
    make_df,
    get_parquet_mtimes,
    make_permit,
    make_survey_release,
    make_survey_line,
    collect_sorted_rows,
    scoped_setting,
)

DEFAULT_MODEL_VERSIONS = (
    "jurisdiction=v0_0_2;permit_dwellings=v0_0_2;permit_month=v0_0_2;unit_group=v0_0_2"
)


def test_unit_groups():
    units_by_group = {
        "1_unit": ["1", "1.0"],
        "2_units": ["2"],
        "3_4_units": ["3", "3.5", "4"],
        "5+_units": ["5", "inf"],
        "0": ["0", "-0"],
        "unknown": ["4.5", "0.5", "2.5", "-1", "nan", "5d", "", None],
    }
    permits_df = make_df(
        "expected string, pmt_units string",
        [(group, units) for group in units_by_group for units in units_by_group[group]],
    )
    assert rules.unit_group(permits_df).filter("NOT unit_group <=> expected").isEmpty()


def test_either_fips_column_may_be_missing():
    permits_df = make_df("permits", [make_permit(1, site_juris="straße")])
    columns = FIELD_COLUMNS["jurisdiction"]
    assert collect_sorted_rows(
        rules.jurisdiction(permits_df.drop("site_state_fips")), *columns
    ) == [("STRASSE", "QA", "", "001")]
    assert collect_sorted_rows(
        rules.jurisdiction(permits_df.drop("site_cnty_fips")), *columns
    ) == [("STRASSE", "QA", "01", "")]


def test_unparseable_dates_are_counted(lake, caplog):
    permits_df = make_df(
        "permits",
        [
            make_permit(n, "f", pmt_date=date)
            for n, date in enumerate(["20210105", "", None, "N/A", "2021-02-30"])
        ],
    )
    modelling.run_month_model(lake, permits_df, ModelRegistry().model("permit_month"))
    assert collect_sorted_rows(lake.merged("files_with_unreadable_dates").read()) == [
        ("f", 2)
    ]
    assert "2 dates could not be read" in caplog.text


def test_custom_model_version_runs_without_job_changes(lake):
    registry = ModelRegistry()
    registry.register(
        "permit_dwellings",
        "v0_2_0",
        lambda df: df.withColumn("permit_dwellings", F.trim("pmt_units")),
    )
    versions_df = make_df(
        "model_versions",
        [
            ("permit_dwellings", "v0_2_0", True),
            ("unit_group", "v0_0_2", False),
            ("cct", "v1", True),
        ],
    )
    outputs_df = modelling.run_models(
        lake,
        make_df("permits", [make_permit(1, "f", pmt_units=" 5 ")]),
        registry.active(versions_df),
    )

    table_name = "cm_models_permit_dwellings_v0.2.0"
    assert collect_sorted_rows(outputs_df) == [
        (1, "permit_dwellings", "v0.2.0", table_name, "5")
    ]
    assert collect_sorted_rows(
        lake.partitioned(table_name, "source_file").read(), "permit_dwellings_version"
    ) == [("v0.2.0",)]
    assert collect_sorted_rows(lake.writes(), "asset_name", "row_count") == [
        (table_name, 1)
    ]


def test_sync_combinations_is_idempotent(lake):
    unrelated_entry = ("outdated", "raw_files", "/drop/a", at(0))
    registry = PartitionRegistry(
        lake,
        make_df(
            "partition_registry",
            [unrelated_entry, ("outdated", "model_combinations", "/drop/a", at(0))],
        ),
    )
    models = ModelRegistry().standard()
    assert collect_sorted_rows(modelling.sync_combinations(lake, registry, models)) == [
        (DEFAULT_MODEL_VERSIONS, "add"),
        ("outdated", "remove"),
    ]
    synced_rows = collect_sorted_rows(registry.read())
    assert [row[:3] for row in synced_rows] == [
        (DEFAULT_MODEL_VERSIONS, "model_combinations", None),
        unrelated_entry[:3],
    ]
    assert collect_sorted_rows(modelling.sync_combinations(lake, registry, models)) == [
        (DEFAULT_MODEL_VERSIONS, "keep")
    ]
    assert collect_sorted_rows(registry.read()) == synced_rows
    assert collect_sorted_rows(
        modelling.sync_combinations(lake, registry, models[1:])
    ) == [(DEFAULT_MODEL_VERSIONS, "remove")]


def test_output_row_count_mismatches_are_reported(lake):
    registry = ModelRegistry()
    permits_df = make_df(
        "permits", [make_permit(1, "f"), make_permit(2, "f"), make_permit(3, "g")]
    )
    modelling.store_by_position(lake, permits_df, registry.standard())
    modelling.store_by_position(
        lake, permits_df.filter("record_id = 1"), [registry.model("unit_group")]
    )
    combined_df = modelling.combine_stored_outputs(
        lake, DEFAULT_MODEL_VERSIONS, registry
    )
    assert collect_sorted_rows(combined_df, "source_file", "file_row_number") == [
        ("f", 0),
        ("g", 0),
    ]
    assert collect_sorted_rows(lake.merged("files_with_uneven_outputs").read()) == [
        ("f", 2, 2, 2, 1)
    ]


def test_joins_outputs_with_different_bucket_counts(spark, lake):
    registry = ModelRegistry()
    permits_df = make_df(
        "permits", [make_permit(n, f"file {n % 9}") for n in range(30)]
    )
    first_model, *other_models = registry.standard()
    with scoped_setting(spark, "spark.sql.shuffle.partitions", "3"):
        modelling.store_by_position(lake, permits_df, [first_model])
    modelling.store_by_position(lake, permits_df, other_models)
    assert modelling.positional_table(lake, first_model).buckets == 3
    assert (
        modelling.combine_stored_outputs(lake, DEFAULT_MODEL_VERSIONS, registry).count()
        == 30
    )
    assert not lake.merged("files_with_uneven_outputs").has_rows()


def test_version_grid_writes_only_missing_partitions(lake):
    registry = ModelRegistry()
    permits_df = make_df(
        "permits", [make_permit(1, "f", pmt_units=""), make_permit(2, "g")]
    )
    modelling.refresh_version_grid(
        lake, permits_df.filter("source_file = 'f'"), registry.standard()
    )
    initial_mtimes = get_parquet_mtimes(lake.path("version_grid"))
    grid_df = modelling.refresh_version_grid(
        lake, permits_df, [*registry.standard(), registry.model("unit_group", "v0_1_0")]
    )
    assert [
        group
        for *_, group in collect_sorted_rows(
            grid_df, "model_combo", "source_file", "unit_group"
        )
    ] == ["unknown", *["1_unit"] * 3]
    assert (
        initial_mtimes.items() < get_parquet_mtimes(lake.path("version_grid")).items()
        and len(initial_mtimes) == 1
    )


def test_version_grid_recomputes_backfilled_file(lake):
    models = ModelRegistry().standard()
    unchanged_permit = make_permit(9, "g")
    modelling.refresh_version_grid(
        lake,
        make_df(
            "permits", [make_permit(1, "f"), make_permit(2, "f"), unchanged_permit]
        ),
        models,
    )
    grid_df = modelling.refresh_version_grid(
        lake,
        make_df("permits", [make_permit(1, "f", pmt_units="2"), unchanged_permit]),
        models,
    )
    assert collect_sorted_rows(grid_df, "source_file", "unit_group") == [
        ("f", "2_units"),
        ("g", "1_unit"),
    ]
    assert collect_sorted_rows(
        lake.writes().filter("asset_name = 'version_grid'"), "row_count"
    ) == [(1,), (3,)]


def test_stale_pairs_are_removed_when_file_no_longer_matches_survey(lake):
    reports_df = survey.reports(
        make_df("survey_lines", make_survey_release("so2101c.txt", make_survey_line()))
    )
    modelling.compare_with_survey(
        lake, make_df("permits", [make_permit(1, "f"), make_permit(2, "g")]), reports_df
    )
    pairs_df = modelling.compare_with_survey(
        lake, make_df("permits", [make_permit(1, "f", site_juris="Birch")]), reports_df
    )
    assert collect_sorted_rows(pairs_df, "record_id") == [(2,)]


def test_version_and_combination_limits_are_configurable():
    versions_df = make_df(
        "model_versions",
        [(field, f"v{n}", True) for field in FIELD_COLUMNS for n in range(11)],
    )
    assert len(ModelRegistry().active(versions_df, max_combinations=11**4)) == 44
    for limits in ({}, {"max_versions": 43, "max_combinations": 11**4}):
        with pytest.raises(ValueError):
            ModelRegistry().active(versions_df, **limits)
