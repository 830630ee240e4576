"""Tests for discovering, landing, loading and exporting source files."""

import csv
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumbline.plans import intake
from plumbline.plans.registry import PartitionRegistry
from plumbline.sources import by_path
from tests.folders import put
from tests.support import (
    at,
    make_permit_files_df,
    make_permit_file,
    make_df,
    make_listing_page,
    get_parquet_mtimes,
    collect_sorted_rows,
)

KEY = ("partition_set", "folder", "partition_key")


def make_registry(lake, *entries) -> PartitionRegistry:
    return PartitionRegistry(
        lake,
        make_df(
            "partition_registry",
            [
                (key, partition_set, folder, at(0))
                for partition_set, folder, key in entries
            ],
        ),
    )


def test_routing_registers_each_new_file_name_once(lake):
    existing_entry = ("weekly_files", "/drop/a", "data-feed-2021-1.csv")
    registry = make_registry(lake, existing_entry)
    file_names = [
        "data-feed-2021-1.csv",
        "data-feed-2021-2.csv",
        "data-feed-2021-2.csv",
        "notes.txt",
    ]
    files_df = make_permit_files_df(
        *[make_permit_file(n, name, "") for n, name in enumerate(file_names)]
    )
    assert collect_sorted_rows(
        intake.route_releases(lake, registry, files_df), "is_new", "files_in_set"
    ) == [(False, 2), (True, 2)]
    assert collect_sorted_rows(
        intake.route_releases(lake, registry, files_df), "is_new"
    ) == [(False,), (False,)]
    assert collect_sorted_rows(registry.read(), *KEY) == [
        existing_entry,
        ("weekly_files", "/drop/a", "data-feed-2021-2.csv"),
    ]


def test_reconcile_preserves_other_partition_sets(lake):
    unrelated_entry = ("raw_files", "/drop/a", "gone.csv")
    registry = make_registry(
        lake,
        unrelated_entry,
        unrelated_entry,
        ("weekly_files", "/drop/a", "gone.csv"),
        ("weekly_files", None, "x"),
    )
    files_df = make_permit_files_df(make_permit_file(1, "data-feed-2021-1.csv", ""))
    assert collect_sorted_rows(
        intake.reconcile_releases(lake, registry, files_df), "action"
    ) == [("add",), ("remove",), ("remove",)]
    reconciled_rows = collect_sorted_rows(registry.read())
    assert collect_sorted_rows(registry.read(), *KEY) == [
        unrelated_entry,
        unrelated_entry,
        ("weekly_files", "/drop/a", "data-feed-2021-1.csv"),
    ]
    assert collect_sorted_rows(
        intake.reconcile_releases(lake, registry, files_df), "action"
    ) == [("keep",)]
    assert collect_sorted_rows(registry.read()) == reconciled_rows


def test_published_files_are_discovered_once(lake):
    url = "https://a.example/pub/"
    pages_df = make_df(
        "listing_pages",
        [
            (
                1,
                url,
                at(0),
                make_listing_page("a_c.txt", "b_c.txt", "y.txt", "y.txt", "sub/"),
            )
        ],
    )
    registry = make_registry(lake, ("survey_releases", url, "a_c.txt"))
    assert collect_sorted_rows(
        intake.discover_published_files(lake, registry, pages_df), "file_url"
    ) == [(f"{url}b_c.txt",)]
    assert collect_sorted_rows(lake.merged("skipped_published_names").read()) == [
        (url, 1)
    ]
    assert intake.discover_published_files(lake, registry, pages_df).isEmpty()
    assert registry.read().count() == 2


def test_ingest_preserves_extra_columns_and_is_idempotent(lake):
    files_df = make_permit_files_df(
        make_permit_file(
            1, "data-feed-2021-1.csv", "OWNER,PMT_ID,OWNER\nÁna,007,second\nNA,008\n"
        ),
        make_permit_file(2, "data-feed-2021-2.csv", "PMT_ID\n"),
        make_permit_file(3, "data-feed-2021-3.csv", "PMT_ID\n1,2\n"),
    )
    registry = PartitionRegistry(lake)
    table = intake.ingest_permit_files(lake, registry, files_df)
    initial_mtimes = get_parquet_mtimes(table.path)
    intake.ingest_permit_files(lake, registry, files_df)

    assert get_parquet_mtimes(table.path) == initial_mtimes and len(initial_mtimes) == 1
    assert collect_sorted_rows(
        table.read(), "row_no", "pmt_id", "pmt_date", "extra_columns"
    ) == [
        (0, "007", "", {"OWNER": "Ána"}),
        (1, "008", "", {"OWNER": ""}),
    ]
    assert collect_sorted_rows(registry.read(), *KEY) == [
        ("raw_files", "/drop/a", "cm_orig_2021_01_04")
    ]
    assert collect_sorted_rows(
        intake.ingested_files(lake).read(),
        "file_path",
        "records",
        "columns",
        "file_size",
        "modified_at",
    ) == [("/drop/a/data-feed-2021-1.csv", 2, 3, 41, at(0))]
    assert collect_sorted_rows(
        lake.quarantine(intake.MALFORMED_FILES).read(), "file_id"
    ) == [(3,)]


@settings(max_examples=300)
@given(text=st.text("a\n\r", max_size=12), size=st.integers(1, 5))
def test_every_line_is_read_by_exactly_one_split(tmp_path, text, size):
    (tmp_path / "file").write_bytes(text.encode())
    offsets = range(0, max(len(text), 1), size)
    splits = [
        by_path._read_split_batch(
            f"file:{tmp_path}/file", offset, min(size, len(text) - offset)
        )
        for offset in offsets
    ]
    lines = [line for split in splits for line in split["line"].to_pylist()]
    assert lines == text.encode().removesuffix(b"\n").split(b"\n")
