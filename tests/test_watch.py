"""Tests for watch mode, which should detect every file, match a full refresh and do work proportional to batch size."""

from pathlib import Path

import pytest
from plumbline.sinks.tables import PartitionedTable
from plumbline.streaming import folder_source
from plumbline.streaming.folder_source import FolderPoller, WatchedFolder
from tests.folders import put


def poll(poller: FolderPoller, start_offset: int) -> list[tuple]:
    [partition] = poller.partitions({"poll": start_offset}, poller.latestOffset())
    changes = [row for batch in poller.read(partition) for row in batch.to_pylist()]
    return [(row["source"], row["file_name"], row["file_size"]) for row in changes]


@pytest.mark.parametrize("polls_per_snapshot", [2, 64])
def test_folder_source_emits_each_change_exactly_once_across_restarts(
    tmp_path, monkeypatch, polls_per_snapshot
):
    monkeypatch.setattr(folder_source, "POLLS_PER_SNAPSHOT", polls_per_snapshot)
    watched_folders = [
        WatchedFolder("feeds", f"file:{tmp_path}/drop", True),
        WatchedFolder("survey", f"file:{tmp_path}/survey"),
    ]

    def restart_poller() -> FolderPoller:
        return FolderPoller(
            watched_folders, f"file:{tmp_path}/log", files_per_poll=2, wake_seconds=600
        )

    assert poll(restart_poller(), 0) == []
    for minute, relative_path in enumerate(
        ["drop/b/_x.csv", "drop/a/.y", "drop/_c/empty", "drop/stray", "survey/s"]
    ):
        put(tmp_path / relative_path, "" if "empty" in relative_path else "1", minute)
    expected_first_poll = [
        ("feeds", "_x.csv", 1),
        ("feeds", ".y", 1),
        ("survey", "s", 1),
    ]
    assert poll(restart_poller(), 0) == expected_first_poll
    assert poll(restart_poller(), 1) == [("feeds", "empty", 0)]
    assert poll(restart_poller(), 2) == []

    (tmp_path / "drop/a/.y").unlink()
    put(tmp_path / "drop/_c/empty", "12", minute=2)
    assert poll(restart_poller(), 2) == [("feeds", ".y", None), ("feeds", "empty", 2)]
    assert (
        poll(restart_poller(), 3) == []
        and poll(restart_poller(), 0)[:3] == expected_first_poll
    )
