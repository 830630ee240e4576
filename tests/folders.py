"""Test helpers for raw input files and folders."""

import os
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import UTC
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from plumbline.sources.by_path import with_content
from tests.support import SURVEY_HEADER, at

HEADER = "PMT_DATE,PMT_UNITS,SITE_JURIS,SITE_STATE\n"


def put(path: Path, text: str, minute: float | None = None) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    if minute is not None:
        os.utime(path, (0, at(minute).replace(tzinfo=UTC).timestamp()))


def make_permit_csv(*jurisdictions: str, permit_date: str = "20210105") -> str:
    return HEADER + "".join(
        f"{permit_date},1,{jurisdiction},QA\n" for jurisdiction in jurisdictions
    )


def make_release_csv(*data_lines: str) -> str:
    return "\n".join([*SURVEY_HEADER, *data_lines])


def read_subfolder_files(folder: Path) -> dict[str, bytes]:
    """Return the contents of the files in each immediate subfolder, keyed by file name."""
    return {path.name: path.read_bytes() for path in folder.glob("*/*")}


def corrupt_parquet_pages(path: Path) -> None:
    """Overwrite the pages of a Parquet file with damage made up for the test. Its footer stays readable."""
    metadata = pq.read_metadata(path)
    chunks = [
        metadata.row_group(n).column(c)
        for n in range(metadata.num_row_groups)
        for c in range(metadata.num_columns)
    ]
    with path.open("r+b") as file:
        for chunk in chunks:
            file.seek(chunk.data_page_offset)
            file.write(b"\xff" * 8)


def make_size_limited_reader(max_bytes: int) -> Callable[[DataFrame], DataFrame]:
    """Return a ``with_content`` test double that fails if asked to fully load a file larger than ``max_bytes``."""

    def read(files: DataFrame) -> DataFrame:
        assert files.filter(files.file_size > max_bytes).isEmpty()
        return with_content(files)

    return read


@contextmanager
def never_opened(path: Path) -> Iterator[None]:
    """Replace a file with a named pipe and assert that it is not opened for reading inside the block."""
    path.unlink()
    os.mkfifo(path)
    stop_event = threading.Event()
    opened_event = threading.Event()

    def poll_for_reader() -> None:
        while not stop_event.wait(0.01):
            # A non-blocking open for writing fails unless a reader is waiting.
            with suppress(OSError):
                os.close(os.open(path, os.O_WRONLY | os.O_NONBLOCK))
                opened_event.set()

    threading.Thread(target=poll_for_reader, daemon=True).start()
    try:
        yield
    finally:
        stop_event.set()
    assert not opened_event.is_set()


@contextmanager
def stopped_at(owner: type, method: str) -> Iterator[None]:
    """Inject a failure into ``method`` and assert that the block raises it."""

    def raise_error(*args, **kwargs):
        raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        monkeypatch.setattr(owner, method, raise_error)
        yield
