"""File operations for managing table metadata on any file system that Spark supports."""

import re
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Exceptions that Arrow raises for an inaccessible file.
FILE_ERRORS = (OSError, pa.ArrowInvalid)


def resolve_arrow_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path, for use in tasks. ``location`` needs a scheme and no percent-encoding."""
    uri = re.sub(r"\Afile:/+", "file:///", location)
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe=":/@"))


def escape_glob(path: str) -> str:
    """Escape glob characters so that Hadoop treats the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class FileSystem:
    """A wrapper around the Hadoop file system for a location, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with the scheme and host that Spark would resolve it to."""
        return self._files.makeQualified(self._path(path)).toString()

    def mounted_at(self, path: str) -> Path | None:
        """Return the local OS path, or None if the path is not on a local or mounted file system."""
        uri = self._files.makeQualified(self._path(path)).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Create a uniquely named directory in ``parent_dir`` and delete only that directory on exit."""
        temp_dir = f"{parent_dir}/temporary-{uuid.uuid4().hex}"
        self._files.mkdirs(self._path(temp_dir))
        try:
            yield temp_dir
        finally:
            self._files.delete(self._path(temp_dir), True)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names_descending(self, folder: str) -> Iterator[str]:
        """Yield the entry names in ``folder`` in descending order, or nothing if it does not exist."""
        entries = self._files.globStatus(self._path(f"{folder}/*"))
        for index in reversed(range(len(entries))):
            yield entries[index].getPath().getName()

    def subfolders(self, folder: str) -> list[str]:
        """Return the paths of the subdirectories of ``folder``, or an empty list if it does not exist."""
        entries = (
            self._files.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return [
            f"{folder}/{entry.getPath().getName()}"
            for entry in entries
            if entry.isDirectory()
        ]

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str = "") -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
        self.overwrite(temp_path, text)
        if not self._files.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"could not create {path}")

    def overwrite(self, path: str, text: str) -> None:
        """Write a small file in place. This is not atomic: an interrupted write can leave the file truncated."""
        stream = self._files.create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
