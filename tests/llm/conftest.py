from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_edge_case_rows, write_documents


class Corpus(NamedTuple):
    folder: str
    rows: list[dict]

    @property
    def items(self) -> list[tuple]:
        table = pq.read_table(f"{self.folder}/benchmark.parquet")
        return list(zip(table["item_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("awkward"), make_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_documents(tmp_path_factory.mktemp("empty"), [])


@pytest.fixture(scope="session", params=["data_dir", "awkward_dir", "empty_dir"])
def corpus(request) -> Corpus:
    """Parametrize tests over the standard, edge-case and empty corpora."""
    folder = request.getfixturevalue(request.param)
    return Corpus(folder, pq.read_table(f"{folder}/documents.parquet").to_pylist())
