"""Test helpers for comparing results and building small inputs."""

import math
import uuid
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.queries.catalogue import all_queries
from plumbline.schemas import TABLE_SCHEMAS
from plumbline.sources.tables import with_file_size

BASE_TIME = datetime(2021, 3, 1)

SURVEY_HEADER = [
    "Survey,State,County,Place,,1-unit,,,2-units,,,3-4 units,,,5+ units",
    "Date,Code,Code,Name" + ",Bldgs,Units,Value" * 4,
    "",
]


def create_duckdb_connection(data_dir) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def run_queries_concurrently(
    spark: SparkSession, data_dir: str, query_names
) -> dict[str, Future]:
    """Return an Arrow table future for each named query. Queries mostly wait, so they run concurrently."""
    queries = all_queries()
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), queries[name]
            )
            for name in query_names
        }


@contextmanager
def scoped_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a config value on the shared test session. Use only while no other job is running."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def spark_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(job_group))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats approximately."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in actual.drop_columns(float_columns).column_names + float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    non_float_tables = [
        table.drop_columns(float_columns) for table in (actual, expected)
    ]
    if non_float_tables[0].columns != non_float_tables[1].columns:
        got, wanted = (
            Counter(tuple(row.values()) for row in table.to_pylist())
            for table in non_float_tables
        )
        raise AssertionError(
            f"unexpected {list(got - wanted)[:3]}, missing {list(wanted - got)[:3]}"
        )
    for name in float_columns:
        for got, wanted in zip(actual[name].to_pylist(), expected[name].to_pylist()):
            assert got == wanted or math.isclose(got, wanted, rel_tol=1e-9), (
                name,
                got,
                wanted,
            )


def at(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts, which may omit columns. ``schema`` is a DDL string or table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows],
        arrow_schema,
    )


def make_df(schema: str, rows) -> DataFrame:
    """Build a DataFrame from the same arguments as ``make_arrow_table``."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables) -> str:
    """Write each input table to ``<name>.parquet``. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_parquet_mtimes(folder) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*.parquet")
        if path.is_file()
    }


def evaluate_column_function(function, values, schema: str = "value string") -> list:
    """Evaluate a column function on each value, or on each tuple for a multi-column schema."""
    input_df = make_df(
        f"place int, {schema}",
        [(n, *(v if isinstance(v, tuple) else (v,))) for n, v in enumerate(values)],
    )
    result: Column = function(*map(F.col, input_df.columns[1:]))
    # The shuffle keeps the optimizer from folding the expression, so the test exercises its generated code.
    return [
        value
        for _, value in sorted(
            input_df.repartition(1).select("place", result).collect()
        )
    ]


def make_permit(
    record_id: int, source_file: str = "/drop/a/data-feed-2021-5.csv", **overrides
) -> dict:
    defaults = {
        "pmt_id": f"P{record_id}",
        "pmt_date": "2021-01-15",
        "pmt_units": "1",
        "site_juris": "Alder",
        "site_state": "QA",
        "site_state_fips": "01",
        "site_cnty_fips": "001",
    }
    return {"record_id": record_id, "source_file": source_file, **defaults, **overrides}


def make_permit_file(
    file_id: int, name: str, text: str, minutes: float = 0, folder: str = "/drop/a"
) -> tuple:
    return file_id, folder, name, at(minutes), text.encode("latin-1")


def make_permit_files_df(*files: tuple) -> DataFrame:
    return with_file_size(make_df("permit_files", files))


def make_survey_line(
    place: str = "Alder",
    month: str = "202101",
    state: str = "01",
    county: str = "001",
    units="1",
) -> str:
    """Build a survey line with ``units`` in the first unit group and zeros in the others."""
    return f"{month},{state},{county},{place},1,{units},1000" + ",0" * 9


def make_survey_release(
    name: str, *data_lines: str, header=SURVEY_HEADER
) -> list[tuple]:
    return [
        (name, line_no, line) for line_no, line in enumerate([*header, *data_lines])
    ]


def make_listing_page(*entries: str | tuple) -> str:
    """Build an HTML directory listing from names or (name, size) tuples. A trailing slash marks a directory."""
    rows = []
    for entry in entries:
        name, size = (
            entry
            if isinstance(entry, tuple)
            else (entry, "-" if entry.endswith("/") else "1K")
        )
        cells = [
            '<img src="i.gif" alt="[TXT]">',
            f'<a href="x">{name}</a>',
            "2021-01-01 10:00",
            size,
            "&nbsp;",
        ]
        rows.append("<tr>" + "".join(f"<td>{cell}</td>" for cell in cells) + "</tr>")
    return "<table>" + "<tr><th>heading</th></tr>" * 3 + "\n".join(rows) + "</table>"
