"""Helpers for writing test source tables and comparing results against their SQL definitions."""

from __future__ import annotations

import inspect
import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from types import ModuleType
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.definitions import SqlDefinitions
from starloom.sources.schemas import SOURCE_TABLES, SourceTable
from starloom.sources.store import Store

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


class Result(NamedTuple):
    """The schema and collected rows of a query."""

    dtypes: list[tuple[str, str]]
    rows: list[tuple]

    @classmethod
    def of(cls, df: DataFrame) -> Result:
        return cls(df.dtypes, [tuple(row) for row in df.collect()])

    def records(self) -> list[dict]:
        return [dict(zip(dict(self.dtypes), row, strict=True)) for row in self.rows]

    def column(self, name: str) -> list:
        return [record[name] for record in self.records()]

    def without(self, name: str) -> Result:
        index = list(dict(self.dtypes)).index(name)
        rows = [row[:index] + row[index + 1 :] for row in self.rows]
        return Result(self.dtypes[:index] + self.dtypes[index + 1 :], rows)


class Dataset:
    """A folder of source tables, with expected results computed from the SQL definitions in DuckDB."""

    def __init__(self, folder: Path, definitions: SqlDefinitions | None = None):
        self.folder = str(folder)
        self.definitions = definitions or SqlDefinitions()
        self._database = duckdb.connect()
        for table in SOURCE_TABLES:
            path = Path(folder) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            self._database.sql(f"CREATE VIEW {table.name} AS FROM '{files}'")

    def expected(self, name: str) -> Result:
        for table_name in (*self.definitions.dependencies(name), name):
            query = self.definitions.text(table_name)
            self._database.sql(f"CREATE TABLE IF NOT EXISTS {table_name} AS {query}")
        table = self._database.table(name)
        types = [str(column_type).lower() for column_type in table.types]
        types = [
            _SPARK_TYPE_NAMES.get(column_type, column_type) for column_type in types
        ]
        return Result(list(zip(table.columns, types, strict=True)), table.fetchall())

    def check(self, name: str, df: DataFrame) -> None:
        assert_results_equal(Result.of(df), self.expected(name))


def assert_results_equal(actual: Result, expected: Result) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing doubles within a tolerance."""

    def get_sort_key(row: tuple) -> str:
        pairs = zip(row, actual.dtypes, strict=True)
        return repr([value for value, (_, dtype) in pairs if dtype != "double"])

    def values_match(actual_value: object, expected_value: object) -> bool:
        if isinstance(actual_value, float) and isinstance(expected_value, float):
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-6
            )
        return actual_value == expected_value

    assert actual.dtypes == expected.dtypes
    sorted_results = (
        sorted(result.rows, key=get_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=False):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual.rows) == len(expected.rows)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def create_arrow_table(table: SourceTable, rows: Iterable[Mapping]) -> pa.Table:
    """Create an Arrow table with the source table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(table.schema))
    )


def write_sources(folder: Path, **rows_by_table: Sequence[Mapping]) -> str:
    """Write all source tables as Parquet and return the folder path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SOURCE_TABLES:
        arrow_table = create_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def clone_store(store: Store) -> Store:
    """Return a store with the same tables that can be modified independently of the original."""
    clone = store.draft(uuid.uuid4().hex)
    clone.publish(store.tables())
    return clone


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_queries_concurrently(
    queries: Mapping[str, Callable], *args: object
) -> dict[str, Future[Result]]:
    """Run queries concurrently, since query planning dominates runtime on tiny tables."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda query: Result.of(query(*args)), query)
            for name, query in queries.items()
        }
