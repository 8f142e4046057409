"""Build the data dictionary and register Spark SQL views for warehouse and mart tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.frames import create_literal_df
from starloom.plans.marts import ensure_marts, stored_row_counts
from starloom.session import run_concurrently
from starloom.sources.store import Store, TableMetadata
from starloom.sources.tables import Sources
from starloom.warehouse.dictionary import LAYER_DESCRIPTIONS


def _get_documented_tables(store: Store) -> dict[str, TableMetadata]:
    return {
        name: table
        for name, table in store.tables().items()
        if name.split(".")[0] in LAYER_DESCRIPTIONS
    }


def describe_tables(store: Store) -> DataFrame:
    """Return one row per warehouse or mart column, with its stored column and table descriptions."""
    tables = _get_documented_tables(store)
    column_records = [
        (
            *name.split("."),
            position,
            field.name,
            field.dataType.simpleString(),
            table.comments[field.name],
            table.description,
        )
        for name, table in tables.items()
        for position, field in enumerate(store.scan(table).schema, start=1)
    ]
    columns_df = create_literal_df(
        store.spark,
        column_records,
        "layer string, table_name string, position int, column_name string, data_type string, "
        "column_description string, table_description string",
    )
    return columns_df.join(stored_row_counts(store, tables), ["layer", "table_name"])


def list_tables(store: Store) -> DataFrame:
    """List every published table and its format, with one row per data directory."""
    locations = [
        (name, table.format, path, table.condition)
        for name, table in sorted(store.tables().items())
        for path in store.paths(table)
    ]
    return create_literal_df(
        store.spark,
        locations,
        "table_name string, format string, folder string, partitions string",
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _create_view(store: Store, name: str, table: TableMetadata) -> None:
    df = store.scan(table)
    column_defs = ", ".join(
        f"{c} COMMENT {_quote_sql_string(table.comments[c])}" for c in df.columns
    )
    if df.isEmpty():
        # An empty partitioned table has no files to infer the schema from.
        null_columns = ", ".join(
            f"cast(NULL AS {dtype}) AS {column}" for column, dtype in df.dtypes
        )
        query = f"SELECT {null_columns} WHERE false"
    else:
        query = " UNION ALL ".join(
            f"SELECT {', '.join(df.columns)} FROM parquet.`{path}` "
            f"WHERE {table.condition or 'true'}"
            for path in store.paths(table)
        )
    comment = _quote_sql_string(table.description)
    store.spark.sql(
        f"CREATE OR REPLACE VIEW {name} ({column_defs}) COMMENT {comment} AS {query}"
    )


def register_views(store: Store) -> None:
    """Register a view over the currently published files of each warehouse and mart table.

    Each database has a separate location, so dropping it never deletes table data.
    """
    tables = _get_documented_tables(store)
    for layer in sorted({name.split(".")[0] for name in tables}):
        store.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {layer} COMMENT {_quote_sql_string(LAYER_DESCRIPTIONS[layer])} "
            f"LOCATION {_quote_sql_string(f'{store.root}/_catalog/{layer}')}"
        )
    jobs = {
        name: partial(_create_view, store, name, table)
        for name, table in tables.items()
    }
    run_concurrently(store.spark, jobs)


def data_dictionary(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List every warehouse and mart column with its data type, description and table row count."""
    store = Store.at(spark, store_dir)
    ensure_marts(Sources(spark, source_dir), store)
    return describe_tables(store)
