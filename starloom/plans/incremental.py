"""Incrementally load retail sales in monthly batches based on arrival time."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.frames import union_by_name
from starloom.operators.joins import filter_by_id_ranges
from starloom.operators.scd2 import join_version_as_of
from starloom.plans.retail_feed import RetailFeed
from starloom.session import materialize
from starloom.sources.schemas import RETAIL, RETAIL_LINES, RETAIL_SALES, SourceTable
from starloom.sources.store import Store
from starloom.sources.tables import Sources
from starloom.warehouse.derived import DerivedStar
from starloom.warehouse.facts import retail_sales
from starloom.warehouse.model import PRODUCT
from starloom.warehouse.screening import RowValidation
from starloom.warehouse.star import filter_by_origin

LAYER = "monthly"
LOADED_BATCHES = f"{LAYER}.batches"

_BATCH_EXPR = "left(string(batch_end), 7) AS batch"
# A file overwritten at the same path is treated as a new file.
_FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")


def _arrived_by(month: str) -> str:
    """Return a SQL predicate for rows that arrived in or before ``month`` (YYYY-MM)."""
    first_day = date.fromisoformat(f"{month}-01")
    return f"loaded_at < cast(add_months(DATE '{first_day}', 1) AS timestamp_ntz)"


def _build_file_manifest(
    sources: Sources, table: SourceTable, arrival_filter: str
) -> DataFrame:
    """Return one row per source file and arrival month, with its minimum and maximum ID."""
    (key_col,) = table.key
    df = sources.read(table).where(arrival_filter)
    metadata_exprs = [
        f"_metadata.{column} AS {column}" for column in _FILE_METADATA_COLUMNS
    ]
    return (
        df.selectExpr(
            key_col, "last_day(date(loaded_at)) AS batch_end", *metadata_exprs
        )
        .groupBy("batch_end", *_FILE_METADATA_COLUMNS)
        .agg(F.min(key_col).alias("first_id"), F.max(key_col).alias("last_id"))
        .selectExpr(
            f"'{table.name}' AS table_name",
            _BATCH_EXPR,
            *_FILE_METADATA_COLUMNS,
            "first_id",
            "last_id",
        )
    )


def _read_manifest_lines(sources: Sources, manifest: DataFrame) -> DataFrame:
    """Read sales lines for the manifest's files and months.

    The scan skips older files and IDs outside the manifest's range.
    """
    manifest = manifest.where(F.col("table_name") == RETAIL_LINES.name)
    bounds = (
        F.min("first_id"),
        F.max("last_id"),
        F.min(F.unix_micros("file_modification_time")),
    )
    min_id, max_id, min_mtime = map(F.lit, manifest.agg(*bounds).first())
    is_recent = F.unix_micros("_metadata.file_modification_time") >= min_mtime
    lines = sources.read(RETAIL_LINES).where(
        is_recent & F.col("id_itemvenda").between(min_id, max_id)
    )
    dated_lines = lines.selectExpr(
        "*", "_metadata.file_path", "last_day(date(loaded_at)) AS batch_end"
    )
    new_lines = dated_lines.selectExpr("*", _BATCH_EXPR).join(
        manifest, ["file_path", "batch"], "left_semi"
    )
    return new_lines.select(*lines.columns)


def _assign_batches(validation: RowValidation, history: DataFrame) -> RowValidation:
    """Assign each sales line its batch and the product version valid on the batch end date."""
    lines = validation.candidates.withColumn(
        "batch_end", F.expr("last_day(date(greatest(loaded_at, header_loaded_at)))")
    )
    return replace(
        validation,
        candidates=join_version_as_of(
            lines, history, ["product_id"], "batch_end", "version"
        ),
        columns=[
            *validation.columns,
            _BATCH_EXPR,
            "version AS product_version",
            "batch_end > last_day(sale_date) AS is_late",
        ],
    )


def load_months(sources: Sources, store: Store, last_month: str | None = None) -> None:
    """Append pending batches through ``last_month`` (YYYY-MM), or all of them by default.

    A sales line is batched by the later of its own and its header's arrival month. Progress is
    recorded per source file and month, in the same commit as the lines. Late-arriving files are
    therefore picked up regardless of their row timestamps, and an interrupted run commits nothing.
    """
    feed = RetailFeed(store, LAYER)
    tables = (RETAIL_LINES, RETAIL_SALES)
    # List the files only once so the manifest never records a file that was not read.
    sources = sources.substitute({table: sources.read(table) for table in tables})
    arrival_filter = _arrived_by(last_month) if last_month else "true"
    lines, headers = (sources.read(table).where(arrival_filter) for table in tables)
    manifest = union_by_name(
        _build_file_manifest(sources, table, arrival_filter) for table in tables
    )
    if LOADED_BATCHES in store:
        manifest = manifest.subtract(store.read(LOADED_BATCHES))
    manifest_table = store.write(LOADED_BATCHES, manifest)
    if LOADED_BATCHES in store:
        if store.scan(manifest_table).isEmpty():
            return
        lines = feed.due(
            materialize(_read_manifest_lines(sources, store.scan(manifest_table)))
        )
        headers = filter_by_id_ranges(headers, "id_venda", lines)

    star = DerivedStar(sources)
    validation = retail_sales(
        sources.substitute({RETAIL_LINES: lines, RETAIL_SALES: headers}), star
    )
    history = filter_by_origin(star.history(PRODUCT), RETAIL)
    written_tables = feed.write(_assign_batches(validation, history))
    store.publish(
        {
            **written_tables,
            LOADED_BATCHES: store.appended(LOADED_BATCHES, manifest_table),
        }
    )


def incremental_sales_load(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Append pending monthly batches and return every stored sales line with its batch."""
    store = Store.at(spark, store_dir)
    load_months(Sources(spark, source_dir), store, last_month)
    return store.read(RetailFeed(store, LAYER).fact).select(
        "line_id",
        "product_id",
        "sale_date_key",
        "net",
        "batch",
        "product_version",
        "is_late",
    )
