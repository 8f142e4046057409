"""Load the retail sales fact and daily revenue tables from line and header streams."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.functions.dates import from_date_key
from starloom.functions.money import total
from starloom.operators.frames import union_by_name
from starloom.operators.joins import filter_by_id_ranges, filter_new_rows
from starloom.plans.retail_feed import RetailFeed
from starloom.sources.schemas import (
    EXPORT_LINES,
    EXPORT_ORDERS,
    RETAIL_LINES,
    RETAIL_SALES,
)
from starloom.sources.store import Store
from starloom.sources.tables import Sources
from starloom.streaming.runner import LAYER, StreamJob
from starloom.warehouse.derived import DerivedStar
from starloom.warehouse.dimensions import export_customers, products, retail_customers
from starloom.warehouse.facts import retail_sales
from starloom.warehouse.localities import preferred_addresses
from starloom.warehouse.model import SALES
from starloom.warehouse.rates import source_rates

HEADERS = f"{LAYER}.retail_headers"
COUNTED_LINES = f"{LAYER}.counted_lines"
DAILY_REVENUE = f"{LAYER}.daily_revenue"


def merge_retail_sales(batch: Sources, store: Store) -> None:
    """Load new lines whose header has arrived; other lines stay pending or are quarantined."""
    feed = RetailFeed(store, LAYER)
    lines_df = feed.due(batch.read(RETAIL_LINES))
    headers_df = batch.read(RETAIL_SALES)
    is_first_batch = feed.fact not in store
    if not is_first_batch:
        headers_df = filter_new_rows(
            headers_df, store.read(HEADERS).select("id_venda"), RETAIL_SALES.key
        )

    headers_table = store.appended(
        HEADERS, store.write(HEADERS, headers_df, sort_by=RETAIL_SALES.key)
    )
    headers_df = store.scan(headers_table)
    if not is_first_batch:
        headers_df = filter_by_id_ranges(headers_df, "id_venda", lines_df)
    sources = batch.substitute({RETAIL_LINES: lines_df, RETAIL_SALES: headers_df})
    store.publish(
        {
            **feed.write(retail_sales(sources, DerivedStar(batch))),
            HEADERS: headers_table,
        }
    )


def _filter_unprocessed(batch: Sources, store: Store) -> Sources:
    """Drop already processed lines and prune headers to the batch's order ID ranges."""
    retail_df = batch.read(RETAIL_LINES)
    export_df = batch.read(EXPORT_LINES).dropDuplicates(list(EXPORT_LINES.key))
    if COUNTED_LINES not in store:
        return batch.substitute({EXPORT_LINES: export_df})
    processed_df = store.read(COUNTED_LINES)
    processed_exports_df = processed_df.where("line_id IS NULL").select(
        *EXPORT_LINES.key
    )
    return batch.substitute(
        {
            RETAIL_LINES: filter_new_rows(
                retail_df, processed_df.select("line_id"), RETAIL_LINES.key
            ),
            EXPORT_LINES: filter_new_rows(
                export_df, processed_exports_df, EXPORT_LINES.key
            ),
            RETAIL_SALES: filter_by_id_ranges(
                batch.read(RETAIL_SALES), "id_venda", retail_df
            ),
            EXPORT_ORDERS: filter_by_id_ranges(
                batch.read(EXPORT_ORDERS), "order_id", export_df
            ),
        }
    )


def merge_daily_revenue(batch: Sources, store: Store) -> None:
    """Add new lines to the daily totals and record them as processed to avoid double counting."""
    sales_df = DerivedStar(_filter_unprocessed(batch, store)).fact(SALES)
    new_lines_df = sales_df.select(*SALES.grain, "sale_date_key", "quantity", "net")
    increment = store.write(
        COUNTED_LINES, new_lines_df, sort_by=["line_id", "order_id"]
    )
    revenue_dfs = [
        store.scan(increment).select(
            "origin",
            from_date_key("sale_date_key").alias("sale_date"),
            F.expr("1L AS sale_lines"),
            F.expr("quantity AS units"),
            F.expr("net AS revenue"),
            F.expr("true AS is_new"),
        )
    ]
    if DAILY_REVENUE in store:
        revenue_dfs.append(store.read(DAILY_REVENUE))
    key_cols = ["origin", "sale_date"]
    changes_df = (
        union_by_name(revenue_dfs)
        .groupBy(*key_cols)
        .agg(
            F.sum("sale_lines").alias("sale_lines"),
            F.sum("units").alias("units"),
            total("revenue").alias("revenue"),
            F.bool_or("is_new").alias("is_new"),
        )
        .where("is_new")
        .drop("is_new")
        .withColumn("revision", F.lit(store.next_revision()))
    )
    store.publish(
        {
            COUNTED_LINES: store.appended(COUNTED_LINES, increment),
            DAILY_REVENUE: store.upserted(
                DAILY_REVENUE, changes_df, key_cols, sequence="revision"
            ),
        }
    )


RETAIL_SALES_STREAM = StreamJob(
    "retail_sales",
    [RETAIL_LINES, RETAIL_SALES],
    merge_retail_sales,
    lookups=[retail_customers, products, preferred_addresses],
)
DAILY_REVENUE_STREAM = StreamJob(
    "daily_revenue",
    [RETAIL_LINES, EXPORT_LINES],
    merge_daily_revenue,
    lookups=[retail_customers, export_customers, products, source_rates],
)
