"""Run a streaming job over a folder of source tables and return its target table.

By default, a run processes the files added since the last run on the same store and then exits.
If ``every`` is set to a trigger interval, e.g. '5 minutes', it polls for files until stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.retail_feed import RetailFeed
from starloom.sources.store import Store
from starloom.sources.tables import Sources
from starloom.streaming.customers import CUSTOMER_HISTORY, CUSTOMER_STREAM
from starloom.streaming.deliveries import DELIVERIES, DELIVERY_STREAM
from starloom.streaming.runner import LAYER, StreamJob
from starloom.streaming.sales import (
    DAILY_REVENUE,
    DAILY_REVENUE_STREAM,
    RETAIL_SALES_STREAM,
)


def _run_stream_job(
    job: StreamJob,
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None,
    every: str | None,
) -> Store:
    store = Store.at(spark, store_dir)
    job.run(Sources(spark, source_dir), store, every)
    return store


def stream_sales_fact(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load the retail sales fact table from separate header and line streams."""
    store = _run_stream_job(RETAIL_SALES_STREAM, spark, source_dir, store_dir, every)
    return store.read(RetailFeed(store, LAYER).fact).select(
        "line_id",
        "order_id",
        "sale_date_key",
        "invoice_date_key",
        "customer_id",
        "product_id",
        "neighbourhood_id",
        "quantity",
        "net",
    )


def stream_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update daily line counts, units and revenue per origin as sales lines arrive."""
    store = _run_stream_job(DAILY_REVENUE_STREAM, spark, source_dir, store_dir, every)
    return store.read(DAILY_REVENUE).drop("revision")


def stream_delivery_upsert(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest state of each order into the delivery fact table."""
    store = _run_stream_job(DELIVERY_STREAM, spark, source_dir, store_dir, every)
    return store.read(DELIVERIES).select(
        "order_id",
        "order_date_key",
        "ship_date_key",
        "customer_id",
        "carrier_id",
        "freight",
        "item_count",
        "lead_days",
    )


def stream_customer_history(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain retail customer SCD2 history from extracts that may arrive out of order."""
    store = _run_stream_job(CUSTOMER_STREAM, spark, source_dir, store_dir, every)
    return store.read(CUSTOMER_HISTORY).drop("revision")
