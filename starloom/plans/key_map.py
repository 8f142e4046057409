"""Maintain a customer surrogate key map for consumers that need consecutive keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import get_max_key, with_dense_keys
from starloom.sources.schemas import RETAIL
from starloom.sources.store import Store
from starloom.sources.tables import Sources
from starloom.warehouse.dimensions import EXTRACTED_ON, customers
from starloom.warehouse.model import CUSTOMER

CUSTOMER_KEYS = "keys.customers"


def append_customer_keys(sources: Sources, store: Store) -> None:
    """Assign new customers consecutive keys above the current maximum; existing keys never change.

    Keys are assigned by first extract date, then origin (retail before export), then customer ID.
    """
    members = customers(sources).selectExpr(
        *CUSTOMER.natural, f"{EXTRACTED_ON} AS batch_date"
    )
    max_key = 0
    if CUSTOMER_KEYS in store:
        existing_keys = store.read(CUSTOMER_KEYS)
        members = members.join(existing_keys, list(CUSTOMER.natural), "left_anti")
        max_key = get_max_key(existing_keys, CUSTOMER.surrogate)
    order_by = [F.col("batch_date"), F.col("origin") != RETAIL, F.col("customer_id")]
    new_keys = with_dense_keys(members, order_by, CUSTOMER.surrogate, after=max_key)
    metadata = store.write(CUSTOMER_KEYS, new_keys)
    store.publish({CUSTOMER_KEYS: store.appended(CUSTOMER_KEYS, metadata)})


def surrogate_key_append(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign the next available keys to new customers and return the full key map."""
    store = Store.at(spark, store_dir)
    append_customer_keys(Sources(spark, source_dir), store)
    return store.read(CUSTOMER_KEYS)
