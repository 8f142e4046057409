"""Maintain retail customer SCD Type 2 history from extracts that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.operators.joins import lookup, filter_by_id_ranges
from starloom.operators.scd2 import rebuild_history
from starloom.sources.schemas import PEOPLE
from starloom.sources.store import Store
from starloom.sources.tables import Sources
from starloom.streaming.runner import LAYER, StreamJob
from starloom.warehouse.dimensions import EXTRACTED_ON, every_extract, retail_customers
from starloom.warehouse.model import CUSTOMER

CUSTOMER_EXTRACTS = f"{LAYER}.customer_extracts"
CUSTOMER_HISTORY = f"{LAYER}.customer_history"


def merge_customer_history(batch: Sources, store: Store) -> None:
    """Rebuild the SCD2 history for only the customers in the batch.

    The tracked attributes of every extract are retained, because an unchanged extract can start a
    new version once an earlier one arrives late. Adding an extract never reduces a customer's
    version count, so upserting by version number leaves no stale rows.
    """
    incoming_df = retail_customers(batch, every_extract).select(
        "customer_id", EXTRACTED_ON, *CUSTOMER.tracked
    )
    increment = store.write(CUSTOMER_EXTRACTS, incoming_df, sort_by=["customer_id"])
    extracts_df = store.scan(increment)
    if CUSTOMER_EXTRACTS in store:
        ids_df = extracts_df.select("customer_id").distinct()
        pruned_df = filter_by_id_ranges(
            store.read(CUSTOMER_EXTRACTS), "customer_id", extracts_df
        )
        extracts_df = extracts_df.unionByName(
            lookup(pruned_df, ids_df, "customer_id", "left_semi")
        )
    versions_df = rebuild_history(
        extracts_df, ["customer_id"], CUSTOMER.tracked, EXTRACTED_ON
    )
    changes_df = versions_df.withColumn("revision", F.lit(store.next_revision()))
    store.publish(
        {
            CUSTOMER_EXTRACTS: store.appended(CUSTOMER_EXTRACTS, increment),
            CUSTOMER_HISTORY: store.upserted(
                CUSTOMER_HISTORY,
                changes_df,
                ["customer_id", "version"],
                sequence="revision",
            ),
        }
    )


CUSTOMER_STREAM = StreamJob("customer_history", [PEOPLE], merge_customer_history)
