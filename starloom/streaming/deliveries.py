"""Update the delivery fact table as orders are placed, shipped and corrected."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from starloom.operators.joins import filter_by_id_ranges
from starloom.sources.schemas import EXPORT_LINES, EXPORT_ORDERS
from starloom.sources.store import DELETED, Store
from starloom.sources.tables import Sources
from starloom.streaming.runner import LAYER, StreamJob
from starloom.warehouse.derived import DerivedStar
from starloom.warehouse.dimensions import carriers, export_customers
from starloom.warehouse.facts import deliveries
from starloom.warehouse.rates import source_rates
from starloom.warehouse.screening import ACCEPTED

DELIVERIES = f"{LAYER}.deliveries"


def merge_deliveries(batch: Sources, store: Store) -> None:
    """Upsert the latest state of each order, deleting the order if that state fails validation.

    Changes, including deletes, are sequenced by ``loaded_at``, so stale updates have no effect
    regardless of arrival order and the existing fact table does not need to be read.
    """
    lines_df = filter_by_id_ranges(
        batch.read(EXPORT_LINES), "order_id", batch.read(EXPORT_ORDERS)
    )
    validation = deliveries(
        batch.substitute({EXPORT_LINES: lines_df}), DerivedStar(batch)
    )
    changes_df = (
        replace(validation, columns=[*validation.columns, "loaded_at"])
        .labelled()
        .withColumn(DELETED, F.col("outcome") != ACCEPTED)
        .drop("outcome", "reject")
    )
    store.publish(
        {DELIVERIES: store.upserted(DELIVERIES, changes_df, ["order_id"], "loaded_at")}
    )


DELIVERY_STREAM = StreamJob(
    "deliveries",
    [EXPORT_ORDERS],
    merge_deliveries,
    lookups=[export_customers, carriers, source_rates],
)
