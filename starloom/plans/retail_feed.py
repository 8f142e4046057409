"""Incrementally load the retail sales fact when lines and headers arrive in separate batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import filter_new_rows
from starloom.sources.schemas import RETAIL_LINES
from starloom.sources.store import Store, TableMetadata
from starloom.warehouse.facts import rejects_to_source_lines
from starloom.warehouse.screening import (
    ACCEPTED,
    NO_HEADER,
    REJECT_COLUMNS,
    REJECTED,
    RowValidation,
)

PENDING = "waiting"


@dataclass(frozen=True)
class RetailFeed:
    """Three tables in one layer that together hold every ingested line exactly once.

    ``fact`` and ``rejected`` are append-only. ``waiting`` holds lines whose header has not arrived;
    they are revalidated with every batch. A line with a null order ID is rejected immediately.
    """

    store: Store
    layer: str

    @property
    def fact(self) -> str:
        return f"{self.layer}.retail_sales"

    @property
    def rejected(self) -> str:
        return f"{self.layer}.rejected_lines"

    @property
    def waiting(self) -> str:
        return f"{self.layer}.waiting_lines"

    def due(self, lines_df: DataFrame) -> DataFrame:
        """Return source lines not yet accepted or rejected, plus lines pending a header."""
        if self.fact not in self.store:
            return lines_df
        accepted_ids_df = self.store.read(self.fact).select("line_id")
        processed_ids_df = accepted_ids_df.union(
            self.store.read(self.rejected).select("record_id")
        )
        pending_df = rejects_to_source_lines(self.store.read(self.waiting))
        return filter_new_rows(
            lines_df, processed_ids_df, RETAIL_LINES.key
        ).unionByName(pending_df)

    def write(self, validation: RowValidation) -> dict[str, TableMetadata]:
        """Write a validated batch in one pass; return the metadata to publish for each table."""
        pending_condition = f"reject.reason = '{NO_HEADER}' AND order_id IS NOT NULL"
        outcome = F.expr(f"if({pending_condition}, '{PENDING}', outcome)")
        lines_df = validation.labelled().withColumn("outcome", outcome)
        metadata = self.store.write(
            self.fact, lines_df, ["outcome"], sort_by=["line_id"]
        )
        accepted = metadata.part(
            f"outcome = '{ACCEPTED}'", lines_df.drop("outcome", "reject").columns
        )
        rejected = metadata.part(f"outcome = '{REJECTED}'", REJECT_COLUMNS)
        return {
            self.fact: self.store.appended(self.fact, accepted),
            self.rejected: self.store.appended(self.rejected, rejected),
            self.waiting: metadata.part(f"outcome = '{PENDING}'", REJECT_COLUMNS),
        }
