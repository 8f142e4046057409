"""A common interface to facts and dimensions, whether materialized or derived on the fly.

Analyses and checks are written against ``Star``. They run unchanged on the stored warehouse, on
a mart, or directly on the sources.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.directory import LookupTable
from starloom.operators.joins import lookup
from starloom.operators.states import get_latest_rows
from starloom.sources.store import Store
from starloom.warehouse.model import (
    DAILY_RATES_TABLE,
    DAY,
    LOCALITY,
    MUNICIPALITIES_TABLE,
    WAREHOUSE,
    Dimension,
    Fact,
)


def filter_by_origin(df: DataFrame, origin: str | None) -> DataFrame:
    """Filter by source system, if given. Single-source tables lack ``origin`` and pass through."""
    return df.where(f"origin = '{origin}'") if origin and "origin" in df.columns else df


class Star(ABC):
    """A star schema: facts, dimensions and external reference data."""

    # First and last day of the date dimension. Facts outside this range are rejected, which
    # bounds the size of any table with one row per day.
    span: tuple[date, date]

    @abstractmethod
    def fact(self, fact: Fact, origin: str | None = None) -> DataFrame:
        """Return the rows of a fact table, optionally filtered by source system."""

    @abstractmethod
    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return all dimension rows that a fact can reference."""

    @abstractmethod
    def current(self, dimension: Dimension, origin: str | None = None) -> DataFrame:
        """Return the latest version of each dimension member."""

    @abstractmethod
    def history(self, dimension: Dimension) -> DataFrame:
        """Return all known versions of an SCD Type 2 dimension with their validity periods."""

    @abstractmethod
    def surrogates(self, *dimensions: Dimension) -> list[str]:
        """Return the dimensions' surrogate key columns, or none where facts use natural keys."""

    @abstractmethod
    def daily_rates(self) -> DataFrame:
        """Return the effective exchange rates for each day."""

    @abstractmethod
    def municipalities(self) -> DataFrame:
        """Return the name, state and population for each official municipality code."""

    def key(self, dimension: Dimension) -> list[str]:
        """Return the join key columns between this star's facts and a dimension."""
        return self.surrogates(dimension) or list(dimension.natural)

    def directory(self, members: DataFrame, flag_column: str) -> LookupTable:
        """Build the lookup table that matches source records to ``members``."""
        return LookupTable(members, flag_column)

    def describe(
        self, df: DataFrame, dimension: Dimension, *attributes: str
    ) -> DataFrame:
        """Enrich ``df`` with dimension attributes via ``key``, dropping unmatched rows."""
        join_keys = self.key(dimension)
        missing_columns = [
            attribute for attribute in attributes if attribute not in df.columns
        ]
        if not missing_columns:
            return df.dropna(how="all", subset=list(attributes))
        members = self.dimension(dimension).selectExpr(*join_keys, *missing_columns)
        return lookup(df, members, join_keys, "inner", null_safe=dimension == LOCALITY)

    def on_days(self, df: DataFrame, date_key: str, *attributes: str) -> DataFrame:
        """Join date attributes on ``date_key``, broadcasting the fixed-size date dimension."""
        dates = self.dimension(DAY).selectExpr(
            f"{DAY.surrogate} AS {date_key}", *attributes
        )
        return df.join(F.broadcast(dates), date_key)


class StoredStar(Star):
    """A snapshot of the published warehouse or a mart, taken when this object is created."""

    def __init__(self, store: Store, layer: str = WAREHOUSE):
        self.layer = layer
        self._store = store
        self._tables = store.tables()
        self._frames: dict[str, DataFrame] = {}

    def _read(self, name: str) -> DataFrame:
        if name not in self._tables:
            raise LookupError(f"no table {name} is published under {self._store.root}")
        if name not in self._frames:
            self._frames[name] = self._store.scan(self._tables[name])
        return self._frames[name]

    @cached_property
    def span(self) -> tuple[date, date]:
        dates = self._read(f"{WAREHOUSE}.{DAY.table}")
        return tuple(dates.agg(F.min("calendar_date"), F.max("calendar_date")).first())

    def fact(self, fact: Fact, origin: str | None = None) -> DataFrame:
        return filter_by_origin(self._read(f"{self.layer}.{fact.table}"), origin)

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self._read(f"{self.layer}.{dimension.table}")

    def current(self, dimension: Dimension, origin: str | None = None) -> DataFrame:
        versions = filter_by_origin(self.dimension(dimension), origin)
        if not dimension.tracked:
            return versions
        if self.layer == WAREHOUSE:
            return versions.where("is_current")
        # A mart lacks a member's current version until a fact references it.
        return get_latest_rows(versions, dimension.natural, ["version"])

    def history(self, dimension: Dimension) -> DataFrame:
        return self._read(f"{WAREHOUSE}.{dimension.table}")

    def surrogates(self, *dimensions: Dimension) -> list[str]:
        return [dimension.surrogate for dimension in dimensions]

    def daily_rates(self) -> DataFrame:
        return self._read(DAILY_RATES_TABLE)

    def municipalities(self) -> DataFrame:
        return self._read(MUNICIPALITIES_TABLE)


class BulkStar(StoredStar):
    """A warehouse snapshot for full fact loads, whose size justifies packing lookup tables."""

    def directory(self, members: DataFrame, flag_column: str) -> LookupTable:
        return super().directory(members, flag_column).packed()
