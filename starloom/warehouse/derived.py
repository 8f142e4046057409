"""The star schema as lazy DataFrames over the sources, queryable without a stored warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.frames import union_by_name
from starloom.operators.keys import with_keys, with_stable_keys
from starloom.operators.scd2 import create_initial_versions, rebuild_history
from starloom.sources.delimited import MUNICIPALITY_FILE, read_files
from starloom.sources.schemas import DOWNLOADS, EXPORT, RETAIL
from starloom.sources.tables import Sources
from starloom.warehouse import dimensions, rates
from starloom.warehouse.calendar import FIRST_DAY, LAST_DAY, build_day_dimension
from starloom.warehouse.dimensions import EXTRACTED_ON, MEMBER_BUILDERS
from starloom.warehouse.facts import build_validations, prefilter_invalid_rows
from starloom.warehouse.localities import (
    REGIONAL_ATTRIBUTES,
    build_locality_members,
    with_regional_attributes,
)
from starloom.warehouse.model import (
    CUSTOMER,
    DAY,
    DELIVERIES,
    FACTS,
    LOCALITY,
    Dimension,
    Fact,
)
from starloom.warehouse.star import Star, filter_by_origin

_CUSTOMERS_BY_ORIGIN = {
    RETAIL: dimensions.retail_customers,
    EXPORT: dimensions.export_customers,
}


class DerivedStar(Star):
    """A star schema equivalent to an initial load, with facts referencing members by natural key.

    Each table is a lazy query plan, so Catalyst can prune the columns and lookup joins that a
    query does not use.
    """

    def __init__(
        self,
        sources: Sources,
        municipalities: DataFrame | None = None,
        date_range: tuple[date, date] = (FIRST_DAY, LAST_DAY),
    ):
        self.sources = sources
        self.span = date_range
        self._municipalities = municipalities

    def fact(self, fact: Fact, origin: str | None = None) -> DataFrame:
        # Skip the prefilter for deliveries, which count all order lines, including rejected ones.
        sources = (
            self.sources
            if fact == DELIVERIES
            else prefilter_invalid_rows(self.sources, self)
        )
        return union_by_name(
            v.accepted() for v in build_validations(sources, self, [fact], origin)
        )

    def rejects(self) -> DataFrame:
        """Return all source records rejected by fact validation."""
        return union_by_name(
            v.rejected() for v in build_validations(self.sources, self, FACTS)
        )

    def dimension(self, dimension: Dimension) -> DataFrame:
        if dimension == DAY:
            return build_day_dimension(self.sources.spark, *self.span)
        if dimension == LOCALITY:
            return build_locality_members(self.sources, self.municipalities())
        members_df = MEMBER_BUILDERS[dimension](self.sources).drop(EXTRACTED_ON)
        return create_initial_versions(members_df) if dimension.tracked else members_df

    def describe(
        self, rows: DataFrame, dimension: Dimension, *attributes: str
    ) -> DataFrame:
        missing_cols = [
            attribute for attribute in attributes if attribute not in rows.columns
        ]
        if (
            dimension == LOCALITY
            and missing_cols
            and REGIONAL_ATTRIBUTES.issuperset(missing_cols)
        ):
            return with_regional_attributes(
                rows, self.sources, self.municipalities(), missing_cols
            )
        return super().describe(rows, dimension, *attributes)

    def keyed(
        self, dimension: Dimension, existing_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the dimension with surrogate keys, preserving those in ``existing_df``."""
        members_df = self.dimension(dimension)
        attributes = [
            column for column in members_df.columns if column not in dimension.natural
        ]
        if existing_df is None:
            keyed_df = with_keys(members_df, dimension.natural, dimension.surrogate)
        else:
            keyed_df = with_stable_keys(
                members_df, dimension.row_key, dimension.surrogate, existing_df
            )
        return keyed_df.selectExpr(*dimension.natural, dimension.surrogate, *attributes)

    def current(self, dimension: Dimension, origin: str | None = None) -> DataFrame:
        if dimension == CUSTOMER and origin:
            # Skip the union so Catalyst can infer that IDs are unique and eliminate unused joins.
            return _CUSTOMERS_BY_ORIGIN[origin](self.sources)
        return filter_by_origin(self.dimension(dimension), origin)

    def history(self, dimension: Dimension) -> DataFrame:
        extracts_df = MEMBER_BUILDERS[dimension](self.sources, dimensions.every_extract)
        tracked_df = extracts_df.selectExpr(
            *dimension.natural, EXTRACTED_ON, *dimension.tracked
        )
        return rebuild_history(
            tracked_df, dimension.natural, dimension.tracked, EXTRACTED_ON
        )

    def surrogates(self, *dimensions: Dimension) -> list[str]:
        return []

    def daily_rates(self) -> DataFrame:
        return rates.source_rates(self.sources)

    def municipalities(self) -> DataFrame:
        if self._municipalities is None:
            self._municipalities = read_files(
                self.sources.read(DOWNLOADS), MUNICIPALITY_FILE
            ).rows
        return self._municipalities


def derive_star(spark: SparkSession, source_dir: str) -> DerivedStar:
    """Create a ``DerivedStar`` over the source tables in ``source_dir``."""
    return DerivedStar(Sources(spark, source_dir))
