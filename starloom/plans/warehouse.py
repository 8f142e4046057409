"""Load the calendar, the dimensions and the facts into the warehouse layer."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import total
from starloom.operators.checks import require_unique
from starloom.operators.frames import union_by_name, tally
from starloom.operators.joins import filter_referenced_members
from starloom.operators.keys import hash_key
from starloom.plans.external import build_rate_tables, read_stored_municipalities
from starloom.session import bulk_step, materialize, run_concurrently
from starloom.sources.schemas import (
    EXPORT,
    EXPORT_LINES,
    EXPORT_ORDERS,
    PURCHASE_LINES,
    RETAIL,
    RETAIL_LINES,
    RETAIL_SALES,
)
from starloom.sources.store import Store, TableMetadata
from starloom.sources.tables import Sources
from starloom.warehouse import dictionary
from starloom.warehouse.calendar import (
    FIRST_DAY,
    LAST_DAY,
    build_day_dimension,
    in_calendar,
)
from starloom.warehouse.countries import HOME_COUNTRY
from starloom.warehouse.derived import DerivedStar
from starloom.warehouse.facts import FEEDS, build_validations
from starloom.warehouse.model import (
    CONFORMED_DIMENSIONS,
    DAILY_RATES_TABLE,
    DAY,
    DELIVERIES,
    FACTS,
    LOCALITY,
    MARTS,
    PURCHASES,
    QUARANTINE,
    SALES,
    WAREHOUSE,
    Dimension,
    Fact,
)
from starloom.warehouse.screening import ACCEPTED, REJECT_COLUMNS, REJECTED
from starloom.warehouse.star import BulkStar, Star, StoredStar

log = logging.getLogger(__name__)

FACT_PARTITIONS = ("origin", "year")
UNCOVERED_DATES = "validation.uncovered_dates"
# The column in each source table that supplies the business date of its fact rows.
BUSINESS_DATE_COLUMNS = {
    RETAIL_SALES: "data_venda",
    PURCHASE_LINES: "data_pedido",
    EXPORT_ORDERS: "order_date",
}
# The source tables whose records become the rows of each fact.
FACT_SOURCE_TABLES = {
    SALES: (RETAIL_LINES, EXPORT_LINES),
    PURCHASES: (PURCHASE_LINES,),
    DELIVERIES: (EXPORT_ORDERS,),
}


def qualified_table_name(table: Dimension | Fact, layer: str = WAREHOUSE) -> str:
    return f"{layer}.{table.table}"


def write_with_comments(
    store: Store,
    table: Dimension | Fact,
    rows: DataFrame,
    layer: str = WAREHOUSE,
    partition_by: Sequence[str] = (),
    sort: bool = True,
) -> TableMetadata:
    """Write a warehouse or mart table with table and column comments from the data dictionary.

    ``sort`` can be disabled when copying a stored table, which is already read in sorted runs.
    """
    sort_columns = (
        [table.day_key, *table.grain] if isinstance(table, Fact) else [table.surrogate]
    )
    sort_columns = [
        column for column in sort_columns if sort and column not in partition_by
    ]
    commented_df = dictionary.with_comments(rows)
    metadata = store.write(
        qualified_table_name(table, layer),
        commented_df,
        partition_by,
        sort_by=sort_columns,
    )
    return replace(metadata, description=dictionary.TABLE_DESCRIPTIONS[table.table])


def _would_orphan_fact_rows(
    store: Store, fact: Fact, dimension: Dimension, new_table: TableMetadata
) -> bool:
    """Return whether the stored fact references a key missing from the new dimension table."""
    roles = fact.roles(dimension)
    if not (
        roles
        and qualified_table_name(fact) in store
        and qualified_table_name(dimension) in store
    ):
        return False
    removed_df = store.read(qualified_table_name(dimension)).join(
        store.scan(new_table), dimension.surrogate, "anti"
    )
    referenced_df = filter_referenced_members(
        removed_df, dimension.surrogate, store.read(qualified_table_name(fact)), roles
    )
    return not removed_df.isEmpty() and not referenced_df.isEmpty()


def _publish_dimensions(
    store: Store, new_tables: Mapping[Dimension, TableMetadata]
) -> None:
    """Publish dimensions, and unpublish any fact and mart that would be left with orphaned rows."""
    stale_tables = []
    for mart in MARTS:
        if any(
            _would_orphan_fact_rows(store, mart.fact, *item)
            for item in new_tables.items()
        ):
            log.warning(
                "%s and %s are withdrawn until their next load",
                mart.fact.table,
                mart.name,
            )
            stale_tables += [
                qualified_table_name(mart.fact, layer)
                for layer in (WAREHOUSE, QUARANTINE)
            ]
            stale_tables += [
                qualified_table_name(table, mart.name) for table in mart.tables
            ]
    store.publish(
        {qualified_table_name(dim): table for dim, table in new_tables.items()},
        withdraw=stale_tables,
    )


def load_calendar(store: Store, first: date = FIRST_DAY, last: date = LAST_DAY) -> None:
    """Overwrite the day dimension. Later loads accept facts dated from ``first`` to ``last``."""
    days_df = build_day_dimension(store.spark, first, last)
    _publish_dimensions(store, {DAY: write_with_comments(store, DAY, days_df)})


def _write_dimension(
    star: DerivedStar, store: Store, dimension: Dimension
) -> TableMetadata:
    existing_df = (
        store.read(qualified_table_name(dimension))
        if qualified_table_name(dimension) in store
        else None
    )
    metadata = write_with_comments(store, dimension, star.keyed(dimension, existing_df))
    require_unique(store.scan(metadata), [dimension.surrogate], dimension.table)
    return metadata


def load_dimensions(
    sources: Sources,
    store: Store,
    dimensions: Iterable[Dimension] = CONFORMED_DIMENSIONS,
) -> None:
    """Atomically overwrite dimensions with a full load.

    Existing members keep their surrogate keys and new ones get higher keys, so stored facts stay
    valid. If the load drops a member or later version that a fact references, the fact and its
    mart are unpublished. Use ``plans.refresh`` to update dimensions while preserving history.
    """
    star = DerivedStar(sources, read_stored_municipalities(store))
    jobs = {dim: partial(_write_dimension, star, store, dim) for dim in dimensions}
    _publish_dimensions(store, run_concurrently(sources.spark, jobs))


def write_fact_and_quarantine(
    store: Store, fact: Fact, labelled_df: DataFrame
) -> dict[str, TableMetadata]:
    """Write a fact and its quarantine table in one pass over validated rows with surrogate keys.

    Each task writes its own rows, one file per year sorted by date, which avoids shuffling the
    output.
    """
    year = F.expr(f"if(reject IS NULL, int({fact.day_key} div 10000), NULL)")
    df = labelled_df.withColumn("year", year)
    metadata = write_with_comments(
        store, fact, df, partition_by=["outcome", *FACT_PARTITIONS]
    )
    fact_columns = df.drop("outcome", "reject").columns
    return {
        qualified_table_name(fact): metadata.part(
            f"outcome = '{ACCEPTED}'", fact_columns
        ),
        qualified_table_name(fact, QUARANTINE): metadata.part(
            f"outcome = '{REJECTED}'", REJECT_COLUMNS
        ),
    }


def _write_fact(
    sources: Sources, store: Store, star: Star, fact: Fact
) -> dict[str, TableMetadata]:
    labelled_df = union_by_name(
        validation.labelled() for validation in build_validations(sources, star, [fact])
    )
    keyed_df = labelled_df.select(hash_key(fact.key_parts).alias(fact.surrogate), "*")
    return write_fact_and_quarantine(store, fact, keyed_df)


def load_facts(sources: Sources, store: Store, facts: Iterable[Fact] = FACTS) -> None:
    """Atomically overwrite facts and their quarantine tables.

    Foreign keys are resolved against the current members of the stored dimensions.
    """
    star = BulkStar(store)
    jobs = {fact: partial(_write_fact, sources, store, star, fact) for fact in facts}
    row_counts = [
        sources.read(table).count()
        for fact in jobs
        for table in FACT_SOURCE_TABLES[fact]
    ]
    with bulk_step(sources.spark, max(row_counts, default=0)):
        results = run_concurrently(sources.spark, jobs).values()
    store.publish(
        {name: metadata for result in results for name, metadata in result.items()}
    )


def ensure_dimensions(
    sources: Sources, store: Store, dimensions: Iterable[Dimension]
) -> None:
    """Load any of the conformed ``dimensions`` that are missing from the store."""
    missing = [
        dim
        for dim in dict.fromkeys(dimensions)
        if dim != DAY and qualified_table_name(dim) not in store
    ]
    if missing:
        load_dimensions(sources, store, missing)


def _ensure_fact_inputs(sources: Sources, store: Store, facts: Sequence[Fact]) -> None:
    dimensions = [dimension for fact in facts for dimension in fact.dimensions]
    jobs = {"dimensions": partial(ensure_dimensions, sources, store, dimensions)}
    if qualified_table_name(DAY) not in store:
        jobs["calendar"] = partial(load_calendar, store)
    if DAILY_RATES_TABLE not in store and set(facts) != {PURCHASES}:
        jobs["rates"] = lambda: store.replace(build_rate_tables(sources))
    run_concurrently(sources.spark, jobs)


def ensure_facts(sources: Sources, store: Store, facts: Iterable[Fact] = FACTS) -> None:
    """Load any ``facts`` that are missing from the store, along with their dependencies."""
    missing = [fact for fact in facts if qualified_table_name(fact) not in store]
    if missing:
        _ensure_fact_inputs(sources, store, missing)
        load_facts(sources, store, missing)


def summarise_dimensions(star: Star) -> DataFrame:
    """Count rows per dimension, split into domestic (Brazil or the retail system) and other."""

    def build_domestic_predicate(dimension: Dimension) -> str:
        if dimension == LOCALITY:
            return f"country = '{HOME_COUNTRY}'"
        if "origin" in dimension.natural:
            return (
                f"CASE origin WHEN '{RETAIL}' THEN true WHEN '{EXPORT}' THEN false END"
            )
        return "true"

    dimension_dfs = {
        (dimension.table,): star.dimension(dimension).selectExpr(
            f"{build_domestic_predicate(dimension)} AS home"
        )
        for dimension in CONFORMED_DIMENSIONS
    }
    return tally(
        dimension_dfs,
        ["table_name"],
        F.expr("count_if(home) AS home_rows"),
        F.expr("count_if(NOT home) AS other_rows"),
    )


def summarise_facts(star: Star) -> DataFrame:
    """Return the row count and the sum of the main measure for each fact and origin."""
    amount_dfs = {
        (feed.fact.table, feed.origin): star.fact(feed.fact, feed.origin).selectExpr(
            f"{feed.fact.main_measure} AS amount"
        )
        for feed in FEEDS
    }
    return tally(amount_dfs, ["table_name", "origin"], total("amount").alias("total"))


def calendar_load(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Load the day dimension and return its rows, flagging dates that have a sale or an order.

    Row counts for source dates outside the calendar are written to ``validation.uncovered_dates``.
    """
    sources = Sources(spark, source_dir)
    store = Store.at(spark, store_dir)
    dates_df = union_by_name(
        sources.read(table).selectExpr(
            f"'{table.name}' AS table_name", f"{date_column} AS calendar_date"
        )
        for table, date_column in BUSINESS_DATE_COLUMNS.items()
    )
    dates_df = materialize(
        dates_df.dropna()
        .groupBy(*dates_df.columns)
        .agg(F.count("*").alias("row_count"))
    )
    load_calendar(store, first_day, last_day)
    is_covered = F.expr(in_calendar("calendar_date", first_day, last_day))
    store.replace({UNCOVERED_DATES: dates_df.where(~is_covered)})
    days_df = store.read(qualified_table_name(DAY))
    used_dates_df = (
        dates_df.where(is_covered)
        .selectExpr("calendar_date", "true AS used")
        .distinct()
    )
    flagged_df = days_df.join(used_dates_df, "calendar_date", "left")
    return flagged_df.selectExpr(*days_df.columns, "used IS NOT NULL AS in_use")


def dimensions_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the six conformed dimensions and return their row counts."""
    store = Store.at(spark, store_dir)
    load_dimensions(Sources(spark, source_dir), store)
    return summarise_dimensions(StoredStar(store))


def facts_load(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load sales, purchases and deliveries against the stored dimensions; return their totals."""
    sources = Sources(spark, source_dir)
    store = Store.at(spark, store_dir)
    _ensure_fact_inputs(sources, store, FACTS)
    load_facts(sources, store)
    return summarise_facts(StoredStar(store))
