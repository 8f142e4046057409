"""Backfill an existing warehouse with the full dimension history from dated extracts.

A regular load links facts to the dimension versions that are current at load time. A backfill
instead links every stored fact row to the versions that were valid on its event date.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, from_date_key
from starloom.functions.money import AMOUNT_TYPE
from starloom.operators import scd2
from starloom.operators.checks import IntegrityError
from starloom.operators.frames import restore_defaults, nullify_defaults
from starloom.operators.joins import lookup
from starloom.operators.keys import hash_key, with_stable_keys
from starloom.operators.sieve import transform_some
from starloom.plans.history import LISTED_ATTRIBUTES, version_history
from starloom.plans.marts import load_marts
from starloom.plans.warehouse import (
    FACT_PARTITIONS,
    ensure_facts,
    qualified_table_name,
    write_with_comments,
)
from starloom.session import bulk_step, materialize, run_concurrently
from starloom.sources.store import Store, TableMetadata
from starloom.sources.tables import Sources
from starloom.warehouse.dimensions import EXTRACTED_ON, MEMBER_BUILDERS, every_extract
from starloom.warehouse.model import (
    FACTS,
    MARTS,
    SALES,
    VERSIONED_DIMENSIONS,
    Dimension,
    Fact,
)
from starloom.warehouse.star import StoredStar


def _write_history(
    sources: Sources, store: Store, dimension: Dimension
) -> TableMetadata:
    existing_df = store.read(qualified_table_name(dimension))
    extracts = MEMBER_BUILDERS[dimension](sources, every_extract)
    versions = scd2.rebuild_history(
        extracts, dimension.natural, dimension.tracked, EXTRACTED_ON
    )
    keyed_versions = with_stable_keys(
        versions, dimension.row_key, dimension.surrogate, existing_df
    )
    metadata = write_with_comments(
        store, dimension, keyed_versions.select(*existing_df.columns)
    )
    members = existing_df.select(*dimension.natural)
    missing_members = members.join(
        store.scan(metadata), list(dimension.natural), "left_anti"
    )
    if member := missing_members.first():
        raise IntegrityError(
            f"the extracts no longer have {dimension.name} {tuple(member)}"
        )
    return metadata


def _get_default_values(fact: Fact) -> dict[str, Column]:
    """Return defaults for fact columns that can usually be recomputed instead of shuffled."""
    defaults = {fact.surrogate: hash_key(fact.key_parts)}
    if fact == SALES:
        defaults |= dict.fromkeys(
            ("gross", "net"), F.expr("quantity * unit_price").try_cast(AMOUNT_TYPE)
        )
    return defaults


def _find_members_with_wrong_version(
    rows: DataFrame, dimension: Dimension, history: DataFrame
) -> DataFrame:
    """Return members with a fact row that does not reference the version valid on its ``day``."""
    join_keys = [*dimension.natural, dimension.surrogate]
    date_ranges = rows.groupBy(*join_keys).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    within_period = (
        "first_day >= valid_from AND (valid_to IS NULL OR last_day <= valid_to)"
    )
    validity_periods = history.select(*join_keys, "valid_from", "valid_to")
    mismatched = lookup(
        date_ranges, validity_periods, join_keys, "left_anti", where=within_period
    )
    return materialize(mismatched.select(*dimension.natural))


def _reassign_surrogate_keys(
    dimension: Dimension, history: DataFrame, rows: DataFrame
) -> DataFrame:
    key_col = dimension.surrogate
    return scd2.join_version_as_of(
        rows.drop(key_col), history, dimension.natural, "day", key_col
    )


def _write_rekeyed_fact(
    store: Store, fact: Fact, versions: Mapping[Dimension, DataFrame]
) -> TableMetadata:
    existing_df = store.read(qualified_table_name(fact))
    defaults = _get_default_values(fact)
    dated_df = existing_df.withColumn("day", from_date_key(fact.day_key)).drop(
        fact.day_key
    )
    rekey_steps = [
        (
            _find_members_with_wrong_version(dated_df, dimension, history),
            partial(_reassign_surrogate_keys, dimension, history),
        )
        for dimension, history in versions.items()
        if dimension in fact.dimensions
    ]
    rekeyed_df = transform_some(nullify_defaults(dated_df, defaults), *rekey_steps)
    rekeyed_df = restore_defaults(rekeyed_df, defaults).withColumn(
        fact.day_key, date_key("day")
    )
    return write_with_comments(
        store,
        fact,
        rekeyed_df.select(*existing_df.columns),
        partition_by=FACT_PARTITIONS,
    )


def backfill(sources: Sources, store: Store) -> None:
    """Replace the product and customer dimensions and dependent facts and marts in one commit.

    Existing versions keep their surrogate keys.
    """
    jobs = {d: partial(_write_history, sources, store, d) for d in VERSIONED_DIMENSIONS}
    dimensions = run_concurrently(store.spark, jobs)
    versions = {dimension: store.scan(table) for dimension, table in dimensions.items()}
    stored_facts = [fact for fact in FACTS if qualified_table_name(fact) in store]
    jobs = {
        fact: partial(_write_rekeyed_fact, store, fact, versions)
        for fact in stored_facts
    }
    with bulk_step(store.spark):
        facts = run_concurrently(store.spark, jobs)
    with store.transaction() as txn:
        txn.publish(
            {
                qualified_table_name(model): table
                for model, table in (dimensions | facts).items()
            }
        )
        load_marts(
            txn,
            [
                mart
                for mart in MARTS
                if qualified_table_name(mart.fact, mart.name) in store
            ],
        )


def history_backfill(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill dimension history, rekey facts by date and return each version with its sales."""
    sources = Sources(spark, source_dir)
    store = Store.at(spark, store_dir)
    ensure_facts(sources, store, [SALES])
    backfill(sources, store)
    return version_history(StoredStar(store)).drop(*LISTED_ATTRIBUTES)
