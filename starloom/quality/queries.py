"""Standalone data quality checks that run directly on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.quality import source_checks
from starloom.sources.store import Store
from starloom.sources.tables import Sources
from starloom.warehouse.derived import derive_star
from starloom.warehouse.model import QUARANTINE


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report null and orphaned values for each foreign key in the source tables."""
    return source_checks.check_referential_integrity(Sources(spark, source_dir))


def row_constraint_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count source rows that violate not-null, maximum length or calendar range constraints."""
    return source_checks.check_row_constraints(Sources(spark, source_dir))


def duplicate_keys(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check natural keys for uniqueness and write duplicate keys to the quarantine layer."""
    store = Store.at(spark, store_dir)
    table_name = f"{QUARANTINE}.duplicate_keys"
    rules = source_checks.build_unique_key_rules(Sources(spark, source_dir))
    store.replace({table_name: source_checks.find_unique_key_violations(rules)})
    return source_checks.summarise_duplicates(rules, store.read(table_name))


def city_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find destination cities with multiple spellings, which row count checks cannot detect."""
    return source_checks.find_city_spelling_variants(Sources(spark, source_dir))


def fact_rejects(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return rejected fact records with their reasons, and quarantine their source values."""
    store = Store.at(spark, store_dir)
    table_name = f"{QUARANTINE}.fact_rejects"
    store.replace({table_name: derive_star(spark, source_dir).rejects()})
    return store.read(table_name).drop("source_values")
