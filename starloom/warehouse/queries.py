"""Compute individual warehouse tables directly from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.scd2 import VALIDITY
from starloom.sources.schemas import EXPORT, RETAIL
from starloom.sources.tables import Sources
from starloom.warehouse import countries, localities
from starloom.warehouse.derived import derive_star
from starloom.warehouse.model import (
    CARRIER,
    CUSTOMER,
    DELIVERIES,
    PRODUCT,
    PURCHASES,
    SALES,
    SELLER,
    SUPPLIER,
)


def fx_daily_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the effective exchange rates for each day from the first bulletin to the last."""
    return derive_star(spark, source_dir).daily_rates()


def country_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return export country labels with their standard names, including unmapped labels."""
    return countries.count_country_labels(Sources(spark, source_dir))


def preferred_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one preferred address per person, with its neighbourhood, city and state."""
    return localities.preferred_addresses(Sources(spark, source_dir))


def dim_locality_domestic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return neighbourhood-level localities with official municipality code and population."""
    star = derive_star(spark, source_dir)
    return localities.build_neighbourhoods(star.sources, star.municipalities())


def dim_locality_destination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one city-level locality per export destination, merging spelling variants."""
    star = derive_star(spark, source_dir)
    return localities.build_destinations(star.sources, star.municipalities()).drop(
        "state_code"
    )


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return version 1 of every product in both catalogues."""
    return derive_star(spark, source_dir).keyed(PRODUCT)


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return both systems' customers as first extracted, with masked tax ids and income bands."""
    return derive_star(spark, source_dir).keyed(CUSTOMER).drop("version", *VALIDITY)


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the export system's employees as sellers."""
    return derive_star(spark, source_dir).keyed(SELLER).drop("boss_id")


def dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return suppliers from both systems with their city and country."""
    return derive_star(spark, source_dir).keyed(SUPPLIER)


def dim_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the export system's shippers as carriers."""
    return derive_star(spark, source_dir).keyed(CARRIER)


def fact_sales_retail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per valid retail sale line, with the customer's neighbourhood."""
    lines = derive_star(spark, source_dir).fact(SALES, RETAIL)
    return lines.drop(*localities.DESTINATION, "currency", "rate", "discount_pct")


def fact_sales_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per valid export order line, converted to BRL at the order date's rate."""
    return (
        derive_star(spark, source_dir)
        .fact(SALES, EXPORT)
        .drop("neighbourhood_id", "currency")
    )


def fact_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per valid purchase line, with order and entry date keys."""
    return derive_star(spark, source_dir).fact(PURCHASES).drop("origin")


def fact_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per valid export order, with freight in BRL, item count and lead time."""
    return (
        derive_star(spark, source_dir)
        .fact(DELIVERIES)
        .drop("origin", "neighbourhood_id")
    )


def scd2_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 product history from all dated extracts."""
    return derive_star(spark, source_dir).history(PRODUCT)


def scd2_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the SCD Type 2 history of customer names and income bands from all extracts."""
    return derive_star(spark, source_dir).history(CUSTOMER)
