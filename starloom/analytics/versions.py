"""Sales attributed to the SCD Type 2 dimension versions valid on the sale date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import from_date_key
from starloom.functions.money import TOTAL_TYPE, total
from starloom.operators.frames import union_by_name
from starloom.operators.scd2 import join_version_as_of
from starloom.sources.schemas import RETAIL
from starloom.warehouse.model import CUSTOMER, PRODUCT, SALES, VERSIONED_DIMENSIONS
from starloom.warehouse.star import Star, filter_by_origin


def _get_sales_with_date(star: Star, origin: str | None = None) -> DataFrame:
    return star.fact(SALES, origin).withColumn("day", from_date_key("sale_date_key"))


def sales_by_product_version(star: Star) -> DataFrame:
    """Return every product version with its list price and sales during its validity period."""
    history_df = star.history(PRODUCT)
    version_keys = [*PRODUCT.natural, "version"]
    version_sales_df = (
        join_version_as_of(
            _get_sales_with_date(star), history_df, PRODUCT.natural, "day", "version"
        )
        .groupBy(*version_keys)
        .agg(
            F.count("*").alias("sale_lines"),
            F.sum("quantity").alias("units"),
            F.sum("net").alias("revenue"),
        )
    )
    return history_df.join(version_sales_df, version_keys, "left").selectExpr(
        *version_keys,
        "price",
        "is_current",
        "zeroifnull(sale_lines) AS sale_lines",
        "zeroifnull(units) AS units",
        f"cast(zeroifnull(revenue) AS {TOTAL_TYPE}) AS revenue",
    )


def sales_by_income_band(star: Star) -> DataFrame:
    """Aggregate retail sales by the customer's income band on the sale date and current band."""
    latest_first_window = Window.partitionBy(*CUSTOMER.natural).orderBy(
        F.desc("version")
    )
    history_df = filter_by_origin(star.history(CUSTOMER), RETAIL).withColumns(
        {
            "band_at_sale": F.col("income_band"),
            "band_now": F.first("income_band").over(latest_first_window),
        }
    )
    sales_df = _get_sales_with_date(star, RETAIL)
    return (
        join_version_as_of(
            sales_df, history_df, ["customer_id"], "day", "band_at_sale", "band_now"
        )
        .groupBy("band_at_sale", "band_now")
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count("*").alias("sale_lines"),
            total("net").alias("revenue"),
        )
    )


def versions_in_use(star: Star) -> DataFrame:
    """Count the product and customer versions a sales mart must retain, including closed ones."""
    member_keys = ["dimension", "origin", "member_id"]
    stack_args = ", ".join(f"'{d.name}', {d.source_id}" for d in VERSIONED_DIMENSIONS)
    sales_df = _get_sales_with_date(star).selectExpr(
        "*",
        f"stack({len(VERSIONED_DIMENSIONS)}, {stack_args}) AS (dimension, member_id)",
    )
    history_df = union_by_name(
        star.history(d).selectExpr(
            "*", f"'{d.name}' AS dimension", f"{d.source_id} AS member_id"
        )
        for d in VERSIONED_DIMENSIONS
    )
    member_stats_df = (
        join_version_as_of(
            sales_df, history_df, member_keys, "day", "version", "is_current"
        )
        .groupBy(*member_keys)
        .agg(
            F.count_distinct("version").alias("versions"),
            F.bool_or("is_current").alias("has_current"),
            F.expr("count_if(NOT is_current) AS lines_on_closed"),
        )
    )
    return member_stats_df.groupBy("dimension", "origin").agg(
        F.count("*").alias("members"),
        F.sum("versions").alias("versions_kept"),
        F.expr("sum(versions - int(has_current)) AS closed_versions"),
        F.expr("count_if(NOT has_current) AS members_without_current"),
        F.sum("lines_on_closed").alias("lines_on_closed"),
    )
