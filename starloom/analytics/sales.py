"""Sales analytics by product, date, location and seller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import days_between_keys, month_key, month_label
from starloom.functions.money import TOTAL_TYPE, ratio, total
from starloom.operators.hierarchy import roll_up
from starloom.operators.joins import lookup
from starloom.operators.ranking import top_n, with_rank
from starloom.session import materialize
from starloom.sources.schemas import EXPORT, RETAIL
from starloom.warehouse.countries import HOME_COUNTRY
from starloom.warehouse.model import LOCALITY, PRODUCT, SALES, SELLER
from starloom.warehouse.star import Star

# Day type labels.
HOLIDAY = "FERIADO"
OPTIONAL_DAY = "PONTO FACULTATIVO"
COMMON_DAY = "DIA COMUM"


def _units_and_revenue_aggs(
    units_col: str = "quantity", revenue_col: str = "net"
) -> list[Column]:
    return [F.sum(units_col).alias("units"), total(revenue_col).alias("revenue")]


def monthly_revenue(star: Star) -> DataFrame:
    """Return revenue and units sold per origin and month."""
    monthly_totals = (
        star.fact(SALES)
        .groupBy("origin", month_key("sale_date_key").alias("month_key"))
        .agg(F.min("sale_date_key").alias("first_sale"), *_units_and_revenue_aggs())
    )
    return star.on_days(
        monthly_totals, "first_sale", "year", "month", "month_name"
    ).select(
        "origin",
        month_label("month_key").alias("period"),
        "year",
        "month",
        "month_name",
        "revenue",
        "units",
    )


def _sales_by_product_label(star: Star, *group_cols: str) -> DataFrame:
    """Aggregate sales by product attributes, merging versions and products with the same values."""
    product_totals = (
        star.fact(SALES).groupBy(*star.key(PRODUCT)).agg(*_units_and_revenue_aggs())
    )
    enriched = star.describe(product_totals, PRODUCT, *group_cols)
    return enriched.groupBy(*group_cols).agg(
        *_units_and_revenue_aggs("units", "revenue")
    )


def top_products_by_revenue(star: Star, limit: int = 10) -> DataFrame:
    """Return the top products by revenue, treating each origin's products as distinct."""
    group_cols = ("product_name", "category", "origin")
    return top_n(
        _sales_by_product_label(star, *group_cols), limit, "revenue", group_cols
    )


def top_products_by_units(star: Star, limit: int = 5) -> DataFrame:
    """Return the top products by units sold, summed across both origins."""
    group_cols = ("product_name", "category")
    return top_n(_sales_by_product_label(star, *group_cols), limit, "units", group_cols)


def volume_vs_revenue_rank(star: Star) -> DataFrame:
    """Rank products by units sold and by revenue.

    A large ``rank_gap`` indicates low revenue relative to volume.
    """
    product_totals = materialize(
        star.fact(SALES).groupBy(*PRODUCT.natural).agg(*_units_and_revenue_aggs())
    )
    units_ranks = with_rank(product_totals, "units", "units_rank")
    revenue_ranks = with_rank(
        product_totals.drop("units"), "revenue", "revenue_rank"
    ).drop("revenue")
    return units_ranks.join(revenue_ranks, list(PRODUCT.natural)).selectExpr(
        "*", "revenue_rank - units_rank AS rank_gap"
    )


def discount_cost(star: Star) -> DataFrame:
    """Return discount totals and the effective discount rate per origin and category.

    Percentages are non-additive, so the rate is computed from the summed amounts.
    """
    amount_aggs = [
        total(column).alias(column) for column in ("gross", "discount", "net")
    ]
    product_totals = (
        star.fact(SALES)
        .groupBy(*star.key(PRODUCT))
        .agg(
            F.count("*").alias("lines"),
            F.expr("count_if(discount <> 0) AS discounted"),
            *amount_aggs,
        )
    )
    return (
        star.describe(product_totals, PRODUCT, "origin", "category")
        .groupBy("origin", "category")
        .agg(
            F.sum("lines").alias("sale_lines"),
            F.sum("discounted").alias("discounted_lines"),
            *amount_aggs,
        )
        .withColumn("discount_rate", ratio("discount", "gross"))
    )


def _avg_revenue_per_selling_day(
    days: DataFrame, group_cols: list[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute mean daily revenue per group. ``days`` must have one row per day with sales."""
    return (
        days.groupBy(*group_cols)
        .agg(
            F.count("*").alias("selling_days"),
            *extra_aggs,
            total("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_day", ratio("revenue", "selling_days"))
    )


def daily_retail_revenue(star: Star) -> DataFrame:
    """Return retail ``revenue`` per ``sale_date_key``, omitting days without sales."""
    return (
        star.fact(SALES, RETAIL)
        .groupBy("sale_date_key")
        .agg(total("net").alias("revenue"))
    )


def weekday_seasonality(star: Star) -> DataFrame:
    """Return mean retail revenue per selling day for each weekday."""
    daily_totals = star.on_days(
        daily_retail_revenue(star), "sale_date_key", "weekday", "weekday_name"
    )
    return _avg_revenue_per_selling_day(daily_totals, ["weekday", "weekday_name"])


def day_type_seasonality(star: Star) -> DataFrame:
    """Return mean retail revenue per selling day on holidays, optional days off and regular days."""
    flags = ("is_holiday", "is_optional_day")
    daily_totals = star.on_days(daily_retail_revenue(star), "sale_date_key", *flags)
    day_type = (
        F.when(F.col("is_holiday"), HOLIDAY)
        .when(F.col("is_optional_day"), OPTIONAL_DAY)
        .otherwise(COMMON_DAY)
    )
    return _avg_revenue_per_selling_day(daily_totals, [day_type.alias("day_type")])


def sales_by_calendar_flags(star: Star) -> DataFrame:
    """Aggregate monthly sales by holiday and weekend flags.

    Each order has a single sale date, so distinct order counts are additive across days.
    """
    daily_totals = (
        star.fact(SALES)
        .groupBy("origin", "sale_date_key")
        .agg(
            F.count_distinct("order_id").alias("orders"), total("net").alias("revenue")
        )
        .withColumn("month_key", month_key("sale_date_key"))
    )
    return _avg_revenue_per_selling_day(
        star.on_days(daily_totals, "sale_date_key", "is_holiday", "is_weekend"),
        [
            "origin",
            month_label("month_key").alias("period"),
            "is_holiday",
            "is_weekend",
        ],
        F.sum("orders").alias("orders"),
    )


def time_to_invoice(star: Star) -> DataFrame:
    """Return orders, revenue and invoicing lag in days by sale month and invoice month."""
    invoice_lags = (
        star.fact(SALES)
        .groupBy("origin", "sale_date_key", "invoice_date_key")
        .agg(
            F.count_distinct("order_id").alias("orders"), total("net").alias("revenue")
        )
        .withColumns(
            {
                "days": days_between_keys("sale_date_key", "invoice_date_key"),
                "sale_month": month_key("sale_date_key"),
                "invoice_month": month_key("invoice_date_key"),
            }
        )
    )
    return invoice_lags.groupBy(
        "origin",
        month_label("sale_month").alias("sale_period"),
        month_label("invoice_month").alias("invoice_period"),
    ).agg(
        F.sum("orders").alias("orders"),
        total("revenue").alias("revenue"),
        F.expr("sum(days * orders) / sum(orders) AS mean_days"),
        F.max("days").alias("max_days"),
    )


def revenue_by_state(star: Star, limit: int = 15) -> DataFrame:
    """Return the top Brazilian states by revenue.

    Each order has a single locality, so distinct order counts are additive across localities.
    """
    locality_totals = (
        star.fact(SALES)
        .groupBy("origin", *star.key(LOCALITY))
        .agg(
            total("net").alias("revenue"), F.count_distinct("order_id").alias("orders")
        )
    )
    state_totals = (
        star.describe(locality_totals, LOCALITY, "country", "state_code", "state_name")
        .where(F.col("country") == HOME_COUNTRY)
        .groupBy("state_code", "state_name")
        .agg(total("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    )
    return top_n(state_totals, limit, "revenue", ["state_code", "state_name"])


def sales_per_inhabitant(star: Star) -> DataFrame:
    """Return revenue per capita by municipality, counting its population once, not per locality."""
    locality_revenue = (
        star.fact(SALES).groupBy(*star.key(LOCALITY)).agg(total("net").alias("revenue"))
    )
    municipality_revenue = (
        star.describe(locality_revenue, LOCALITY, "municipality_code")
        .groupBy("municipality_code")
        .agg(total("revenue").alias("revenue"))
    )
    return (
        star.municipalities()
        .drop("population_year")
        .join(municipality_revenue, "municipality_code")
        .withColumn("revenue_per_inhabitant", ratio("revenue", "population"))
    )


def seller_region_revenue(star: Star) -> DataFrame:
    """Return each seller's revenue and rank within each destination region."""
    region_cols = ["country", "region"]
    locality_totals = (
        star.fact(SALES, EXPORT)
        .where("seller_id IS NOT NULL")
        .groupBy("seller_id", *star.key(LOCALITY))
        .agg(
            F.count_distinct("order_id").alias("orders"), total("net").alias("revenue")
        )
    )
    region_totals = (
        star.describe(locality_totals, LOCALITY, *region_cols)
        .groupBy("seller_id", *region_cols)
        .agg(F.sum("orders").alias("orders"), total("revenue").alias("revenue"))
    )
    ranked = with_rank(
        materialize(region_totals), "revenue", "region_rank", by=region_cols
    )
    seller_dim = star.current(SELLER).select("seller_id", "seller_name")
    return lookup(ranked, seller_dim, "seller_id").select(
        "seller_id", *region_cols, "seller_name", "orders", "revenue", "region_rank"
    )


def seller_team_revenue(star: Star) -> DataFrame:
    """Return each seller's own revenue and team revenue, including direct and indirect reports."""
    revenue = (
        star.fact(SALES, EXPORT).groupBy("seller_id").agg(total("net").alias("revenue"))
    )
    sellers = materialize(
        star.current(SELLER)
        .join(revenue, "seller_id", "left")
        .selectExpr(
            "seller_id",
            "boss_id",
            f"cast(zeroifnull(revenue) AS {TOTAL_TYPE}) AS own_revenue",
        )
    )
    team_totals = roll_up(
        sellers.selectExpr("*", "1L AS team_size", "own_revenue AS team_revenue"),
        node="seller_id",
        parent="boss_id",
        measures=["team_size", "team_revenue"],
    )
    return sellers.join(team_totals, "seller_id").selectExpr(
        "seller_id",
        "team_size",
        "own_revenue",
        f"cast(team_revenue AS {TOTAL_TYPE}) AS team_revenue",
    )
