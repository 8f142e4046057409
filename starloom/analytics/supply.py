"""Supply analytics: purchase costs, supplier lead times and product margins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import days_between_keys, from_date_key
from starloom.functions.money import rounded_quotient, total
from starloom.operators.scd2 import join_version_as_of
from starloom.session import materialize
from starloom.sources.schemas import RETAIL
from starloom.warehouse.model import PRODUCT, PURCHASES, SALES
from starloom.warehouse.star import Star, filter_by_origin


def product_margin(star: Star, supply_mart: Star | None = None) -> DataFrame:
    """Compare mean unit cost with mean selling price for products with both purchases and sales.

    Pass ``supply_mart`` if purchases and sales are in different marts. Each fact is aggregated
    to one row per product before the join to avoid fan-out.
    """
    purchase_totals = (
        (supply_mart or star)
        .fact(PURCHASES)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_bought"), total("gross").alias("cost"))
    )
    sales_totals = (
        star.fact(SALES, RETAIL)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"), total("net").alias("revenue"))
    )
    product_dim = star.current(PRODUCT, RETAIL).select("product_id", "product_name")
    # Express mean price minus mean cost as a single fraction so it is rounded only once.
    margin = rounded_quotient(
        F.expr("revenue * units_bought - cost * units_sold"),
        F.expr("cast(units_sold AS decimal(19,0)) * units_bought"),
        24,
        2,
    )
    return (
        product_dim.join(purchase_totals.join(sales_totals, "product_id"), "product_id")
        .select(
            "product_id",
            "product_name",
            "units_bought",
            "units_sold",
            rounded_quotient(F.col("cost"), F.col("units_bought"), 24, 2).alias(
                "mean_cost"
            ),
            rounded_quotient(F.col("revenue"), F.col("units_sold"), 24, 2).alias(
                "mean_price"
            ),
            margin.alias("unit_margin"),
        )
        .withColumn(
            "margin_pct",
            rounded_quotient(F.expr("100 * unit_margin"), F.col("mean_price"), 28, 1),
        )
    )


def cheapest_supplier(star: Star) -> DataFrame:
    """Return each product's cheapest supplier by mean unit cost, with the next lowest cost."""
    supplier_costs = materialize(
        star.fact(PURCHASES)
        .groupBy("product_id", "supplier_id")
        .agg(
            rounded_quotient(F.sum("gross"), F.sum("quantity"), 24, 2).alias(
                "mean_cost"
            ),
            F.sum("quantity").alias("units"),
        )
        .where("units > 0")
    )
    cost_window = Window.partitionBy("product_id").orderBy("mean_cost", "supplier_id")
    # Spark applies this window group limit within each task before shuffling by product.
    top_two = supplier_costs.withColumn(
        "place", F.row_number().over(cost_window)
    ).where("place <= 2")
    with_next_cost = top_two.withColumn(
        "next_cost", F.lead("mean_cost").over(cost_window)
    )
    supplier_counts = supplier_costs.groupBy("product_id").agg(
        F.count("*").alias("offers")
    )
    return (
        with_next_cost.where("place = 1")
        .join(supplier_counts, "product_id")
        .select(*supplier_costs.columns, "offers", "next_cost")
    )


def supplier_lead_time(star: Star) -> DataFrame:
    """Compute order-to-receipt lead time statistics per supplier, counting each purchase once.

    All statistics come from a histogram with one-day bins. The calendar range bounds its size
    per supplier, so the exact median is computed without collecting a supplier's purchases.
    """
    histogram = materialize(
        star.fact(PURCHASES)
        .select("purchase_id", "supplier_id", "order_date_key", "entry_date_key")
        .distinct()
        .groupBy(
            "supplier_id",
            days_between_keys("order_date_key", "entry_date_key").alias("days"),
        )
        .agg(
            F.count("*").alias("purchases"), F.count("entry_date_key").alias("received")
        )
    )
    # Lead times are integers, so days > mean is equivalent to days > floor(mean).
    grand_totals = histogram.selectExpr(
        "sum(days * received) AS days", "sum(received) AS received"
    )
    mean_days_floor = grand_totals.selectExpr(
        "(days - pmod(days, nullifzero(received))) div received"
    )
    supplier_window = Window.partitionBy("supplier_id")
    cumulative_histogram = histogram.withColumns(
        {
            "so_far": F.sum("received").over(supplier_window.orderBy("days")),
            "in_all": F.sum("received").over(supplier_window),
            "usual_days": mean_days_floor.scalar(),
        }
    )
    lower_median_sql = "min(days) FILTER (WHERE 2 * so_far >= in_all)"
    upper_median_sql = "min(days) FILTER (WHERE 2 * so_far > in_all)"
    return cumulative_histogram.groupBy("supplier_id").agg(
        F.sum("purchases").alias("purchases"),
        F.expr("sum(purchases - received) AS pending"),
        F.expr("try_divide(sum(days * received), sum(received)) AS mean_lead_days"),
        F.expr(f"({lower_median_sql} + {upper_median_sql}) / 2 AS median_lead_days"),
        F.max("days").alias("max_lead_days"),
        F.expr("sum(if(days > usual_days, received, 0)) AS slow_purchases"),
    )


def _with_adjacent_price_increases(history: DataFrame) -> DataFrame:
    """Add the dates of the last price increase at or before each version and the next after it."""
    version_window = Window.partitionBy("product_id").orderBy("version")
    later_versions_window = (
        Window.partitionBy("product_id")
        .orderBy(F.desc("version"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    increase_date = F.when(
        F.col("price") > F.lag("price").over(version_window), F.col("valid_from")
    )
    return history.withColumn("rise", increase_date).withColumns(
        {
            "last_rise": F.max("rise").over(version_window),
            "next_rise": F.min("rise").over(later_versions_window),
        }
    )


def purchases_around_price_rise(star: Star) -> DataFrame:
    """Return each purchase line with the list price as of its order date.

    Includes the days since the last price increase and until the next one.
    """
    purchase_lines = star.fact(PURCHASES).withColumn(
        "day", from_date_key("order_date_key")
    )
    history = _with_adjacent_price_increases(
        filter_by_origin(star.history(PRODUCT), RETAIL)
    )
    attributes = ("version", "price", "last_rise", "next_rise")
    return join_version_as_of(
        purchase_lines, history, ["product_id"], "day", *attributes
    ).selectExpr(
        "line_id",
        "product_id",
        "version AS product_version",
        "price AS list_price",
        "datediff(day, last_rise) AS days_since_rise",
        "datediff(next_rise, day) AS days_to_rise",
    )
