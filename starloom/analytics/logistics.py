"""Logistics analytics: delivery lead times and freight costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.money import TOTAL_TYPE, ratio, rounded_quotient, total
from starloom.operators.frames import union_by_name
from starloom.operators.joins import lookup
from starloom.operators.ranking import with_rank, with_share
from starloom.session import materialize
from starloom.sources.schemas import EXPORT
from starloom.warehouse.calendar import build_day_dimension
from starloom.warehouse.localities import DESTINATION
from starloom.warehouse.model import CARRIER, DELIVERIES, LOCALITY, SALES
from starloom.warehouse.star import Star

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def mean_lead_days(days: Column, shipped_count: Column) -> Column:
    """Compute mean lead time to one decimal place from total days and the shipped order count."""
    return rounded_quotient(days, shipped_count, 10, 1).alias("mean_lead_days")


def mean_freight(freight: Column, freight_count: Column) -> Column:
    """Compute mean freight to two decimal places from its sum and non-null count."""
    return rounded_quotient(freight, freight_count, 14, 2).alias("mean_freight")


def carrier_performance(star: Star) -> DataFrame:
    """Return order count, mean lead time and freight per carrier name."""
    carrier_totals = (
        star.fact(DELIVERIES)
        .groupBy(*star.key(CARRIER))
        .agg(
            F.count("*").alias("orders"),
            F.sum("lead_days").alias("days"),
            F.count("lead_days").alias("shipped"),
            F.sum("freight").alias("freight"),
            F.count("freight").alias("charged"),
        )
    )
    return (
        star.describe(carrier_totals, CARRIER, "carrier_name")
        .groupBy("carrier_name")
        .agg(
            F.sum("orders").alias("orders"),
            mean_lead_days(F.sum("days"), F.sum("shipped")),
            mean_freight(F.sum("freight"), F.sum("charged")),
            total("freight").alias("total_freight"),
        )
    )


def delivery_quantiles(star: Star) -> DataFrame:
    """Estimate p50 and p95 lead time and freight per carrier using mergeable sketches."""
    quantile_aggs = [
        F.percentile_approx(column, [0.5, 0.95], QUANTILE_ACCURACY)[index].alias(
            f"{metric}_{label}"
        )
        for metric, column in (("lead", "lead_days"), ("freight", "freight"))
        for index, label in enumerate(("p50", "p95"))
    ]
    return (
        star.fact(DELIVERIES)
        .where("carrier_id IS NOT NULL")
        .groupBy("carrier_id")
        .agg(
            F.count("*").alias("orders"),
            F.count("lead_days").alias("shipped"),
            *quantile_aggs,
        )
    )


def freight_vs_item_count(star: Star) -> DataFrame:
    """Return freight by item count, with the correlation and regression slope over all orders.

    The rollup's grand total row holds the overall variances and covariance, so both
    aggregation levels are computed in one pass.
    """
    rollup_stats = materialize(
        star.fact(DELIVERIES)
        .where("item_count IS NOT NULL AND freight IS NOT NULL")
        .selectExpr("item_count", "item_count AS items", "freight")
        .rollup("item_count")
        .agg(
            F.count("*").alias("orders"),
            total("freight").alias("total_freight"),
            F.expr("covar_pop(items, freight) AS covariance"),
            F.expr(
                "if(min(items) < max(items), var_pop(items), NULL) AS item_variance"
            ),
            F.expr(
                "if(min(freight) < max(freight), var_pop(freight), NULL) AS freight_variance"
            ),
        )
    )
    fit = rollup_stats.where("item_count IS NULL").selectExpr(
        "struct(try_divide(covariance, sqrt(item_variance * freight_variance)) AS correlation, "
        "if(freight_variance IS NULL, 0, covariance) / item_variance AS slope)"
    )
    return (
        rollup_stats.where("item_count IS NOT NULL")
        .withColumns(
            {"mean_freight": ratio("total_freight", "orders"), "fit": fit.scalar()}
        )
        .select("item_count", "orders", "total_freight", "mean_freight", "fit.*")
    )


def destination_concentration(star: Star) -> DataFrame:
    """Return each destination's share of orders and its ranks by volume and mean lead time."""
    locality_stats = (
        star.fact(DELIVERIES)
        .groupBy(*star.key(LOCALITY))
        .agg(
            F.count("*").alias("orders"),
            mean_lead_days(F.sum("lead_days"), F.count("lead_days")),
        )
    )
    destinations = materialize(star.describe(locality_stats, LOCALITY, *DESTINATION))
    order_shares = with_share(
        destinations.select(*DESTINATION, "orders"), "orders", "order_share"
    )
    lead_times = destinations.select(*DESTINATION, "mean_lead_days")
    return with_rank(order_shares, "orders", "volume_rank").join(
        with_rank(lead_times, "mean_lead_days", "lead_rank"), list(DESTINATION)
    )


def _with_days_off(date_ranges: DataFrame, star: Star) -> DataFrame:
    """Add ``holidays`` and ``optional_days`` counts to distinct order-to-ship date ranges.

    Ranges are split by year. Each count is the year-to-date total through the end date minus
    the total before the start date, summed across years. This avoids a range join.
    """
    flags = {"holidays": "is_holiday", "optional_days": "is_optional_day"}
    # Rebuild the calendar without gaps, since a mart only keeps dates that its fact references.
    # The full calendar has a fixed size, so it is safe to broadcast.
    calendar = build_day_dimension(date_ranges.sparkSession, *star.span)

    def build_ytd_counts(alias: str, frame_end: int) -> DataFrame:
        year_window = Window.partitionBy("year").orderBy("date_key")
        ytd_window = year_window.rowsBetween(Window.unboundedPreceding, frame_end)
        count_cols = [
            F.count_if(flag).over(ytd_window).alias(name)
            for name, flag in flags.items()
        ]
        ytd_counts = calendar.select("date_key", F.struct(*count_cols))
        return F.broadcast(ytd_counts.toDF(f"{alias}_day", alias))

    yearly_ranges = date_ranges.selectExpr(
        "*",
        "explode(sequence(order_date_key div 10000, ship_date_key div 10000)) AS year",
    ).selectExpr(
        "*",
        "int(greatest(order_date_key, year * 10000 + 101)) AS before_day",
        "int(least(ship_date_key, year * 10000 + 1231)) AS through_day",
    )
    return (
        yearly_ranges.join(build_ytd_counts("before", frame_end=-1), "before_day")
        .join(build_ytd_counts("through", frame_end=0), "through_day")
        .groupBy(*date_ranges.columns)
        .agg(
            *(
                F.expr(f"int(sum(through.{name} - before.{name})) AS {name}")
                for name in flags
            )
        )
    )


def holiday_lead_time(star: Star) -> DataFrame:
    """Aggregate lead times by the count of holidays and optional days off from order to shipment."""
    date_ranges = (
        star.fact(DELIVERIES)
        .where("lead_days >= 0")
        .groupBy("order_date_key", "ship_date_key", "lead_days")
        .agg(F.count("*").alias("orders"))
    )
    return (
        _with_days_off(date_ranges, star)
        .groupBy("holidays", "optional_days")
        .agg(
            F.sum("orders").alias("orders"),
            F.expr("sum(lead_days * orders) / sum(orders) AS mean_lead_days"),
            F.max("lead_days").alias("max_lead_days"),
        )
    )


def locality_sales_by_carrier(star: Star, sales_mart: Star | None = None) -> DataFrame:
    """Return delivery metrics per destination and carrier, with the destination's sales totals.

    Pass ``sales_mart`` if sales and deliveries are in different marts. Both facts are aggregated
    on the conformed locality dimension before the join to avoid fan-out.
    """
    locality_keys = star.surrogates(LOCALITY) or list(DESTINATION)
    delivery_totals = (
        star.fact(DELIVERIES)
        .where("carrier_id IS NOT NULL")
        .groupBy(*locality_keys, "carrier_id")
        .agg(F.count("*").alias("deliveries"), total("freight").alias("freight"))
    )
    delivery_totals = materialize(
        star.describe(delivery_totals, LOCALITY, *DESTINATION)
    )
    sales_lines = (sales_mart or star).fact(SALES, EXPORT).select(*locality_keys, "net")
    locality_totals = (
        union_by_name(
            [delivery_totals.select(*locality_keys, "deliveries"), sales_lines]
        )
        .groupBy(*locality_keys)
        .agg(
            F.sum("deliveries").alias("all_deliveries"),
            F.count("net").alias("locality_lines"),
            F.zeroifnull(F.sum("net")).cast(TOTAL_TYPE).alias("locality_revenue"),
        )
    )
    return lookup(delivery_totals, locality_totals, locality_keys).select(
        *DESTINATION,
        "carrier_id",
        "deliveries",
        "freight",
        ratio("deliveries", "all_deliveries").alias("delivery_share"),
        "locality_lines",
        "locality_revenue",
    )
