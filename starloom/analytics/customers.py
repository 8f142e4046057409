"""Customer analytics: customer types, reach and RFM segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import from_date_key, month_key, month_label
from starloom.functions.money import ratio, rounded_quotient, total
from starloom.operators.clustering import fit_k_means
from starloom.operators.ranking import with_share
from starloom.session import materialize
from starloom.sources.schemas import RETAIL
from starloom.warehouse.dimensions import COMPANY, PRIVATE_PERSON
from starloom.warehouse.model import CUSTOMER, PRODUCT, SALES
from starloom.warehouse.star import Star

# Labels for individual and company customers.
PRIVATE_LABEL = "PF"
COMPANY_LABEL = "PJ"

# Segment labels, from the highest mean customer value to the lowest.
SEGMENTS = ("A - alto valor", "B - intermediario", "C - baixo valor")
SEGMENTATION_FEATURES = ("recency_days", "orders", "total_value")

# Sketches with 2^14 buckets have a standard error of 0.8% and take at most 16 KB.
HLL_LG_CONFIG_K = 14
ALL_PERIODS = "ALL"


def customer_type_mix(star: Star) -> DataFrame:
    """Return customer count, orders and revenue by origin and customer type.

    Customers are either individuals or companies. Export customers count as companies.
    """
    customer_totals = (
        star.fact(SALES)
        .groupBy(*CUSTOMER.natural, *star.surrogates(CUSTOMER))
        .agg(
            F.count_distinct("order_id").alias("orders"), total("net").alias("revenue")
        )
    )
    is_private = F.col("person_type") == PRIVATE_PERSON
    customer_type = F.when(is_private, PRIVATE_LABEL).otherwise(COMPANY_LABEL)
    type_totals = (
        star.describe(customer_totals, CUSTOMER, "person_type")
        .groupBy("origin", customer_type.alias("customer_type"))
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.sum("orders").alias("orders"),
            total("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_order", ratio("revenue", "orders"))
    )
    return with_share(materialize(type_totals), "revenue", "revenue_share")


def customer_reach(star: Star) -> DataFrame:
    """Estimate distinct customers and orders per category, by month and over all time.

    Sales lines are scanned once to build monthly HyperLogLog sketches, which are then merged
    to produce the all-time rows.
    """
    sales_lines = star.describe(star.fact(SALES), PRODUCT, "category")
    sketches = sales_lines.groupBy(
        "origin", "category", month_key("sale_date_key").alias("month_key")
    ).agg(
        F.count("*").alias("sale_lines"),
        F.hll_sketch_agg("customer_id", HLL_LG_CONFIG_K).alias("customers"),
        F.hll_sketch_agg("order_id", HLL_LG_CONFIG_K).alias("orders"),
    )
    periods = F.array(month_label("month_key"), F.lit(ALL_PERIODS))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("origin", "category", "period")
        .agg(
            F.sum("sale_lines").alias("sale_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders"),
        )
    )


def customer_rfm(star: Star) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per retail customer.

    Recency is relative to the latest sale in the data, not today, so results are reproducible.
    """
    purchase_stats = (
        star.fact(SALES, RETAIL)
        .groupBy("customer_id")
        .agg(
            F.max("sale_date_key").alias("last_sale"),
            F.count_distinct("order_id").alias("orders"),
            total("net").alias("total_value"),
        )
    )
    customer_dim = star.current(CUSTOMER, RETAIL).selectExpr(
        "customer_id",
        "customer_name",
        f"if(person_type = {COMPANY}, '{COMPANY_LABEL}', '{PRIVATE_LABEL}') AS customer_type",
    )
    customers = materialize(
        purchase_stats.join(customer_dim, "customer_id").withColumn(
            "last_purchase", from_date_key("last_sale")
        )
    )
    reference_date = F.lit(customers.agg(F.max("last_purchase")).first()[0]).cast(
        "date"
    )
    return customers.select(
        *customer_dim.columns,
        "last_purchase",
        F.datediff(reference_date, "last_purchase").alias("recency_days"),
        "orders",
        "total_value",
    )


def with_segments(rfm: DataFrame, starts: int = 10, seed: int = 42) -> DataFrame:
    """Add each customer's k-means ``segment``, labelled by descending mean value."""
    model = fit_k_means(rfm, SEGMENTATION_FEATURES, len(SEGMENTS), starts, seed)
    ranked_clusters = sorted(
        model.means, key=lambda cluster: -model.means[cluster]["total_value"]
    )
    labels = [
        F.lit(SEGMENTS[ranked_clusters.index(cluster)])
        for cluster in sorted(model.means)
    ]
    return rfm.withColumn(
        "segment", F.get(F.array(*labels), model.cluster).cast("string")
    )


def customer_segments(star: Star) -> DataFrame:
    """Return the RFM features and value segment of each retail customer with a purchase."""
    return with_segments(customer_rfm(star).drop("last_purchase"))


def summarise_segments(segments: DataFrame) -> DataFrame:
    """Return each segment's customer count and feature means, rounded to one decimal place."""
    aliases = ("mean_recency_days", "mean_orders", "mean_value")
    mean_aggs = [
        rounded_quotient(F.sum(feature), F.count("*"), 24, 1)
        .cast("double")
        .alias(alias)
        for feature, alias in zip(SEGMENTATION_FEATURES, aliases, strict=True)
    ]
    return segments.groupBy("segment").agg(F.count("*").alias("customers"), *mean_aggs)


def segment_summary(star: Star) -> DataFrame:
    """Segment retail customers and return summary statistics per segment."""
    return summarise_segments(customer_segments(star))
