"""Entry points that run the analytics queries directly on a directory of source tables.

To query a stored warehouse or mart, call the underlying function with a ``StoredStar``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.analytics import (
    customers,
    forecast,
    logistics,
    sales,
    summary,
    supply,
    versions,
)
from starloom.warehouse.derived import derive_star


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue in BRL and units sold per origin and month."""
    return sales.monthly_revenue(derive_star(spark, source_dir))


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 products by net revenue."""
    return sales.top_products_by_revenue(derive_star(spark, source_dir))


def top_products_by_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 5 products by units sold."""
    return sales.top_products_by_units(derive_star(spark, source_dir))


def volume_vs_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank sold products by units and by revenue to identify high-volume, low-revenue products."""
    return sales.volume_vs_revenue_rank(derive_star(spark, source_dir))


def discount_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gross, discount and net totals and the effective discount rate per category."""
    return sales.discount_cost(derive_star(spark, source_dir))


def weekday_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return mean retail revenue per selling day for each weekday."""
    return sales.weekday_seasonality(derive_star(spark, source_dir))


def day_type_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return mean retail revenue per selling day on holidays, optional days off and regular days."""
    return sales.day_type_seasonality(derive_star(spark, source_dir))


def sales_by_calendar_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate monthly sales by holiday and weekend flags."""
    return sales.sales_by_calendar_flags(derive_star(spark, source_dir))


def time_to_invoice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return invoicing lag in days and revenue by sale month and invoice month."""
    return sales.time_to_invoice(derive_star(spark, source_dir))


def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 15 Brazilian states by revenue across both source systems."""
    return sales.revenue_by_state(derive_star(spark, source_dir))


def sales_per_inhabitant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue per capita for each municipality."""
    return sales.sales_per_inhabitant(derive_star(spark, source_dir))


def seller_region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank sellers by revenue within each destination region."""
    return sales.seller_region_revenue(derive_star(spark, source_dir))


def seller_team_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up export revenue through the seller reporting hierarchy."""
    return sales.seller_team_revenue(derive_star(spark, source_dir))


def customer_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare individuals and companies by customer count, orders and revenue."""
    return customers.customer_type_mix(derive_star(spark, source_dir))


def approx_customer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct customers and orders per category, by month and over all time."""
    return customers.customer_reach(derive_star(spark, source_dir))


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value for each retail customer with a purchase."""
    return customers.customer_rfm(derive_star(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster retail customers into three value segments."""
    return customers.customer_segments(derive_star(spark, source_dir))


def segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer count and mean recency, orders and value per segment."""
    return customers.segment_summary(derive_star(spark, source_dir))


def product_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare mean unit cost with mean selling price per retail product."""
    return supply.product_margin(derive_star(spark, source_dir))


def cheapest_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the supplier with the lowest mean unit cost for each product."""
    return supply.cheapest_supplier(derive_star(spark, source_dir))


def supplier_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each supplier's order-to-receipt lead times and slower-than-average purchase count."""
    return supply.supplier_lead_time(derive_star(spark, source_dir))


def purchases_around_price_rise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the days since the last and until the next list price increase per purchase line."""
    return supply.purchases_around_price_rise(derive_star(spark, source_dir))


def carrier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order count, mean lead time and freight per carrier."""
    return logistics.carrier_performance(derive_star(spark, source_dir))


def approx_delivery_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate p50 and p95 lead time and freight per carrier."""
    return logistics.delivery_quantiles(derive_star(spark, source_dir))


def freight_vs_item_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure the relationship between freight per order and item count."""
    return logistics.freight_vs_item_count(derive_star(spark, source_dir))


def destination_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank destinations by share of orders and by lead time."""
    return logistics.destination_concentration(derive_star(spark, source_dir))


def holiday_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate lead times by the number of days off between order and shipment."""
    return logistics.holiday_lead_time(derive_star(spark, source_dir))


def locality_sales_by_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivery metrics per destination and carrier, with the destination's sales totals."""
    return logistics.locality_sales_by_carrier(derive_star(spark, source_dir))


def sales_by_product_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by the product version and list price in effect at the time of sale."""
    return versions.sales_by_product_version(derive_star(spark, source_dir))


def sales_by_income_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate retail sales by the customer's income band at sale time and current income band."""
    return versions.sales_by_income_band(derive_star(spark, source_dir))


def mart_history_retained(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product and customer versions a sales mart must retain, including expired ones."""
    return versions.versions_in_use(derive_star(spark, source_dir))


def monthly_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast retail revenue for the next three months using a trend and a December effect."""
    return forecast.monthly_forecast(derive_star(spark, source_dir))


def product_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast revenue per retail product for the next three months."""
    return forecast.product_forecast(derive_star(spark, source_dir))


def daily_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest a seasonal daily revenue model on the last four weeks."""
    return forecast.daily_forecast(derive_star(spark, source_dir))


def executive_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales and logistics KPIs in a single row."""
    return summary.executive_summary(derive_star(spark, source_dir))
