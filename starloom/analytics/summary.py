"""Summary KPIs across data marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.analytics.logistics import mean_freight, mean_lead_days
from starloom.functions.money import total
from starloom.operators.frames import union_by_name
from starloom.warehouse.model import DELIVERIES, SALES
from starloom.warehouse.star import Star


def executive_summary(star: Star, logistics_mart: Star | None = None) -> DataFrame:
    """Return sales line count, revenue, mean lead time and mean freight in a single row.

    Pass ``logistics_mart`` if deliveries and sales are in different marts.
    """
    sales_lines = star.fact(SALES).select("net")
    deliveries = (
        (logistics_mart or star).fact(DELIVERIES).select("lead_days", "freight")
    )
    return union_by_name([sales_lines, deliveries]).agg(
        F.count("net").alias("sale_lines"),
        total("net").alias("revenue"),
        mean_lead_days(F.sum("lead_days"), F.count("lead_days")),
        mean_freight(F.sum("freight"), F.count("freight")),
    )
