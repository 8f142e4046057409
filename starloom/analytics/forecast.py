"""Retail revenue forecasting with linear regression."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.analytics.sales import daily_retail_revenue
from starloom.functions.dates import from_date_key, month_key
from starloom.functions.money import TOTAL_TYPE, total
from starloom.operators.frames import create_literal_df
from starloom.operators.regression import fit_linear_regression, predict
from starloom.session import materialize
from starloom.sources.schemas import RETAIL
from starloom.warehouse.calendar import FIRST_DAY, build_day_dimension
from starloom.warehouse.model import SALES
from starloom.warehouse.star import Star

DECEMBER = 12
MONTHLY_FEATURES = ("t", "december")
MIN_MONTHS = 3

HOLDOUT_DAYS = 28
MIN_DAYS = 84


def _fit_and_forecast_monthly(star: Star, by: Sequence[str], horizon: int) -> DataFrame:
    """Fit a linear trend and December effect per ``by`` group and forecast ``horizon`` months.

    The time index covers only months with sales. The calendar spans at most 372 months, so
    they are safe to collect to the driver.
    """
    revenue = materialize(
        star.fact(SALES, RETAIL)
        .groupBy(*by, month_key("sale_date_key").alias("month_key"))
        .agg(total("net").alias("revenue"))
    )
    months = sorted(
        row.month_key for row in revenue.select("month_key").distinct().collect()
    )
    design_matrix = create_literal_df(
        revenue.sparkSession,
        [(month, t, int(month % 100 == DECEMBER)) for t, month in enumerate(months)],
        "month_key int, t int, december int",
    )
    models = fit_linear_regression(
        revenue,
        F.broadcast(design_matrix),
        "month_key",
        MONTHLY_FEATURES,
        "revenue",
        by,
    )

    last_year, last_month = divmod(months[-1], 100) if months else (FIRST_DAY.year, 1)
    forecast_date_sql = (
        f"add_months(make_date({last_year}, {last_month}, 1), months_ahead)"
    )
    return (
        models.where(F.lit(len(months) >= MIN_MONTHS))
        .selectExpr("*", f"explode(sequence(1, {horizon})) AS months_ahead")
        .selectExpr(
            "*",
            f"{len(months) - 1} + months_ahead AS t",
            f"int(month({forecast_date_sql}) = {DECEMBER}) AS december",
            f"date_format({forecast_date_sql}, 'yyyy-MM') AS period",
        )
        .select(
            *by,
            "months_ahead",
            "period",
            predict(MONTHLY_FEATURES).alias("forecast"),
            F.col("slope_t").alias("trend"),
            F.col("slope_december").alias("december_effect"),
            "r2",
        )
    )


def monthly_forecast(star: Star, horizon: int = 3) -> DataFrame:
    """Forecast total monthly retail revenue, including model coefficients and R-squared."""
    return _fit_and_forecast_monthly(star, [], horizon).withColumn(
        "forecast", F.round("forecast", 2)
    )


def product_forecast(star: Star, horizon: int = 3) -> DataFrame:
    """Forecast monthly revenue per retail product. The results sum to the total forecast."""
    return _fit_and_forecast_monthly(star, ["product_id"], horizon).drop("r2")


def daily_forecast(star: Star) -> DataFrame:
    """Return actual and forecast daily revenue, using the last four weeks as a holdout set.

    The linear model uses the day index and indicators for weekday, December, holidays and
    optional days off. Days without sales count as 0. The result is empty if the series is
    shorter than twelve weeks.
    """
    revenue = materialize(
        daily_retail_revenue(star).select(
            from_date_key("sale_date_key").alias("sale_date"), "revenue"
        )
    )
    date_range = revenue.agg(F.min("sale_date"), F.max("sale_date")).first()
    start_date, end_date = (day or FIRST_DAY for day in date_range)
    features = {
        "t": f"datediff(calendar_date, DATE '{start_date}')",
        **{f"weekday_{weekday}": f"weekday = {weekday}" for weekday in range(2, 8)},
        "december": f"month = {DECEMBER}",
        "holiday": "is_holiday",
        "optional_day": "is_optional_day",
    }
    design_matrix = build_day_dimension(
        revenue.sparkSession, start_date, end_date
    ).selectExpr(
        "calendar_date AS sale_date",
        *(f"int({expr}) AS {name}" for name, expr in features.items()),
    )
    is_holdout = F.expr(f"sale_date > DATE '{end_date - timedelta(days=HOLDOUT_DAYS)}'")
    # The design matrix and revenue have at most one row per day, so both are safe to broadcast.
    training_matrix = F.broadcast(design_matrix.where(~is_holdout))
    model = fit_linear_regression(
        revenue, training_matrix, "sale_date", list(features), "revenue"
    )
    return (
        design_matrix.where(
            is_holdout & F.lit((end_date - start_date).days + 1 >= MIN_DAYS)
        )
        .join(F.broadcast(revenue), "sale_date", "left")
        .withColumn("model", model.select(F.struct("*")).scalar())
        .select("*", "model.*")
        .select(
            "sale_date",
            F.zeroifnull("revenue").cast(TOTAL_TYPE).alias("actual"),
            predict(list(features)).alias("forecast"),
        )
    )
