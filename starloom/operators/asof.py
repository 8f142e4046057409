"""As-of joins: match each date to the latest value effective on or before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.session import materialize

# Up to this many periods per key, comparing an event against all of them has negligible cost.
MAX_TRIED_PERIODS = 100


def forward_fill_daily(
    observations: DataFrame, observed_on: str, day: str
) -> DataFrame:
    """Forward-fill observations to one row per ``day``, ending on the last observation's date.

    Observation dates must be unique. The next date comes from a window partitioned by year; only
    the last observation of a year falls back to the list of each year's first date.
    """
    year = F.year(observed_on)
    first_dates = (
        observations.groupBy(year)
        .agg(F.min(observed_on).alias("first_date"))
        .agg(F.collect_list("first_date"))
    )
    with_next_date = observations.withColumns(
        {
            "_next": F.lead(observed_on).over(
                Window.partitionBy(year).orderBy(observed_on)
            ),
            "_first_dates": first_dates.scalar(),
        }
    )
    next_first_date = (
        f"array_min(filter(_first_dates, first_date -> first_date > {observed_on}))"
    )
    end_date = (
        f"coalesce(date_sub(coalesce(_next, {next_first_date}), 1), {observed_on})"
    )
    return with_next_date.selectExpr(
        f"explode(sequence({observed_on}, {end_date})) AS {day}", *observations.columns
    )


def _month_index_sql(day: str) -> str:
    return f"year({day}) * 12 + month({day})"


def _slice(day: str) -> str:
    """Return SQL for the month bucket of ``day``, clamped to the key's first and last change.

    Keys with few periods use bucket 0. Buckets never decrease with the date, so a date's bucket is
    always within its period's bucket range.
    """
    clamped_month = (
        f"least(greatest({_month_index_sql(day)}, _first_change), _last_change)"
    )
    return f"if(_last_change IS NULL, 0, {clamped_month})"


def join_validity_periods(
    events: DataFrame, periods: DataFrame, key: Sequence[str], day: str
) -> DataFrame:
    """Left-join each event to the validity period for its key that contains ``day``.

    ``valid_from`` and ``valid_to`` are inclusive, and a null ``valid_to`` is open-ended. Periods
    for the same key must not overlap.

    For a key with few periods, each event is compared against all of them. For a key that changes
    daily that would cost O(events * periods), so its periods are bucketed by month and the bucket
    is added to the join key. Either way, events are scanned once and each is compared against a
    bounded number of periods.
    """
    periods = materialize(periods.where("valid_to IS NULL OR valid_to >= valid_from"))
    high_churn_keys = (
        periods.groupBy(*key)
        .agg(
            F.count("*").alias("_periods"),
            F.expr(f"{_month_index_sql('min(valid_to)')} AS _first_change"),
            F.expr(f"{_month_index_sql('max(valid_from)')} AS _last_change"),
        )
        .where(f"_periods > {MAX_TRIED_PERIODS}")
    )
    if not high_churn_keys.isEmpty():

        def add_bucket(df: DataFrame, bucket_sql: str) -> DataFrame:
            return lookup(df, high_churn_keys, key).selectExpr(
                *df.columns, f"{bucket_sql} AS _slice"
            )

        last_bucket = _slice("coalesce(valid_to, valid_from)")
        events = add_bucket(events, _slice(day))
        periods = add_bucket(
            periods, f"explode(sequence({_slice('valid_from')}, {last_bucket}))"
        )
        key = [*key, "_slice"]
    in_period = f"{day} >= valid_from AND (valid_to IS NULL OR {day} <= valid_to)"
    return lookup(events, periods, key, where=in_period).drop(
        "valid_from", "valid_to", "_slice"
    )
