"""The day dimension, with Brazil's national holidays and optional days off."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, easter_sunday

# Default calendar date range; a load can override it.
FIRST_DAY = date(1996, 1, 1)
LAST_DAY = date(2026, 12, 31)

# Portuguese month and weekday names. Weekdays start on Sunday.
MONTH_NAMES = (
    "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro"
).split()
WEEKDAY_NAMES = (
    "domingo segunda-feira terça-feira quarta-feira quinta-feira sexta-feira sábado"
).split()


class FixedHoliday(NamedTuple):
    month: int
    day: int
    name: str
    since: int = 1


# National holidays on a fixed date.
FIXED_HOLIDAYS = (
    FixedHoliday(1, 1, "Confraternização Universal"),
    FixedHoliday(4, 21, "Tiradentes"),
    FixedHoliday(5, 1, "Dia do Trabalho"),
    FixedHoliday(9, 7, "Independência do Brasil"),
    FixedHoliday(10, 12, "Nossa Senhora Aparecida"),
    FixedHoliday(11, 2, "Finados"),
    FixedHoliday(11, 15, "Proclamação da República"),
    FixedHoliday(11, 20, "Consciência Negra", since=2024),
    FixedHoliday(12, 25, "Natal"),
)
# Movable holidays and optional days off, keyed by day offset from Easter Sunday.
MOVABLE_HOLIDAYS = {-2: "Sexta-feira Santa (Paixão de Cristo)"}
OPTIONAL_DAYS = {
    -47: "Carnaval (ponto facultativo)",
    60: "Corpus Christi (ponto facultativo)",
}


def in_calendar(date_expr: str, start: date = FIRST_DAY, end: date = LAST_DAY) -> str:
    """Return a SQL predicate testing that a date is in the calendar range (null for null dates)."""
    return f"({date_expr} >= DATE '{start}' AND {date_expr} <= DATE '{end}')"


def _name_at_position_sql(names: Sequence[str], position: str) -> str:
    return f"elt({position}, {', '.join(map(repr, names))})"


def _movable_holiday_sql(holidays: Mapping[int, str]) -> str:
    cases = " ".join(
        f"WHEN {offset} THEN {name!r}" for offset, name in holidays.items()
    )
    return f"CASE days_after_easter {cases} END"


def _fixed_holiday_sql() -> str:
    cases = " ".join(
        f"WHEN month = {month} AND day = {day} AND year >= {start_year} THEN {name!r}"
        for month, day, name, start_year in FIXED_HOLIDAYS
    )
    return f"CASE {cases} END"


def build_day_dimension(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build the day dimension with one row per date, keyed by YYYYMMDD.

    Optional days off are named but not flagged as holidays. If a movable and a fixed holiday
    fall on the same date, the movable holiday's name takes precedence.
    """
    if start > end:
        raise ValueError(f"the calendar cannot begin on {start} and end on {end}")
    days_df = (
        spark.range((end - start).days + 1, numPartitions=1)
        .selectExpr(f"date_add(DATE '{start}', int(id)) AS calendar_date")
        .selectExpr(
            "calendar_date",
            *(
                f"{part}(calendar_date) AS {part}"
                for part in ("year", "quarter", "month", "day")
            ),
            "dayofweek(calendar_date) AS weekday",
        )
        .withColumns(
            {
                "date_key": date_key("calendar_date"),
                "days_after_easter": F.datediff(
                    "calendar_date", easter_sunday(F.col("year"))
                ),
            }
        )
        .selectExpr(
            "*",
            f"coalesce({_movable_holiday_sql(MOVABLE_HOLIDAYS)}, {_fixed_holiday_sql()}) AS holiday",
            f"{_movable_holiday_sql(OPTIONAL_DAYS)} AS optional_day",
        )
    )
    return days_df.selectExpr(
        "date_key",
        "calendar_date",
        "year",
        "int(ceil(quarter / 2)) AS semester",
        "quarter",
        "month",
        f"{_name_at_position_sql(MONTH_NAMES, 'month')} AS month_name",
        "day",
        "weekday",
        f"{_name_at_position_sql(WEEKDAY_NAMES, 'weekday')} AS weekday_name",
        "weekday IN (1, 7) AS is_weekend",
        "holiday IS NOT NULL AS is_holiday",
        "optional_day IS NOT NULL AS is_optional_day",
        "coalesce(optional_day, holiday) AS holiday_name",
    )


def calendar_summary_columns() -> list[Column]:
    """Return aggregates for the date range and the counts of days, holidays and optional days."""
    return [
        F.count("*").alias("days"),
        F.min("calendar_date").alias("first_day"),
        F.max("calendar_date").alias("last_day"),
        F.count_if("is_holiday").alias("holidays"),
        F.count_if("is_optional_day").alias("optional_days"),
    ]
