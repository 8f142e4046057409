from datetime import date

from pyspark.sql import functions as F

from starloom.warehouse.calendar import calendar_summary_columns, build_day_dimension
from tests.support import collect_sorted_rows


def test_calendar_matches_sql_definition(spark, empty):
    empty.check("calendar_days", build_day_dimension(spark))


def test_calendar_summary(spark):
    summary_df = build_day_dimension(spark).agg(*calendar_summary_columns())
    assert collect_sorted_rows(summary_df) == [
        (11_323, date(1996, 1, 1), date(2026, 12, 31), 281, 62)
    ]


def test_holidays_and_optional_days_are_flagged_and_named(spark):
    expected = [
        (date(2000, 4, 21), True, False, "Sexta-feira Santa (Paixão de Cristo)"),
        (date(2001, 4, 21), True, False, "Tiradentes"),
        (date(2023, 11, 20), False, False, None),
        (date(2024, 11, 20), True, False, "Consciência Negra"),
        (date(2026, 2, 17), False, True, "Carnaval (ponto facultativo)"),
        (date(2026, 6, 4), False, True, "Corpus Christi (ponto facultativo)"),
    ]
    days_df = build_day_dimension(spark).where(
        F.col("calendar_date").isin([row[0] for row in expected])
    )
    flags_df = days_df.select(
        "calendar_date", "is_holiday", "is_optional_day", "holiday_name"
    )
    assert collect_sorted_rows(flags_df) == expected
