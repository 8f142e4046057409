"""Column expressions for date keys, month labels and movable holidays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def date_key(date_col: str) -> Column:
    """Convert a date column to a YYYYMMDD integer key, preserving nulls."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def from_date_key(key_col: str) -> Column:
    """Convert a YYYYMMDD key column to a date, preserving nulls."""
    return F.expr(
        f"make_date({key_col} div 10000, {key_col} div 100 % 100, {key_col} % 100)"
    )


def month_key(key_col: str) -> Column:
    """Convert a YYYYMMDD key column to YYYYMM, which is cheaper to group by than a label."""
    return F.expr(f"int({key_col} div 100)")


def month_label(key_col: str) -> Column:
    """Format a YYYYMM key column as 'YYYY-MM', preserving nulls."""
    return F.expr(
        f"lpad({key_col} div 100, 4, '0') || '-' || lpad({key_col} % 100, 2, '0')"
    )


def days_between_keys(start_col: str, end_col: str) -> Column:
    """Return the days between two YYYYMMDD columns, negative if ``end_col`` is earlier."""
    return F.datediff(from_date_key(end_col), from_date_key(start_col))


def strict_date(text: Column) -> Column:
    """Parse ``text`` as a date; return null unless it is a valid date in exact YYYY-MM-DD form."""
    return F.when(text.rlike(rf"\A{ISO_DATE}\z"), text.try_cast("date"))


def easter_sunday(year: Column) -> Column:
    """Compute Gregorian Easter, the first Sunday after the paschal full moon.

    The full moon is derived from the epact, as in Knuth, The Art of Computer Programming, 1.3.2.
    """
    golden_number = year % 19 + 1
    century = F.floor(year / 100) + 1
    dropped_leap_days = F.floor(century * 3 / 4) - 12
    lunar_correction = F.floor((century * 8 + 5) / 25) - 5
    epact = F.pmod(golden_number * 11 + 20 + lunar_correction - dropped_leap_days, 30)
    needs_adjustment = (epact == 24) | ((epact == 25) & (golden_number > 11))
    days_after_equinox = F.pmod(23 - epact, 30) - needs_adjustment.cast("int")
    full_moon = F.date_add(
        F.make_date(year, F.lit(3), F.lit(21)), days_after_equinox.cast("int")
    )
    return F.next_day(full_moon, "Sunday")
