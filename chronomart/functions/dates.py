"""Column expressions for calendar attributes of a date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronomart.functions.columns import ColumnOrName, to_column

FISCAL_START_MONTH = 4


def date_key(date_col: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def iso_weekday(date_col: ColumnOrName) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def iso_year(date_col: ColumnOrName) -> Column:
    """Return the ISO week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), date_col)


def is_weekday(date_col: ColumnOrName) -> Column:
    """Return true for Monday through Friday."""
    return F.weekday(date_col) < 5


def fiscal_year(
    date_col: ColumnOrName, start_month: int = FISCAL_START_MONTH
) -> Column:
    """Return the fiscal year, labeled by the calendar year in which it ends."""
    if not 1 <= start_month <= 12:
        raise ValueError(f"start_month must be from 1 to 12, not {start_month}")
    return F.year(F.add_months(date_col, (13 - start_month) % 12))


def month_start(date_col: ColumnOrName) -> Column:
    """Return the first day of the date's month."""
    return F.make_date(F.year(date_col), F.month(date_col), F.lit(1))


def is_on_dates(time_col: str, dates: Sequence[date]) -> Column:
    """Return whether a date or timestamp column falls on any of the given dates."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"date(`{time_col}`) IN ({date_literals})") if dates else F.lit(False)


def working_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the weekdays from `start` (exclusive) to `end` (inclusive). Return null if `end` is before `start`."""
    weeks = ((F.datediff(end, start) - F.weekday(end) + F.weekday(start)) / 7).cast(
        "int"
    )
    friday = F.lit(4)
    working_days = (
        weeks * 5 + F.least(F.weekday(end), friday) - F.least(F.weekday(start), friday)
    )
    return F.when(to_column(start) <= to_column(end), working_days)
