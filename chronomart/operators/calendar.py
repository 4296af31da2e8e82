"""The date dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions import dates

# Default range of the date dimension.
FIRST_DAY = date(2000, 1, 1)
LAST_DAY = date(2100, 12, 31)


def build_date_series(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one `date_actual` row per day from `start_date` to `end_date`, inclusive."""
    days = spark.range(max((end_date - start_date).days + 1, 0))
    return days.select(
        F.date_add(F.lit(start_date.isoformat()), F.col("id").cast("int")).alias(
            "date_actual"
        )
    )


def build_date_dimension(
    spark: SparkSession,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
    fiscal_start_month: int = dates.FISCAL_START_MONTH,
) -> DataFrame:
    """Return one row of calendar attributes per day.

    `week` is the ISO week while `year` is the calendar year, and weekends are the only holidays.
    """
    day = F.col("date_actual")
    return build_date_series(spark, start_date, end_date).select(
        dates.date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.weekofyear(day).alias("week"),
        F.dayofmonth(day).alias("day_of_month"),
        dates.iso_weekday(day).alias("day_of_week"),
        dates.is_weekday(day).alias("is_weekday"),
        (~dates.is_weekday(day)).alias("is_holiday"),
        dates.fiscal_year(day, fiscal_start_month).alias("fiscal_year"),
    )


def get_date_range(df: DataFrame, time_col: str) -> tuple[date, date]:
    """Return the min and max date in a column, or a reversed (empty) range if it has no dates."""
    min_date, max_date = df.agg(
        F.min(time_col).cast("date"), F.max(time_col).cast("date")
    ).first()
    return (min_date, max_date) if min_date else (LAST_DAY, FIRST_DAY)
