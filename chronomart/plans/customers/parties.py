"""Party and party type history queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.dates import month_start
from chronomart.operators.calendar import build_date_series
from chronomart.operators.periods import (
    RESULT_PERIOD,
    summarize_coverage,
    join_overlapping_periods,
    merge_periods,
)
from chronomart.plans.customers import model
from chronomart.plans.customers.model import EFFECTIVE_PERIOD, LOAD_DATE, PARTY_KEY
from chronomart.sources.tables import PARTIES, PARTY_TYPES, read_table, read_tables
from chronomart.sources.warehouse import Warehouse

INDIVIDUALS_TABLE = "active_individuals"

# Date range of the month-end counts query.
FIRST_MONTH_END = date(2012, 1, 31)
LAST_MONTH_END = date(2023, 6, 30)


def rebuild_individuals(
    warehouse: Warehouse,
    parties: DataFrame,
    party_types: DataFrame,
    load_date: date | None = None,
) -> DataFrame:
    """Overwrite the table of master parties that are individuals on `load_date` (default: today)."""
    return warehouse.publish(
        INDIVIDUALS_TABLE,
        model.active_individuals(parties, party_types, load_date or date.today()),
    )


def build_type_timeline(parties: DataFrame, party_types: DataFrame) -> DataFrame:
    """Return each party's type history, with one row per overlapping pair of party and type versions."""
    return join_overlapping_periods(
        parties, party_types, ["counterparty_type_cd"], EFFECTIVE_PERIOD
    ).select(
        PARTY_KEY,
        "src_cd",
        "counterparty_type_cd",
        "counterparty_type_desc",
        RESULT_PERIOD.start,
        RESULT_PERIOD.end,
    )


def count_individuals_by_month_end(
    parties: DataFrame, party_types: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count individuals at each month end in a date range, with entries and exits since the previous month end.

    Each party's versions are merged into whole-month periods and identical periods are pre-aggregated, which
    avoids exploding to one row per party per month.
    """
    timeline = build_type_timeline(
        model.filter_master_parties(parties), model.filter_individual_types(party_types)
    )
    month_periods = timeline.where(f"{PARTY_KEY} IS NOT NULL").select(
        PARTY_KEY,
        month_start(
            F.greatest(RESULT_PERIOD.start, F.add_months(F.lit(start_date), -1))
        ).alias(RESULT_PERIOD.start),
        (month_start(F.least(RESULT_PERIOD.end, F.lit(end_date)) + 1) - 1).alias(
            RESULT_PERIOD.end
        ),
    )
    period_counts = (
        merge_periods(month_periods, [PARTY_KEY], RESULT_PERIOD)
        .groupBy(RESULT_PERIOD.start, RESULT_PERIOD.end)
        .agg(F.count("*").alias("n"))
    )
    monthly_counts = (
        period_counts.withColumn(
            "month",
            F.expr("explode(sequence(from_date, to_date + 1, INTERVAL 1 MONTH))"),
        )
        .groupBy(F.last_day("month").alias("month_end_date"))
        .agg(
            F.expr("sum(if(month <= to_date, n, 0)) AS individual_count"),
            F.expr("sum(if(month = from_date, n, 0)) AS entered_count"),
            F.expr("sum(if(month > to_date, n, 0)) AS left_count"),
        )
    )
    dates = build_date_series(parties.sparkSession, start_date, end_date).toDF(
        "month_end_date"
    )
    return (
        dates.where("month_end_date = last_day(month_end_date)")
        .join(monthly_counts, "month_end_date", "left")
        .fillna(0)
    )


def active_individuals_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the table of master parties that are individuals on the load date."""
    return rebuild_individuals(
        Warehouse.scratch(spark),
        *read_tables(spark, data_dir, PARTIES, PARTY_TYPES),
        LOAD_DATE,
    )


def counterparty_type_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each party version to the overlapping versions of its type."""
    return build_type_timeline(*read_tables(spark, data_dir, PARTIES, PARTY_TYPES))


def individuals_month_end_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count individual customers at each month end, with entries and exits."""
    return count_individuals_by_month_end(
        *read_tables(spark, data_dir, PARTIES, PARTY_TYPES),
        FIRST_MONTH_END,
        LAST_MONTH_END,
    )


def counterparty_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parties whose versions have overlaps, gaps or invalid periods, which duplicate or drop mart rows."""
    parties = read_table(spark, data_dir, PARTIES).where(f"{PARTY_KEY} IS NOT NULL")
    return summarize_coverage(parties, [PARTY_KEY], EFFECTIVE_PERIOD).where(
        "invalid_count + overlap_days + gap_days > 0"
    )
