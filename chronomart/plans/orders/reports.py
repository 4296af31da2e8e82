"""Order activity reports by time interval and calendar period."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.functions import dates
from chronomart.functions.columns import all_not_null
from chronomart.functions.scaling import equal_width_bin, scale_and_round
from chronomart.functions.times import (
    to_microseconds,
    micros_between,
    time_bucket_index,
    time_bucket_start,
)
from chronomart.operators import cdc
from chronomart.operators.calendar import build_date_dimension, get_date_range
from chronomart.operators.groups import exact_median
from chronomart.operators.sequence import lead_value
from chronomart.plans.orders.model import (
    LIFECYCLE_KEY,
    ORDER_LOG,
    OTHER,
    RUN_INTERVAL,
    STATUSES,
    order_state,
    read_log,
)
from chronomart.sources.scratch import materialize
from chronomart.sources.tables import ORDERS, read_table
from chronomart.sources.warehouse import Warehouse

CALENDAR_TABLE = "dim_date"
BACKLOG_TABLE = "order_daily_backlog"


def count_changes_per_run(changes: DataFrame) -> DataFrame:
    """Count log rows by operation per ten-minute slot, zero-filling empty slots on days that have changes."""
    slots_per_day = timedelta(days=1) // RUN_INTERVAL
    slot_counts = changes.groupBy(
        time_bucket_index(ORDER_LOG.captured, RUN_INTERVAL).alias("slot")
    ).agg(*cdc.operation_counts(ORDER_LOG))
    active_days = slot_counts.selectExpr(
        f"slot - pmod(slot, {slots_per_day}) AS midnight"
    ).distinct()
    return (
        active_days.selectExpr(
            f"explode(sequence(midnight, midnight + {slots_per_day - 1})) AS slot"
        )
        .join(slot_counts, "slot", "left")
        .fillna(0)
        .select(
            time_bucket_start("slot", RUN_INTERVAL).alias("slot_start_dttm"),
            *cdc.COUNT_COLUMNS.values(),
        )
        .withColumn("any_changed", F.greatest(*cdc.COUNT_COLUMNS.values()) > 0)
    )


def compute_daily_backlog(changes: DataFrame) -> DataFrame:
    """Count non-deleted orders per state at the end of each day in the log's date range.

    Each version contributes +1 to its state on its start date and -1 on its end date. A running total of
    these deltas avoids exploding orders into one row per day.
    """
    first_day, last_day = get_date_range(changes, ORDER_LOG.captured)
    versions = (
        cdc.order_changes(changes, ORDER_LOG).add(until=lead_value(cdc.START)).rows
    )
    daily_deltas = (
        versions.where(~F.col(cdc.IS_DELETE))
        .select(
            order_state().alias("state"),
            F.expr(f"stack(2, {cdc.START}, 1, until, -1) AS (at, step)"),
        )
        .where("at IS NOT NULL")
        .groupBy(
            F.greatest(F.col("at").cast("date"), F.lit(first_day)).alias("date_actual"),
            "state",
        )
        .agg(F.sum("step").alias("step"))
    )
    running_total = F.sum("step").over(
        Window.partitionBy("state").orderBy("date_actual")
    )
    return (
        build_date_dimension(changes.sparkSession, first_day, last_day)
        .withColumn("state", F.explode(F.lit([*STATUSES, OTHER])))
        .join(daily_deltas, ["date_actual", "state"], "left")
        .select(
            "date_key",
            "state",
            "is_weekday",
            "fiscal_year",
            F.coalesce(running_total, F.lit(0)).alias("order_count"),
        )
    )


def build_fiscal_summary(changes: DataFrame) -> DataFrame:
    """Count distinct changes (total, by operation and on weekends) and distinct orders per `period_cd`.

    Periods roll up at three levels: capture month ('2023-01'), fiscal year ('FY2023') and 'all'. An order
    is counted once per period, so `order_count` is not additive across periods.
    """
    capture_date = F.col(ORDER_LOG.captured).cast("date")
    count_columns = ["change_count", *cdc.COUNT_COLUMNS.values(), "weekend_count"]
    monthly_counts = (
        changes.distinct()
        .groupBy(dates.month_start(capture_date).alias("month"), "order_id")
        .agg(
            F.count("*").alias("change_count"),
            *cdc.operation_counts(ORDER_LOG),
            F.count_if(~dates.is_weekday(capture_date)).alias("weekend_count"),
        )
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"),
        F.concat(F.lit("FY"), dates.fiscal_year("month")),
        F.lit("all"),
    )
    # Emit the grand total row even when the log is empty.
    total_placeholder = changes.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("period_cd")
    )
    return (
        monthly_counts.withColumn("period_cd", F.explode(periods))
        .unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("period_cd")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.count_distinct("order_id").alias("order_count"),
        )
        .fillna(0)
    )


def build_weekly_cohorts(changes: DataFrame) -> DataFrame:
    """Compute delivered and cancelled order counts and median hours to delivery per ISO week of creation.

    Each order lifecycle is one case. Its delivery time is that of its first 'delivered' row, and it may
    count as both delivered and cancelled. The median is exact.
    """
    cohort_keys = ["iso_year", "iso_week"]
    created_date = F.col("create_dttm").cast("date")
    cases = materialize(
        changes.where(all_not_null(LIFECYCLE_KEY))
        .groupBy(*LIFECYCLE_KEY)
        .agg(
            F.expr(
                "min(if(status_nm = 'delivered', update_dttm, NULL)) AS delivered_dttm"
            ),
            F.expr("bool_or(status_nm = 'cancellation') AS is_cancelled"),
        )
        .select(
            *LIFECYCLE_KEY,
            dates.iso_year(created_date).alias("iso_year"),
            F.weekofyear(created_date).alias("iso_week"),
            micros_between("create_dttm", "delivered_dttm").alias("lead_time"),
            "is_cancelled",
        )
    )
    cohort_counts = cases.groupBy(*cohort_keys).agg(
        F.count("*").alias("case_count"),
        F.count("lead_time").alias("delivered_count"),
        F.count_if("is_cancelled").alias("cancelled_count"),
    )
    median_hours = (F.col("median") / to_microseconds(timedelta(hours=1))).alias(
        "median_delivery_hours"
    )
    return cohort_counts.join(
        exact_median(cases, cohort_keys, "lead_time", LIFECYCLE_KEY).select(
            *cohort_keys, median_hours
        ),
        cohort_keys,
        "left",
    )


def compute_delivery_lead_times(changes: DataFrame) -> DataFrame:
    """Compute calendar days and working days from creation to first delivery for each delivered order.

    The creation date is excluded. Both values are null if the delivery date precedes it.
    """
    created_date = F.col("create_dttm").cast("date")
    delivered_date = F.col("delivered_dttm").cast("date")
    return (
        changes.where(
            (F.col("status_nm") == "delivered")
            & all_not_null([*LIFECYCLE_KEY, "update_dttm"])
        )
        .groupBy(*LIFECYCLE_KEY)
        .agg(F.min("update_dttm").alias("delivered_dttm"))
        .withColumns(
            {
                "calendar_days": F.when(
                    created_date <= delivered_date,
                    F.datediff(delivered_date, created_date),
                ),
                "working_days": dates.working_days_between(
                    created_date, delivered_date
                ),
                "fiscal_year": dates.fiscal_year(delivered_date),
            }
        )
    )


def assign_age_bands(orders: DataFrame, num_bands: int = 5) -> DataFrame:
    """Bin each order's creation time into equal-width bands, and min-max scale it to an integer from 0 to 10."""
    min_create_time = orders.agg(F.min("create_dttm")).scalar()
    span = F.greatest(
        micros_between(min_create_time, orders.agg(F.max("create_dttm")).scalar()),
        F.lit(1),
    )
    with_offsets = orders.withColumns(
        {"offset": micros_between(min_create_time, "create_dttm"), "span": span}
    )
    return with_offsets.select(
        *LIFECYCLE_KEY,
        equal_width_bin(F.col("offset"), F.col("span"), num_bands).alias("band_no"),
        scale_and_round(F.col("offset"), F.col("span"), 10).alias("tenth_no"),
    )


def build_calendar_activity(calendar: DataFrame, changes: DataFrame) -> DataFrame:
    """Left join the date dimension to log row counts by capture date and operation, zero-filling empty days."""
    capture_date = F.col(ORDER_LOG.captured).cast("date").alias("date_actual")
    daily_counts = changes.groupBy(capture_date).agg(*cdc.operation_counts(ORDER_LOG))
    return (
        calendar.join(daily_counts, "date_actual", "left")
        .select(*calendar.columns, *daily_counts.columns[1:])
        .fillna(0)
    )


def change_counts_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows inserted, updated and deleted in each ten-minute run."""
    return count_changes_per_run(read_log(spark, data_dir))


def order_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the daily snapshot of order counts per state."""
    return Warehouse.scratch(spark).publish(
        BACKLOG_TABLE, compute_daily_backlog(read_log(spark, data_dir))
    )


def order_fiscal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order activity by month and by April-to-March fiscal year, with a grand total."""
    return build_fiscal_summary(read_log(spark, data_dir))


def order_weekly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order outcomes by ISO week of creation."""
    return build_weekly_cohorts(read_log(spark, data_dir))


def order_delivery_working_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered order's lead time in calendar days and working days."""
    return compute_delivery_lead_times(read_log(spark, data_dir))


def order_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's creation time binned into five equal-width bands and scaled from 0 to 10."""
    return assign_age_bands(read_table(spark, data_dir, ORDERS))


def order_calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the date dimension for the log's date range and return it with daily change counts."""
    changes = read_log(spark, data_dir)
    calendar = build_date_dimension(spark, *get_date_range(changes, ORDER_LOG.captured))
    return build_calendar_activity(
        Warehouse.scratch(spark).publish(CALENDAR_TABLE, calendar), changes
    )
