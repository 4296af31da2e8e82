"""Data quality checks on the order change log: missed changes, late arrivals and invalid sequences."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.functions.columns import first_matching_label
from chronomart.functions.fingerprint import digest_to_hex, row_fingerprint
from chronomart.functions.times import to_microseconds, micros_between
from chronomart.operators import cdc
from chronomart.operators.sequence import (
    last_non_null,
    lag_value,
    running_max,
    build_sliced_window,
)
from chronomart.plans.orders.model import (
    EXTRACT_TIME,
    FINAL_STATUSES,
    ORDER_LOG,
    filter_captured_before,
    read_log,
)
from chronomart.sources.tables import CHANGES, INITIAL_ORDERS, ORDERS, read_tables


def find_sequence_violations(
    changes: DataFrame, initial_orders: DataFrame
) -> DataFrame:
    """The changes that cannot follow the one before them, each with the first `fault_cd` that applies.

    - 'insert_on_live' and 'write_on_missing': a delete or an insert before it was lost.
    - 'update_after_final': the order was already delivered or cancelled.
    - 'delete_image_differs': the deleted row is not the one last written, so an update was lost.

    An order of the `initial` extract enters its sequence as a row without a start, which sorts first.
    """
    seed_rows = (
        initial_orders.select("order_id")
        .dropna()
        .withColumn(cdc.IS_DELETE, F.lit(False))
    )
    rows = cdc.add_change_metadata(changes, ORDER_LOG).unionByName(
        seed_rows, allowMissingColumns=True
    )
    row_image = F.struct(*ORDER_LOG.values)
    operation = F.col("operation_cd")
    windowed = build_sliced_window(
        rows, ORDER_LOG.keys, ORDER_LOG.order, distinct=True
    ).add(
        was_deleted=lag_value(cdc.IS_DELETE),
        previous=lag_value(F.when(operation.isNotNull(), row_image)),
    )
    order_exists = F.col("was_deleted").eqNullSafe(False)
    fault_code = first_matching_label(
        {
            "insert_on_live": (operation == cdc.INSERT) & order_exists,
            "write_on_missing": operation.isin(cdc.UPDATE, cdc.DELETE) & ~order_exists,
            "update_after_final": (operation == cdc.UPDATE)
            & F.col("previous.status_nm").isin(*FINAL_STATUSES),
            "delete_image_differs": (operation == cdc.DELETE)
            & (F.col("previous") != row_image),
        }
    )
    return windowed.rows.select(*ORDER_LOG.columns, fault_code.alias("fault_cd")).where(
        "fault_cd IS NOT NULL"
    )


def summarize_lateness_by_day(changes: DataFrame) -> DataFrame:
    """Count out-of-order changes and those over a day or a week late per capture date, with the maximum lag.

    Lag is the time from a change's start to its capture. A change is out of order if another change to the
    same order was captured earlier but has a later start time.
    """
    sort_columns = [
        ORDER_LOG.captured,
        cdc.START,
        ORDER_LOG.operation,
        *ORDER_LOG.values,
    ]
    windowed = build_sliced_window(
        cdc.add_change_metadata(changes, ORDER_LOG),
        ORDER_LOG.keys,
        sort_columns,
        distinct=True,
    )
    lag = F.col("lag")
    return (
        windowed.add(latest_start=running_max(cdc.START))
        .rows.withColumn("lag", micros_between(cdc.START, ORDER_LOG.captured))
        .groupBy(F.col(ORDER_LOG.captured).cast("date").alias("capture_date"))
        .agg(
            F.count("*").alias("change_count"),
            F.count_if(F.col("latest_start") > F.col(cdc.START)).alias(
                "out_of_order_count"
            ),
            F.count_if(lag > to_microseconds(timedelta(days=1))).alias(
                "over_day_count"
            ),
            F.count_if(lag > to_microseconds(timedelta(weeks=1))).alias(
                "over_week_count"
            ),
            F.max(lag).alias("max_lag_micros"),
        )
    )


def reconcile(
    initial_orders: DataFrame, changes: DataFrame, source_orders: DataFrame
) -> DataFrame:
    """Replay `changes` over `initial_orders` and return the orders that differ from `source_orders`.

    The result is empty if every change was captured. `finding_cd` indicates whether the order is missing
    from one side or present in both with different values.
    """
    finding_code = first_matching_label(
        {"only_in_source": F.isnull("before"), "only_in_replay": F.isnull("after")},
        "different",
    )
    return cdc.compare_extracts(
        cdc.apply_changes(initial_orders, changes, ORDER_LOG), source_orders, ORDER_LOG
    ).select(
        "order_id",
        finding_code.alias("finding_cd"),
        F.col("before.status_nm").alias("replay_status_nm"),
        F.col("after.status_nm").alias("source_status_nm"),
    )


def find_id_gaps(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the gaps in the order table's ID sequence, with the number of deleted IDs in each gap.

    Existing and deleted IDs are sorted together in descending order so that a window can find the next
    higher existing ID for each row. Missing IDs are never enumerated because gaps can be very large.
    """
    deleted_ids = changes.where(ORDER_LOG.is_delete).selectExpr(
        "order_id", "false AS is_present"
    )
    ids = (
        orders.selectExpr("order_id", "true AS is_present")
        .unionByName(deleted_ids)
        .where("order_id IS NOT NULL")
    )
    descending_window = build_sliced_window(
        ids, [], ["~order_id", "NOT is_present"], distinct=True
    )
    present_id = F.when(F.col("is_present"), F.col("order_id"))
    return (
        descending_window.add(upper_id=last_non_null(present_id, inclusive=False))
        .rows.where("order_id < upper_id - int(is_present)")
        .groupBy("upper_id")
        .agg(
            F.max(present_id).alias("lower_id"),
            F.expr("count_if(NOT is_present) AS logged_delete_count"),
        )
        .where("lower_id IS NOT NULL")
        .selectExpr(
            "lower_id + 1 AS gap_start_id",
            "upper_id - 1 AS gap_end_id",
            "try_subtract(upper_id - 1, lower_id) AS missing_count",
            "logged_delete_count",
        )
    )


def find_fingerprint_collisions(changes: DataFrame) -> DataFrame:
    """Return distinct changes that share a fingerprint, with a hash of the delimited fields for comparison.

    After deduplication, the rows per fingerprint are bounded by the number of ways to split its input into fields.
    """
    return (
        cdc.add_fingerprint(changes.distinct(), ORDER_LOG)
        .withColumn("collision_size", F.count("*").over(Window.partitionBy(cdc.HASH)))
        .where("collision_size > 1")
        .select(
            *ORDER_LOG.columns,
            digest_to_hex(cdc.HASH).alias(cdc.HASH),
            digest_to_hex(row_fingerprint(changes, ORDER_LOG.columns, "|")).alias(
                "separated_hash"
            ),
            "collision_size",
        )
    )


def change_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes that indicate a missed write or an invalid status transition."""
    return find_sequence_violations(
        *read_tables(spark, data_dir, CHANGES, INITIAL_ORDERS)
    )


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order changes per day, to help choose a lateness threshold for streaming."""
    return summarize_lateness_by_day(read_log(spark, data_dir))


def source_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that differ between the second extract and the change log replayed up to the extract time."""
    initial_orders, changes, source_orders = read_tables(
        spark, data_dir, INITIAL_ORDERS, CHANGES, ORDERS
    )
    return reconcile(
        initial_orders, filter_captured_before(changes, EXTRACT_TIME), source_orders
    )


def order_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps in the order ID sequence and how many of the missing IDs have a logged delete."""
    return find_id_gaps(*read_tables(spark, data_dir, ORDERS, CHANGES))


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct changes whose stored fingerprints collide."""
    return find_fingerprint_collisions(read_log(spark, data_dir))
