"""CDC operations on the order table and its change log: snapshot diffs, merges, compaction and extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.dates import is_on_dates
from chronomart.functions.fingerprint import is_sampled
from chronomart.functions.times import timestamp_literal
from chronomart.operators import cdc
from chronomart.operators.groups import get_latest_with_ties
from chronomart.operators.joins import semi_join, profile_hot_keys
from chronomart.operators.mutations import WAS_UPDATED, update_from
from chronomart.plans.orders.edits import warehouse_with_orders
from chronomart.plans.orders.model import (
    EXTRACT_TIME,
    LIFECYCLE_KEY,
    ORDER_LOG,
    read_log,
)
from chronomart.sources.scratch import materialize
from chronomart.sources.tables import (
    CHANGES,
    INITIAL_ORDERS,
    ORDERS,
    REQUESTS,
    read_table,
    read_tables,
)
from chronomart.sources.warehouse import Warehouse

NET_CHANGES_TABLE = "daily_net_changes"
SAMPLE_TABLE = "sampled_order_changes"

SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 42


def append_snapshot_diff(
    warehouse: Warehouse, before: DataFrame, after: DataFrame, captured_at: datetime
) -> int:
    """Append the diff of two extracts to the change log, skipping logged changes. Return the appended row count."""
    with warehouse.transaction() as txn:
        changes = cdc.diff_extracts(before, after, ORDER_LOG, captured_at)
        if txn.has(CHANGES):
            changes = cdc.unseen(
                changes,
                txn.read(CHANGES).where(
                    F.col(ORDER_LOG.captured) == timestamp_literal(captured_at)
                ),
            )
        return txn.append(CHANGES, changes)


def merge_into_orders(warehouse: Warehouse, changes: DataFrame) -> int:
    """Merge the changes into the stored order table and return its new row count."""
    with warehouse.transaction() as txn:
        return txn.reload(
            ORDERS, cdc.apply_changes(txn.read(ORDERS), changes, ORDER_LOG)
        )


def refresh_orders(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Apply each stored order's latest logged update if it is newer, without inserting or deleting rows.

    The join key is the order ID plus creation time, so orders that reuse an ID are kept separate. Returns
    the table with a `was_updated` column.
    """
    latest_updates = (
        changes.where(F.col("operation_cd") == cdc.UPDATE)
        .groupBy(*LIFECYCLE_KEY)
        .agg(
            F.max(F.struct("update_dttm", "updated_dttm", "status_nm")).alias("newest")
        )
    )
    assignments = {
        name: F.col(f"newest.{name}") for name in ("status_nm", "update_dttm")
    }
    with warehouse.transaction() as txn:
        is_newer = F.expr("newest.update_dttm > update_dttm")
        refreshed = materialize(
            update_from(
                txn.read(ORDERS), latest_updates, LIFECYCLE_KEY, is_newer, assignments
            )
        )
        txn.reload(ORDERS, refreshed.drop(WAS_UPDATED))
    return refreshed


def write_net_changes(
    warehouse: Warehouse, changes: DataFrame, days: Sequence[date] | None = None
) -> int:
    """Write one net change per order and day, partitioned by day. If `days` is set, overwrite only those days."""
    capture_date = F.col(ORDER_LOG.captured).cast("date").alias("capture_date")
    if days is not None:
        changes = changes.where(is_on_dates(ORDER_LOG.captured, days))
    net_changes = cdc.net_changes(changes, ORDER_LOG, capture_date)
    with warehouse.transaction() as txn:
        if days is None or not txn.has(NET_CHANGES_TABLE):
            return txn.replace(
                NET_CHANGES_TABLE, net_changes, partition_by="capture_date"
            )
        return txn.rewrite(
            NET_CHANGES_TABLE, {day.isoformat() for day in days}, net_changes
        )


def write_sample(
    warehouse: Warehouse,
    changes: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Write all changes for a deterministic sample of orders."""
    sampled_changes = changes.where(
        F.col("order_id").isNotNull() & is_sampled(ORDER_LOG.keys, fraction, seed)
    )
    return warehouse.publish(SAMPLE_TABLE, sampled_changes)


def order_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between the first and second extracts of the order table."""
    warehouse = Warehouse.scratch(spark)
    append_snapshot_diff(
        warehouse, *read_tables(spark, data_dir, INITIAL_ORDERS, ORDERS), EXTRACT_TIME
    )
    return warehouse.read(CHANGES)


def order_changes_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current order table by merging the full change log into the first extract."""
    warehouse = warehouse_with_orders(spark, data_dir, INITIAL_ORDERS)
    merge_into_orders(warehouse, read_log(spark, data_dir))
    return warehouse.read(ORDERS)


def orders_update_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order table with each row refreshed from its latest logged update."""
    return refresh_orders(
        warehouse_with_orders(spark, data_dir), read_log(spark, data_dir)
    )


def daily_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change log to one net change per order and capture date."""
    warehouse = Warehouse.scratch(spark)
    write_net_changes(warehouse, read_log(spark, data_dir))
    return warehouse.read(NET_CHANGES_TABLE)


def order_key_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's change log row count and whether it is in the stored 10% sample."""
    changes = read_log(spark, data_dir)
    write_sample(Warehouse.scratch(spark), changes)
    return (
        changes.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "is_sampled", is_sampled(ORDER_LOG.keys, SAMPLE_FRACTION, SAMPLE_SEED)
        )
    )


def order_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all change log rows for orders with a pending update or delete request."""
    pending_requests = read_table(spark, data_dir, REQUESTS).where(
        "action_cd IN ('update', 'delete')"
    )
    changes = read_log(spark, data_dir)
    return semi_join(
        changes,
        pending_requests,
        ORDER_LOG.keys,
        *profile_hot_keys(changes, ORDER_LOG.keys),
    )


def order_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently modified change log rows for each order, including ties."""
    return get_latest_with_ties(
        read_log(spark, data_dir), ORDER_LOG.keys, ORDER_LOG.modified
    )
