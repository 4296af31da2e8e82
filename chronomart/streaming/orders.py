"""Streaming jobs that maintain the order history, a replica of the order table and stalled-order alerts."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.codes import is_true
from chronomart.functions.times import timestamp_literal
from chronomart.operators import cdc
from chronomart.operators.joins import prefilter_by_keys
from chronomart.operators.scd2 import VALID_FROM, VALID_TO
from chronomart.plans.loading import upsert_best_per_key, key_range, replace_rows_by_key
from chronomart.plans.orders.history import (
    HISTORY_TABLE,
    ORDER_FEED,
    merge_changes,
    format_versions,
)
from chronomart.plans.orders.model import (
    ORDER_LOG,
    STALL_THRESHOLD,
    UNFINISHED_STATUSES,
    order_state,
)
from chronomart.plans.versions import GaplessHistory
from chronomart.sources.scratch import materialize
from chronomart.sources.warehouse import Transaction, Warehouse
from chronomart.streaming.replay import replay_change_log

REPLICA = "order_replica"
MONITORED_VERSIONS = "stall_watch"
PENDING_ALERTS = "coming_stall_alerts"
STALL_ALERTS = "stall_alerts"

_ALERT_KEY = ["order_id", "due_dttm"]
_CLOCK_MARKER = "stall_clock"


def replicate_orders(tables: Transaction, changes: DataFrame) -> None:
    """Upsert each order's latest change. Deletes are kept as tombstones so late changes cannot restore the order."""
    upsert_best_per_key(
        tables,
        REPLICA,
        cdc.add_change_metadata(changes, ORDER_LOG),
        ORDER_LOG.keys,
        ORDER_LOG.order,
        greater_wins=True,
    )


def current_orders(warehouse: Warehouse) -> DataFrame:
    """Return the orders in the replica, excluding deleted ones."""
    active_df = warehouse.read(REPLICA).where(~F.col(cdc.IS_DELETE))
    return active_df.select(*ORDER_LOG.row_columns, ORDER_LOG.captured)


def watch_for_stalls(tables: Transaction, changes: DataFrame) -> None:
    """Raise an alert for each unfinished version that lasts over two weeks, and retract invalidated alerts.

    The current time is the high-water mark of the capture timestamps. Only the rewritten versions of orders in
    this micro-batch are evaluated. Alerts that are not yet due are kept in a separate pending table, which
    therefore holds about two weeks of orders.
    """
    previous_high_water_mark = datetime.fromisoformat(
        tables.mark(_CLOCK_MARKER) or datetime.min.isoformat()
    )
    high_water_mark = max(
        previous_high_water_mark,
        changes.agg(F.max(ORDER_LOG.captured)).first()[0] or previous_high_water_mark,
    )
    tables.set_mark(_CLOCK_MARKER, high_water_mark.isoformat())
    previous_write_number = tables.state.writes
    history = GaplessHistory(
        tables, MONITORED_VERSIONS, replace(ORDER_FEED, open_end=None)
    )
    history.load(changes.where("order_id IS NOT NULL"))

    updated_df = _flag_stalled_versions(
        prefilter_by_keys(
            tables.read_since(MONITORED_VERSIONS, previous_write_number),
            changes,
            ORDER_LOG.keys,
        )
    )
    pending_df = tables.read(PENDING_ALERTS, like=updated_df).join(
        updated_df, _ALERT_KEY, "left_anti"
    )
    candidates_df = materialize(updated_df.unionByName(pending_df))
    is_due = F.col("due_dttm") < timestamp_literal(high_water_mark)
    tables.truncate(PENDING_ALERTS, discard=True)
    tables.append(PENDING_ALERTS, candidates_df.where(F.col("is_stalled") & ~is_due))
    due_df = candidates_df.where(is_due)
    alerts_df = due_df.where("is_stalled").drop("is_stalled")
    replace_rows_by_key(
        tables,
        STALL_ALERTS,
        due_df.select(*_ALERT_KEY),
        alerts_df,
        key_range(due_df, "order_id"),
    )


def _flag_stalled_versions(versions_df: DataFrame) -> DataFrame:
    """Flag whether each version is stalled at its due time.

    Of the versions that share a start time, all but the last have zero duration and are skipped.
    """
    due_time = F.col(VALID_FROM) + F.lit(STALL_THRESHOLD)
    is_stalled = order_state().isin(*UNFINISHED_STATUSES) & ~is_true(
        F.col(VALID_TO) <= due_time
    )
    return versions_df.where(f"{VALID_TO} IS DISTINCT FROM {VALID_FROM}").select(
        "order_id",
        due_time.alias("due_dttm"),
        "status_nm",
        F.col(VALID_TO).alias("resolved_dttm"),
        is_stalled.alias("is_stalled"),
    )


def stream_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log one micro-batch at a time and return the gapless order history."""
    return format_versions(
        replay_change_log(spark, data_dir, merge_changes).read(HISTORY_TABLE)
    )


def stream_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log and return the resulting replica of the order table."""
    return current_orders(replay_change_log(spark, data_dir, replicate_orders))


def stream_stall_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire change log and return the alerts that have not been retracted."""
    return replay_change_log(spark, data_dir, watch_for_stalls).read(STALL_ALERTS)
