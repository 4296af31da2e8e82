"""Scheduled batch cycle that applies order requests, loads the order history and publishes a report."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.times import seconds_between
from chronomart.operators import cdc
from chronomart.plans.orders.edits import apply_requests, warehouse_with_orders
from chronomart.plans.orders.history import (
    HISTORY_TABLE,
    ValidityRules,
    latest_capture,
    load_history,
    load_stored_log,
    format_versions,
)
from chronomart.plans.orders.model import (
    EXTRACT_TIME,
    ORDER_LOG,
    STALL_THRESHOLD,
    STEP_TIMES,
    UNFINISHED_STATUSES,
    filter_captured_before,
    order_state,
    read_log,
)
from chronomart.plans.versions import read_latest_versions
from chronomart.sources.tables import CHANGES, REQUESTS, read_table
from chronomart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REPORT_TABLE = "order_report"


@dataclass(frozen=True)
class CycleReport:
    """Counts of order rows inserted, updated and deleted, and of history versions added, in one cycle."""

    inserted: int
    updated: int
    deleted: int
    versions: int


def run_cycle(
    warehouse: Warehouse,
    requests: DataFrame,
    rules: ValidityRules = ValidityRules.GAPLESS,
    times: Mapping[str, datetime] | None = None,
) -> CycleReport:
    """Run the insert, update, delete, stage, load and report steps in order under an exclusive write lock.

    A failed step aborts the remaining steps. The cycle is idempotent, so a rerun does only the unfinished work.
    It reads only new change log directories and the partitions they affect, and neither if there is no new data.
    """
    with warehouse.exclusive():
        inserted, updated, deleted = (
            step.rows for step in apply_requests(warehouse, requests, times)
        )
        version_count = load_stored_log(warehouse, CHANGES, rules)
        publish_report(warehouse)
    report = CycleReport(inserted, updated, deleted, version_count)
    logger.info("%s", report)
    return report


def publish_report(warehouse: Warehouse) -> DataFrame:
    """Rebuild the report table from the latest history versions, unless the history's directories are unchanged."""
    with warehouse.transaction() as txn:
        source_fingerprint = {
            "history": sha256(" ".join(txn.folders(HISTORY_TABLE)).encode()).hexdigest()
        }
        if txn.notes(REPORT_TABLE) != source_fingerprint:
            as_of = F.lit(latest_capture(txn)).cast("timestamp_ntz")
            txn.replace(
                REPORT_TABLE,
                build_state_report(read_latest_versions(txn, HISTORY_TABLE), as_of),
            )
            txn.note(REPORT_TABLE, source_fingerprint)
    return txn.read(REPORT_TABLE)


def build_state_report(history: DataFrame, as_of: Column) -> DataFrame:
    """Aggregate orders by current state, where `as_of` is the latest capture time.

    Each row has the counts of all orders, orders changed in the last day and stalled orders, plus the mean time
    since the last change and the earliest creation time. An order's state comes from its latest change, so the
    report is valid under either set of validity rules.
    """
    last_changed_at = F.col(cdc.START)
    is_stalled = F.col("state").isin(*UNFINISHED_STATUSES) & (
        last_changed_at + F.lit(STALL_THRESHOLD) < as_of
    )
    is_recently_changed = F.col(ORDER_LOG.captured) + F.lit(timedelta(days=1)) > as_of
    return (
        cdc.get_latest_changes(history, ORDER_LOG)
        .withColumn("state", order_state())
        .groupBy("state")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_recently_changed).alias("changed_last_day_count"),
            F.count_if(is_stalled).alias("stalled_count"),
            (
                F.avg(seconds_between(last_changed_at, as_of)).cast("double") / 3600
            ).alias("mean_hours_unchanged"),
            F.min("create_dttm").alias("oldest_create_dttm"),
        )
        .select(as_of.alias("report_dttm"), "*")
    )


def order_warehouse_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history under `LITERAL` rules after one cycle applies the queued requests and loads the full log."""
    changes = read_log(spark, data_dir)
    warehouse = warehouse_with_orders(spark, data_dir)
    load_history(
        warehouse, filter_captured_before(changes, EXTRACT_TIME), ValidityRules.LITERAL
    )
    warehouse.publish(CHANGES, changes)
    run_cycle(
        warehouse,
        read_table(spark, data_dir, REQUESTS),
        ValidityRules.LITERAL,
        STEP_TIMES,
    )
    return format_versions(warehouse.read(HISTORY_TABLE))


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full change log and report total, recently changed and stalled orders by state."""
    warehouse = Warehouse.scratch(spark)
    load_history(warehouse, read_log(spark, data_dir))
    return publish_report(warehouse)
