"""Amendments to the gapless order history: reconciling changes missed by CDC and rolling back faulty loads."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.columns import first_matching_label
from chronomart.functions.times import timestamp_literal
from chronomart.operators import cdc, scd2
from chronomart.operators.scd2 import OPEN_END, VALID_FROM, VALID_TO
from chronomart.plans.orders import history
from chronomart.plans.orders.history import (
    HISTORY_TABLE,
    IS_CORRECTION,
    WITHDRAWALS_TABLE,
    WITHDRAWN_PERIODS,
)
from chronomart.plans.orders.model import (
    EXTRACT_TIME,
    INITIAL_EXTRACT_TIME,
    ORDER_LOG,
    read_log,
)
from chronomart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    short_lived_tables,
)
from chronomart.sources.tables import INITIAL_ORDERS, ORDERS, read_table
from chronomart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The rollback query removes the changes captured during this week.
FAULTY_PERIOD = (datetime(2023, 3, 1), datetime(2023, 3, 8))

_OLD_VALID_TO = f"old_{VALID_TO}"


@dataclass(frozen=True)
class CorrectionCounts:
    """Number of correction versions added by a reconciliation, per operation."""

    inserted_count: int
    updated_count: int
    deleted_count: int


def reconcile_history(
    warehouse: Warehouse, extract: DataFrame, extract_time: datetime
) -> CorrectionCounts:
    """Add a correction at `extract_time` for each order where the extract differs from the history just before then.

    The correction is an insert if the order is missing or deleted in the history, an update if its values
    differ, and a delete if it is missing from the extract. Corrections have `is_correction` set; the first
    reconciliation adds that column to the history. Later loads sequence their changes around the corrections.
    Erased orders are not reinserted.
    """
    with warehouse.transaction() as txn, short_lived_tables():
        gapless_history = history.get_gapless_history(txn, for_corrections=True)
        is_effective = (F.col(VALID_FROM) < timestamp_literal(extract_time)) & (
            timestamp_literal(extract_time) <= F.col(VALID_TO)
        )
        active_versions = txn.read(HISTORY_TABLE).where(
            is_effective & ~F.expr(ORDER_LOG.is_delete)
        )
        differences = cdc.diff_extracts(
            active_versions,
            history.exclude_erased_orders(txn, extract),
            ORDER_LOG,
            extract_time,
        )
        candidates = materialize(differences.withColumn(IS_CORRECTION, F.lit(True)))
        new_corrections, affected_partitions = gapless_history.unseen(
            candidates, kind=IS_CORRECTION
        )
        count_exprs = dict(
            zip(cdc.COUNT_COLUMNS.values(), cdc.operation_counts(ORDER_LOG))
        )
        staged, metrics = materialize_with_metrics(new_corrections, **count_exprs)
        if any(metrics.values()) or IS_CORRECTION not in txn.columns(HISTORY_TABLE):
            gapless_history.merge(staged, affected_partitions)
            history.reset_latest_capture(txn)
    correction_counts = CorrectionCounts(**metrics)
    logger.info("%s", correction_counts)
    return correction_counts


def roll_back(warehouse: Warehouse, start: datetime, end: datetime) -> DataFrame:
    """Remove the versions captured from `start` (inclusive) to `end` (exclusive) and exclude them from later loads.

    Preceding versions are extended to close the gaps. The affected versions are stored and returned with an
    `effect_cd`: 'withdrawn' (removed), 'reopened' (now the order's latest version) or 'extended' (now ends at
    the next remaining version).
    """
    period = [start.isoformat(), end.isoformat()]
    is_faulty = history.captured_within(start, end)
    with warehouse.transaction() as txn, short_lived_tables():
        gapless_history = history.get_gapless_history(txn)
        if period in (withdrawn_periods := txn.mark(WITHDRAWN_PERIODS) or []):
            return txn.read(WITHDRAWALS_TABLE, partitions=())
        txn.set_mark(WITHDRAWN_PERIODS, [*withdrawn_periods, period])

        partitions = gapless_history.partitions_around(
            txn.read(HISTORY_TABLE).where(is_faulty)
        )
        versions = txn.read(HISTORY_TABLE, partitions=partitions).withColumnRenamed(
            VALID_TO, _OLD_VALID_TO
        )
        remaining = scd2.build_version_history(
            versions.where(~is_faulty), replace(gapless_history.feed, open_end=None)
        )
        effect = first_matching_label(
            {"withdrawn": is_faulty, "reopened": F.isnull(VALID_TO)}, "extended"
        )
        classified_versions = materialize(
            remaining.unionByName(
                versions.where(is_faulty), allowMissingColumns=True
            ).withColumns(
                {
                    "effect_cd": effect,
                    VALID_TO: F.when(
                        ~is_faulty, F.coalesce(VALID_TO, timestamp_literal(OPEN_END))
                    ),
                }
            )
        )
        gapless_history.store(
            classified_versions.where(~is_faulty).select(*txn.columns(HISTORY_TABLE)),
            partitions,
        )
        output_columns = (
            *ORDER_LOG.columns,
            VALID_FROM,
            "effect_cd",
            _OLD_VALID_TO,
            f"{VALID_TO} AS new_{VALID_TO}",
        )
        txn.replace(
            WITHDRAWALS_TABLE,
            classified_versions.where(
                f"{VALID_TO} IS DISTINCT FROM {_OLD_VALID_TO}"
            ).selectExpr(*output_columns),
        )
        history.reset_latest_capture(txn)
    return txn.read(WITHDRAWALS_TABLE)


def order_history_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gapless history after reconciling it with both extracts of the order table."""
    warehouse = Warehouse.scratch(spark)
    history.load_history(warehouse, read_log(spark, data_dir))
    for extract_table, extract_time in (
        (INITIAL_ORDERS, INITIAL_EXTRACT_TIME),
        (ORDERS, EXTRACT_TIME),
    ):
        reconcile_history(
            warehouse, read_table(spark, data_dir, extract_table), extract_time
        )
    return history.format_versions(
        warehouse.read(HISTORY_TABLE).select(
            *ORDER_LOG.columns, VALID_FROM, VALID_TO, IS_CORRECTION
        )
    )


def order_history_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a week of loads from the gapless history and return the versions removed or given a new end time."""
    warehouse = Warehouse.scratch(spark)
    history.load_history(warehouse, read_log(spark, data_dir))
    return history.format_versions(roll_back(warehouse, *FAULTY_PERIOD))
