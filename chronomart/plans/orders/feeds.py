"""SCD Type 2 histories built from full extracts or plain events instead of a change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.columns import all_not_null
from chronomart.functions.times import timestamp_literal, get_load_timestamp
from chronomart.operators import cdc, scd2
from chronomart.operators.joins import flag_matches
from chronomart.operators.scd2 import OPEN_END, VALID_FROM, VALID_TO
from chronomart.operators.sequence import group_size, position, build_sliced_window
from chronomart.plans.orders.history import format_versions
from chronomart.plans.orders.model import EXTRACT_TIME, INITIAL_EXTRACT_TIME, ORDER_LOG
from chronomart.plans.versions import GaplessHistory
from chronomart.sources.scratch import materialize_with_metrics, short_lived_tables
from chronomart.sources.tables import EVENTS, INITIAL_ORDERS, ORDERS, read_table
from chronomart.sources.warehouse import Warehouse

EXTRACT_HISTORY_TABLE = "order_extract_history"
EVENT_HISTORY_TABLE = "event_history"

# `event_state_history` loads events before this cutoff in its first batch and all events in its second.
EVENT_CUTOFF = datetime(2024, 1, 16)

_IS_OPEN = f"{VALID_TO} = TIMESTAMP_NTZ '{OPEN_END}'"


def load_events(
    warehouse: Warehouse,
    table: str,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tracked_cols: Sequence[str],
) -> int:
    """Add a version for each new event with a non-null key and timestamp. Return the number of versions added."""
    with warehouse.transaction() as txn, short_lived_tables():
        history = GaplessHistory(
            txn, table, scd2.VersionSpec.of_events(keys, time_col, tracked_cols)
        )
        return history.load(events.where(all_not_null([*keys, time_col])))


def with_version_numbers(
    history: DataFrame, keys: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Add `version_no` and `is_current` columns to an event history.

    Version numbers are computed on read; if stored, one late event would force a rewrite of all later versions.
    """
    numbered = build_sliced_window(history, keys, [VALID_FROM, *tracked_cols]).add(
        version_no=position(), _size=group_size()
    )
    return numbered.rows.selectExpr(
        *keys,
        "version_no",
        *tracked_cols,
        VALID_FROM,
        VALID_TO,
        "version_no = _size AS is_current",
    )


def load_extract(
    warehouse: Warehouse, extract: DataFrame, load_time: datetime | None = None
) -> int:
    """Open a version at `load_time` for each new, changed or deleted order in a full extract. Return the count.

    `load_time` defaults to now. Extracts must be loaded in chronological order, unless they contain no changes.
    """
    load_time = get_load_timestamp(load_time)
    keys = ORDER_LOG.keys
    watermark_key = f"last_load:{EXTRACT_HISTORY_TABLE}"
    with warehouse.transaction() as txn, short_lived_tables():
        schema_template = extract.withColumns(
            _build_open_version_columns(load_time, F.lit(False))
        )
        if not txn.has(EXTRACT_HISTORY_TABLE):
            txn.replace(
                EXTRACT_HISTORY_TABLE,
                schema_template.limit(0),
                partition_by=f"if({_IS_OPEN}, 'open', 'closed')",
            )
        active_partitions = txn.partitions(EXTRACT_HISTORY_TABLE) - {"closed"}
        stored_versions = txn.read(EXTRACT_HISTORY_TABLE, partitions=active_partitions)
        snapshot_diff = cdc.diff_extracts(
            stored_versions.where(f"{_IS_OPEN} AND deleted_flg = '0'"),
            extract,
            ORDER_LOG,
            load_time,
        )
        changes, metrics = materialize_with_metrics(snapshot_diff, new=F.count("*"))
        if load_time.isoformat() > (txn.mark(watermark_key) or ""):
            txn.set_mark(watermark_key, load_time.isoformat())
        elif metrics["new"]:
            raise ValueError(
                f"An extract of {load_time} cannot follow that of {txn.mark(watermark_key)}"
            )
        if metrics["new"]:
            new_versions = changes.withColumns(
                _build_open_version_columns(load_time, F.expr(ORDER_LOG.is_delete))
            ).select(*stored_versions.columns)
            valid_to = F.when(
                F.expr(f"_changed AND {_IS_OPEN}"), timestamp_literal(load_time)
            ).otherwise(F.col(VALID_TO))
            updated_versions = (
                flag_matches(stored_versions, changes, keys, "_changed")
                .withColumn(VALID_TO, valid_to)
                .drop("_changed")
            )
            txn.rewrite(
                EXTRACT_HISTORY_TABLE,
                active_partitions,
                new_versions.unionByName(updated_versions),
            )
    return metrics["new"]


def _build_open_version_columns(
    valid_from: datetime, is_deleted: Column
) -> dict[str, Column]:
    return {
        VALID_FROM: timestamp_literal(valid_from),
        VALID_TO: timestamp_literal(OPEN_END),
        "deleted_flg": F.when(is_deleted, "1").otherwise("0"),
    }


def order_history_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history with soft deletes from two full extracts of the order table."""
    warehouse = Warehouse.scratch(spark)
    load_extract(
        warehouse, read_table(spark, data_dir, INITIAL_ORDERS), INITIAL_EXTRACT_TIME
    )
    load_extract(warehouse, read_table(spark, data_dir, ORDERS), EXTRACT_TIME)
    return format_versions(warehouse.read(EXTRACT_HISTORY_TABLE))


def event_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's latest event type, loaded in two batches."""
    events = read_table(spark, data_dir, EVENTS)
    warehouse = Warehouse.scratch(spark)
    keys = ["user_id"]
    tracked_cols = ["event_id", "event_type"]
    for batch in (events.where(F.col("ts") < timestamp_literal(EVENT_CUTOFF)), events):
        load_events(warehouse, EVENT_HISTORY_TABLE, batch, keys, "ts", tracked_cols)
    return format_versions(
        with_version_numbers(warehouse.read(EVENT_HISTORY_TABLE), keys, tracked_cols)
    )
