"""Test order edits, the processing cycle, and the CDC jobs between the order table and its change log."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from chronomart.functions.times import get_load_timestamp
from chronomart.operators import cdc
from chronomart.operators.calendar import build_date_dimension
from chronomart.plans.orders import changes, cycle, reports
from chronomart.plans.orders.history import HISTORY_TABLE
from chronomart.plans.orders.model import ORDER_LOG, STEP_TIMES
from chronomart.sources.tables import (
    CHANGES,
    INITIAL_ORDERS,
    ORDERS,
    REQUESTS,
    read_tables,
)
from chronomart.sources.warehouse import Transaction, Warehouse
from tests.support import SimulatedJobFailure, to_multiset, create_df, stop

EARLY_TIMESTAMP = datetime(2023, 3, 1)
INSERTED, UPDATED, DELETED = STEP_TIMES.values()


@pytest.fixture
def requests(spark):
    rows = [
        (1, "create", None, None),
        (2, "update", 1, 5),
        (3, "update", 3, 1),
        (4, "delete", 3, None),
    ]
    return create_df(spark, REQUESTS, [(*row, EARLY_TIMESTAMP) for row in rows])


def test_cycle_resumes_after_failure_and_applies_requests_exactly_once(
    spark, warehouse, requests
):
    unchanged_orders = [
        (1, "delivered", EARLY_TIMESTAMP, EARLY_TIMESTAMP),
        (2, None, EARLY_TIMESTAMP, EARLY_TIMESTAMP),
        (None, "sent", EARLY_TIMESTAMP, EARLY_TIMESTAMP),
    ]
    warehouse.publish(
        ORDERS,
        create_df(
            spark,
            ORDERS,
            [*unchanged_orders, (1, "sent", EARLY_TIMESTAMP, EARLY_TIMESTAMP)],
        ),
    )
    insert_change = (3, "created", INSERTED, INSERTED, "I", INSERTED)

    with stop(Transaction, "rewrite"), pytest.raises(SimulatedJobFailure):
        cycle.run_cycle(warehouse, requests, times=STEP_TIMES)
    assert to_multiset(warehouse.read(CHANGES)) == to_multiset([insert_change])
    assert not warehouse.snapshot().has(HISTORY_TABLE)

    restarted_warehouse = Warehouse(spark, warehouse.root)
    assert cycle.run_cycle(
        restarted_warehouse, requests, times=STEP_TIMES
    ) == cycle.CycleReport(0, 2, 1, 4)
    assert cycle.run_cycle(restarted_warehouse, requests) == cycle.CycleReport(
        0, 0, 0, 0
    )
    assert to_multiset(warehouse.read(ORDERS)) == to_multiset(
        [*unchanged_orders, (1, "delay", EARLY_TIMESTAMP, UPDATED)]
    )
    assert to_multiset(warehouse.read(CHANGES)) == to_multiset(
        [
            insert_change,
            (1, "delay", EARLY_TIMESTAMP, UPDATED, "U", UPDATED),
            (3, "formed", INSERTED, UPDATED, "U", UPDATED),
            (3, "formed", INSERTED, UPDATED, "D", DELETED),
        ]
    )
    assert to_multiset(
        warehouse.read(cycle.REPORT_TABLE).select("state", "order_count")
    ) == to_multiset([("delay", 1), ("deleted", 1)])


def test_calendar_activity_counts_daily_changes_and_includes_inactive_days(spark):
    friday = datetime(2023, 3, 31, 23, 59)
    sunday = datetime(2023, 4, 2)
    change_log = [
        (1, "sent", None, None, *cdc_fields)
        for cdc_fields in zip("IUUD", [friday, friday, friday, sunday])
    ]
    activity_df = reports.build_calendar_activity(
        build_date_dimension(spark, friday.date(), sunday.date()),
        create_df(spark, CHANGES, change_log),
    )
    assert to_multiset(
        activity_df.select(
            "date_key", "is_holiday", "fiscal_year", *cdc.COUNT_COLUMNS.values()
        )
    ) == to_multiset(
        [
            (20230331, False, 2023, 1, 2, 0),
            (20230401, True, 2024, 0, 0, 0),
            (20230402, True, 2024, 0, 0, 1),
        ]
    )


def test_applying_snapshot_diff_reproduces_target_snapshot(
    spark, warehouse, awkward_dir
):
    before_df, after_df = read_tables(spark, awkward_dir, INITIAL_ORDERS, ORDERS)
    assert (
        changes.append_snapshot_diff(warehouse, before_df, after_df, EARLY_TIMESTAMP)
        > 0
    )
    assert (
        changes.append_snapshot_diff(warehouse, before_df, after_df, EARLY_TIMESTAMP)
        == 0
    )

    applied_df = cdc.apply_changes(before_df, warehouse.read(CHANGES), ORDER_LOG)
    assert cdc.compare_extracts(applied_df, after_df, ORDER_LOG).isEmpty()
    assert to_multiset(
        cdc.apply_changes(applied_df, warehouse.read(CHANGES), ORDER_LOG)
    ) == to_multiset(applied_df)


def test_write_net_changes_overwrites_only_requested_date_partitions(spark, warehouse):
    def make_change(key: int, operation: str, day: int, hour: int) -> tuple:
        return (
            key,
            "sent",
            EARLY_TIMESTAMP,
            datetime(2023, 3, day, hour),
            operation,
            datetime(2023, 3, day, hour),
        )

    change_log = [
        make_change(1, "I", 1, 9),
        make_change(2, "I", 2, 9),
        make_change(3, "U", 3, 9),
    ]
    changes.write_net_changes(warehouse, create_df(spark, CHANGES, change_log))
    first_day_files = sorted(Path(warehouse.root).rglob("2023-03-01.*/*.parquet"))

    change_log += [
        make_change(1, "U", 1, 10),
        make_change(2, "D", 2, 10),
        make_change(3, "D", 3, 10),
    ]
    changes.write_net_changes(
        warehouse,
        create_df(spark, CHANGES, change_log),
        days=[date(2023, 3, 2), date(2023, 3, 3)],
    )
    net_changes_df = warehouse.read(changes.NET_CHANGES_TABLE).select(
        "order_id", "net_operation_cd", "change_count"
    )
    assert to_multiset(net_changes_df) == to_multiset([(1, "I", 1), (3, "D", 2)])
    assert (
        first_day_files
        and sorted(Path(warehouse.root).rglob("2023-03-01.*/*.parquet"))
        == first_day_files
    )
