"""Tests that streams match the batch result regardless of arrival order and tolerate restarts and replays."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from chronomart.plans.orders.model import read_log
from chronomart.sources.tables import CHANGES, EXPORT_LINES
from chronomart.sources.warehouse import Transaction
from chronomart.streaming import changes, changes_sql, orders, orders_sql
from chronomart.streaming.replay import (
    simulate_file_stream,
    split_by_hash,
    replay_merges,
)
from chronomart.streaming.runner import start_merge_stream
from tests.support import (
    assert_matches_sql,
    to_multiset,
    create_df,
    get_physical_plan,
    settings,
    stop,
)


def day(offset: float) -> datetime:
    return datetime(2023, 1, 1) + timedelta(days=offset)


def update(order_id: int, modified_day: float, captured_day: float) -> tuple:
    return order_id, "sent", day(0), day(modified_day), "U", day(captured_day)


@pytest.mark.parametrize(
    "merge, result, sql",
    [
        (
            changes.count_changes,
            lambda warehouse: warehouse.read(changes.HOURLY_COUNTS),
            changes_sql.STREAM_CHANGE_COUNTS_SQL,
        ),
        (
            orders.replicate_orders,
            orders.current_orders,
            orders_sql.STREAM_CURRENT_ORDERS_SQL,
        ),
        (
            orders.watch_for_stalls,
            lambda warehouse: warehouse.read(orders.STALL_ALERTS),
            orders_sql.STREAM_STALL_ALERTS_SQL,
        ),
    ],
    ids=["counts", "replica", "stall alerts"],
)
def test_out_of_order_and_duplicate_batches_match_reference_sql(
    spark, awkward_dir, merge, result, sql
):
    log = read_log(spark, awkward_dir)
    first, second, third = split_by_hash(log, *log.columns)
    warehouse = replay_merges(
        spark, [first, second, third.union(first)], CHANGES, merge
    )
    assert_matches_sql(result(warehouse), sql, awkward_dir)


def test_micro_batch_merges_use_adaptive_execution_to_handle_skew(spark):
    def record_plan(txn: Transaction, batch_df) -> None:
        txn.set_mark("plan", get_physical_plan(batch_df.distinct()))

    warehouse = replay_merges(
        spark, [create_df(spark, CHANGES, [update(1, 0, 0)])], CHANGES, record_plan
    )
    assert "AdaptiveSparkPlan" in warehouse.snapshot().mark("plan")


def test_running_stream_raises_resolves_and_retracts_alerts(spark, warehouse):
    batches = [
        [update(1, 0, 0)],
        [update(2, 15, 15)],
        [update(1, 16, 16)],
        [update(1, 8, 17)],
    ]
    alerts_per_batch, query = [], None
    try:
        for stream in simulate_file_stream(
            spark, [create_df(spark, CHANGES, rows) for rows in batches], CHANGES
        ):
            query = query or start_merge_stream(
                warehouse,
                "stalls",
                stream,
                orders.watch_for_stalls,
                timedelta(seconds=0.1),
            )
            query.processAllAvailable()
            alerts_per_batch.append(
                list(to_multiset(warehouse.read(orders.STALL_ALERTS)))
            )
    finally:
        query.stop()
    assert alerts_per_batch == [
        [],
        [(1, day(14), "sent", None)],
        [(1, day(14), "sent", day(16))],
        [],
    ]


def test_watermark_bounds_state_and_late_rows_are_counted(spark, warehouse):
    on_time_rows = [update(1, 0, 0), update(2, 5, 5), update(3, 3.5, 5.5)]
    batches = [
        on_time_rows[:2],
        [on_time_rows[0], on_time_rows[1], on_time_rows[2], update(4, 2, 6)],
    ]
    late_row_counts = []
    for stream in simulate_file_stream(
        spark, [create_df(spark, CHANGES, rows) for rows in batches], CHANGES
    ):
        query = changes.start_deduplication_stream(warehouse, stream, timedelta(days=2))
        late_row_counts.append(changes.await_and_count_late_rows(query))
    assert to_multiset(warehouse.read(changes.RECENT_CHANGES)) == to_multiset(
        on_time_rows
    )
    assert late_row_counts == [0, 2]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_replayed_batch_is_emitted_once_and_retains_deduplication_state(
    spark, warehouse
):
    first = update(1, 0, 0)
    second = update(2, 0.5, 0.5)
    batches = [
        create_df(spark, CHANGES, rows)
        for rows in ([first] * 3, [first, second], [second, first])
    ]
    with settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        for batch_id, stream in enumerate(
            simulate_file_stream(spark, batches, CHANGES)
        ):
            changes.start_deduplication_stream(warehouse, stream).awaitTermination()
            # Simulate a crash after the table commit but before Spark writes its checkpoint commit file.
            for commit_file in (f"{batch_id}", f".{batch_id}.crc"):
                Path(warehouse.root, "_streams/recent/commits", commit_file).unlink()
            changes.start_deduplication_stream(warehouse, stream).awaitTermination()
    assert to_multiset(warehouse.read(changes.RECENT_CHANGES)) == to_multiset(
        [first, second]
    )


def test_changes_within_watermark_are_emitted_exactly_once(spark, awkward_dir):
    log = to_multiset(read_log(spark, awkward_dir))
    emitted = to_multiset(changes.stream_new_changes_horizon(spark, awkward_dir))
    on_time_rows = {
        row
        for row in log
        if row[4] == "D" or row[3] is None or row[5] - row[3] < timedelta(hours=24)
    }
    assert on_time_rows <= emitted.keys() <= log.keys()
    assert set(emitted.values()) == {1}
