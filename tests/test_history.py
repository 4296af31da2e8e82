"""Test the SCD2 order history against hand-computed results for both validity rules, including failures and replays."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as parquet
import pytest

from chronomart.operators import scd2
from chronomart.operators.constraints import ConstraintViolation
from chronomart.plans import versions as layout
from chronomart.plans.orders import amendments, feeds, history, history_sql
from chronomart.plans.orders.history import (
    HISTORY_TABLE,
    STAGE_TABLE,
    ValidityRules,
    load_history,
)
from chronomart.plans.orders.model import ORDER_LOG, read_log
from chronomart.sources.tables import CHANGES, ORDERS, SCHEMAS
from chronomart.sources.warehouse import Transaction, Warehouse
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    to_multiset,
    create_df,
    stop,
)


def at(minute: int | None) -> datetime:
    return (
        scd2.OPEN_END
        if minute is None
        else datetime(2023, 5, 18, 10) + timedelta(minutes=minute)
    )


# Fields: order ID, status, minute modified, operation, minute captured, expected literal and gapless validity periods.
# Order 2 changes twice within one load, order 3 is deleted and its ID reused, and order 1 is deleted.
CHANGE_CASES = [
    (1, "created", 0, "I", 0, (0, 11), (0, 11)),
    (2, "created", 0, "I", 0, (0, None), (0, 1)),
    (3, "created", 0, "I", 0, (0, 0), (0, 12)),
    (2, "formed", 1, "U", 1, (1, 11), (1, 11)),
    (1, "sent", 11, "U", 11, (11, 21), (11, 21)),
    (2, "delivered", 11, "U", 11, (11, None), (11, None)),
    (3, "created", 0, "D", 12, (0, None), (12, 20)),
    (3, "created", 20, "I", 20, (20, None), (20, None)),
    (1, "delay", 21, "U", 21, (21, None), (21, 22)),
    (1, "delay", 21, "D", 22, (21, None), (22, None)),
]
CHANGE_LOG = [
    (key, status, at(0), at(modified), operation, at(captured))
    for key, status, modified, operation, captured, *_ in CHANGE_CASES
]


def build_expected_history(rules: ValidityRules):
    versions = []
    for change, (*_, literal_period, gapless_period) in zip(CHANGE_LOG, CHANGE_CASES):
        valid_from, valid_to = map(
            at, literal_period if rules == ValidityRules.LITERAL else gapless_period
        )
        versions.append(
            (
                *change,
                valid_from,
                valid_to,
                *(("1", valid_from) if change[4] == "D" else ("0", None)),
            )
        )
    return to_multiset(versions)


def read_stored_history(warehouse: Warehouse):
    return to_multiset(warehouse.read(HISTORY_TABLE).drop("hash"))


def get_changes_before(spark, minute: int):
    return create_df(
        spark, CHANGES, [change for change in CHANGE_LOG if change[5] < at(minute)] * 2
    )


@pytest.mark.parametrize("rules", list(ValidityRules))
def test_incremental_loads_build_expected_history_and_are_idempotent(
    spark, warehouse, rules
):
    assert [
        load_history(warehouse, get_changes_before(spark, minute), rules)
        for minute in (10, 20, 30)
    ] == [4, 3, 3]
    assert read_stored_history(warehouse) == build_expected_history(rules)

    folders = warehouse.snapshot().folders(HISTORY_TABLE)
    assert load_history(warehouse, get_changes_before(spark, 30), rules) == 0
    assert warehouse.snapshot().folders(HISTORY_TABLE) == folders
    assert warehouse.read(STAGE_TABLE).isEmpty()


def test_late_change_rewrites_only_affected_partitions_and_preserves_other_versions(
    spark, warehouse
):
    def month_start(month: int) -> datetime:
        return datetime(2023, month, 1)

    start_months = {1: [1, 2, 5, 6], 2: [4, 5, 8, 9]}
    change_log = [
        (key, "sent", None, month_start(start), "U", month_start(start))
        for key in start_months
        for start in start_months[key]
    ]
    load_history(warehouse, create_df(spark, CHANGES, change_log))
    snapshot_before = warehouse.snapshot()
    load_history(
        warehouse,
        create_df(
            spark,
            CHANGES,
            [*change_log, (1, "delay", None, month_start(4), "U", month_start(10))],
        ),
    )

    unchanged_folders = set(snapshot_before.folders(HISTORY_TABLE)) & set(
        warehouse.snapshot().folders(HISTORY_TABLE)
    )
    assert sorted(Path(folder).name[:13] for folder in unchanged_folders) == [
        f"past-0-20230{end_month}" for end_month in (2, 8, 9)
    ]
    periods_df = warehouse.read(HISTORY_TABLE).selectExpr(
        "order_id", "month(valid_from_dttm)", "month(valid_to_dttm) AS end"
    )
    expected_periods = [
        (1, 1, 2),
        (1, 2, 4),
        (1, 4, 5),
        (1, 5, 6),
        (2, 4, 5),
        (2, 5, 8),
        (2, 8, 9),
    ]
    assert to_multiset(periods_df.where("end < 12")) == to_multiset(expected_periods)


def test_gapless_history_does_not_depend_on_arrival_order(
    spark, warehouse, awkward_dir
):
    changes = sorted(to_multiset(read_log(spark, awkward_dir)).elements(), key=repr)
    random.Random(6).shuffle(changes)
    for batch in (changes[:500], changes[400:900], changes[900:]):
        load_history(warehouse, create_df(spark, CHANGES, batch))
    history_df = history.format_versions(warehouse.read(HISTORY_TABLE))
    assert_matches_sql(
        history_df, history_sql.ORDER_HISTORY_GAPLESS_LOAD_SQL, awkward_dir
    )


def test_incremental_load_after_backfill_recovers_from_failure(spark, warehouse):
    history.backfill_history(warehouse, get_changes_before(spark, 20))
    history_before = read_stored_history(warehouse)
    with stop(Transaction, "rewrite"), pytest.raises(SimulatedJobFailure):
        load_history(warehouse, get_changes_before(spark, 30), ValidityRules.LITERAL)
    assert read_stored_history(warehouse) == history_before

    load_history(
        Warehouse(spark, warehouse.root),
        get_changes_before(spark, 30),
        ValidityRules.LITERAL,
    )
    assert read_stored_history(warehouse) == build_expected_history(
        ValidityRules.LITERAL
    )


def test_literal_history_rejects_gapless_loads_until_repaired(spark, warehouse):
    history.backfill_history(warehouse, get_changes_before(spark, 20))
    with pytest.raises(ValueError, match="literal"):
        load_history(warehouse, get_changes_before(spark, 30))
    assert [history.repair_history(warehouse), history.repair_history(warehouse)] == [
        3,
        0,
    ]

    load_history(warehouse, get_changes_before(spark, 30))
    assert read_stored_history(warehouse) == build_expected_history(
        ValidityRules.GAPLESS
    )
    assert all(
        row.is_sound
        for row in scd2.audit_versions(
            warehouse.read(HISTORY_TABLE), ORDER_LOG.keys
        ).collect()
    )


def test_rebuild_replaces_history_and_supports_point_in_time_queries(spark, warehouse):
    load_history(
        warehouse,
        create_df(spark, CHANGES, [(9, "stale", None, None, "I", at(0))]),
        ValidityRules.LITERAL,
    )
    load_history(warehouse, get_changes_before(spark, 30), rebuild=True)
    assert read_stored_history(warehouse) == build_expected_history(
        ValidityRules.GAPLESS
    )
    for minute, expected_statuses in {
        11: {1: "sent", 2: "delivered", 3: "created"},
        12: {1: "sent", 2: "delivered"},
    }.items():
        assert to_multiset(
            history.orders_as_of(warehouse, at(minute)).select("order_id", "status_nm")
        ) == to_multiset(expected_statuses.items())


@pytest.mark.parametrize("job", [load_history, history.backfill_history])
@pytest.mark.parametrize("operation, captured", [(None, at(0)), ("I", None)])
def test_rejects_change_log_with_null_in_required_column(
    spark, warehouse, job, operation, captured
):
    with pytest.raises(ConstraintViolation):
        job(
            warehouse,
            create_df(
                spark,
                CHANGES,
                [*CHANGE_LOG, (1, "sent", None, None, operation, captured)],
            ),
        )
    assert warehouse.snapshot().tables() == []


def test_staging_detects_missing_versions_and_next_load_restores_them(spark, warehouse):
    load_history(warehouse, get_changes_before(spark, 30))
    warehouse.publish(
        HISTORY_TABLE, warehouse.read(HISTORY_TABLE).where("order_id != 2")
    )
    assert [
        history.stage_changes(warehouse, get_changes_before(spark, 30))
        for _ in range(2)
    ] == [3, 3]
    assert to_multiset(warehouse.read(STAGE_TABLE).drop("hash")) == to_multiset(
        change for change in CHANGE_LOG if change[0] == 2
    )

    assert load_history(warehouse, get_changes_before(spark, 30)) == 3
    assert read_stored_history(warehouse) == build_expected_history(
        ValidityRules.GAPLESS
    )


@pytest.mark.parametrize("rules", list(ValidityRules))
def test_regular_load_restores_truncated_replaced_or_partially_deleted_history(
    spark, warehouse, rules
):
    warehouse.publish(CHANGES, get_changes_before(spark, 30))
    history.load_stored_log(warehouse, rules=rules)
    full_history = read_stored_history(warehouse)
    data_loss_scenarios = [
        lambda txn: txn.truncate(HISTORY_TABLE),
        lambda txn: txn.replace(
            HISTORY_TABLE, txn.read(HISTORY_TABLE).where("order_id != 2")
        ),
        lambda txn: txn.rewrite(
            HISTORY_TABLE, ["past-0-202305"], txn.read(HISTORY_TABLE, partitions=())
        ),
    ]
    for simulate_data_loss in data_loss_scenarios:
        with warehouse.transaction() as txn:
            simulate_data_loss(txn)
        missing_count = len(CHANGE_LOG) - warehouse.read(HISTORY_TABLE).count()
        assert history.load_stored_log(warehouse, rules=rules) == missing_count > 0
        # Under literal rules, end timestamps depend on how changes are batched, so compare only the log columns.
        column_limit = (
            len(ORDER_LOG.columns) if rules == ValidityRules.LITERAL else None
        )
        assert to_multiset(
            row[:column_limit] for row in read_stored_history(warehouse).elements()
        ) == to_multiset(r[:column_limit] for r in full_history)


def test_reconciliation_corrects_missed_changes_and_persists_across_loads(
    spark, warehouse
):
    load_history(warehouse, get_changes_before(spark, 10))
    extract_df = create_df(
        spark,
        ORDERS,
        [
            (1, "formed", at(0), at(2)),
            (2, "formed", at(0), at(1)),
            (4, "sent", None, None),
        ],
    )
    assert amendments.reconcile_history(
        warehouse, extract_df, at(11)
    ) == amendments.CorrectionCounts(1, 1, 1)
    assert load_history(warehouse, get_changes_before(spark, 30)) == 6
    assert amendments.reconcile_history(
        warehouse, extract_df, at(11)
    ) == amendments.CorrectionCounts(0, 0, 0)

    periods_df = warehouse.read(HISTORY_TABLE).select(
        "order_id", "operation_cd", "valid_from_dttm", "valid_to_dttm"
    )
    expected_corrections = [
        (1, "U", at(11), at(11)),
        (3, "D", at(11), at(12)),
        (4, "I", at(11), at(None)),
    ]
    assert to_multiset(periods_df.where("is_correction")) == to_multiset(
        expected_corrections
    )
    assert (3, "I", at(0), at(11)) in to_multiset(periods_df)


def test_rollback_leaves_no_gaps_and_reverted_changes_are_not_reloaded(
    spark, warehouse
):
    load_history(warehouse, get_changes_before(spark, 30))
    effects_df = amendments.roll_back(warehouse, at(11), at(12)).select(
        "order_id", "effect_cd", "new_valid_to_dttm"
    )
    withdrawn_rows = [(1, "withdrawn", None), (2, "withdrawn", None)]
    assert to_multiset(effects_df) == to_multiset(
        [*withdrawn_rows, (1, "extended", at(21)), (2, "reopened", at(None))]
    )

    folders = warehouse.snapshot().folders(HISTORY_TABLE)
    assert amendments.roll_back(warehouse, at(11), at(12)).isEmpty()
    assert load_history(warehouse, get_changes_before(spark, 30)) == 0
    assert warehouse.snapshot().folders(HISTORY_TABLE) == folders
    audit_df = scd2.audit_versions(
        warehouse.read(HISTORY_TABLE), ORDER_LOG.keys
    ).select("version_count", "is_sound")
    assert to_multiset(audit_df) == to_multiset([(3, True), (2, True), (3, True)])


def test_erased_orders_are_purged_from_all_files_and_not_reloaded(spark, warehouse):
    load_history(warehouse, get_changes_before(spark, 10))
    load_history(warehouse, get_changes_before(spark, 20))
    result = history.erase_orders(
        warehouse, create_df(spark, "order_id bigint", [(3,), (3,), (None,), (77,)])
    )
    assert result == history.ErasureResult(orders=1, versions=2, folders_to_remove=[])

    load_history(warehouse, get_changes_before(spark, 30))
    assert read_stored_history(warehouse) == to_multiset(
        row for row in build_expected_history(ValidityRules.GAPLESS) if row[0] != 3
    )
    files = [
        file
        for table in (HISTORY_TABLE, STAGE_TABLE)
        for file in Path(warehouse.root, table).rglob("*.parquet")
    ]
    assert {
        key
        for file in files
        for key in parquet.ParquetFile(file).read()["order_id"].to_pylist()
    } == {1, 2}


def test_erasure_reports_folders_written_by_previous_runs(spark, warehouse):
    load_history(Warehouse(spark, warehouse.root), get_changes_before(spark, 30))
    previous_folders = [
        *warehouse.snapshot().folders(HISTORY_TABLE),
        *warehouse.snapshot().folders(STAGE_TABLE),
    ]
    result = history.erase_orders(
        warehouse, create_df(spark, "order_id bigint", [(3,)])
    )
    assert not result.is_complete and result.folders_to_remove == sorted(
        previous_folders
    )


def test_load_extract_creates_versions_only_for_changed_rows(spark, warehouse):
    def load_statuses(minute: int, **statuses: str) -> int:
        rows = [(ord(name), status, None, None) for name, status in statuses.items()]
        return feeds.load_extract(warehouse, create_df(spark, ORDERS, rows), at(minute))

    assert load_statuses(0, a="sent", b="sent") == 2
    assert [load_statuses(1, a="sent"), load_statuses(1, a="sent")] == [1, 0]
    assert load_statuses(2, a="sent", b="sent") == 1
    with pytest.raises(ValueError, match="cannot follow"):
        load_statuses(1, a="delay")
    assert to_multiset(
        warehouse.read(feeds.EXTRACT_HISTORY_TABLE).drop(
            "status_nm", "create_dttm", "update_dttm"
        )
    ) == to_multiset(
        [
            (97, at(0), at(None), "0"),
            (98, at(0), at(1), "0"),
            (98, at(1), at(2), "1"),
            (98, at(2), at(None), "0"),
        ]
    )


def test_load_events_builds_history_from_arbitrary_event_table(spark, warehouse):
    def load_prices(*rows: tuple) -> int:
        prices_df = create_df(
            spark, "shop int, item string, seen timestamp_ntz, price int", rows
        )
        return feeds.load_events(
            warehouse, "prices", prices_df, ["shop", "item"], "seen", ["price"]
        )

    late_event = (1, "tea", at(5), 4)
    assert [
        load_prices((1, "tea", at(0), 3), (1, "tea", at(9), 5), (1, None, at(0), 1)),
        load_prices(late_event),
        load_prices(late_event),
    ] == [2, 1, 0]
    periods_df = warehouse.read("prices").select(
        "price", "valid_from_dttm", "valid_to_dttm"
    )
    assert to_multiset(periods_df) == to_multiset(
        [(3, at(0), at(5)), (4, at(5), at(9)), (5, at(9), at(None))]
    )


def test_sequence_number_orders_delete_before_insert_with_same_timestamp(
    spark, warehouse
):
    rows = [
        (1, None, None, at(0), "D", at(5), 1),
        (1, None, None, at(5), "I", at(5), 2),
    ]
    sequenced_df = create_df(spark, f"{SCHEMAS[CHANGES]}, serial bigint", rows)
    feed = replace(
        history.ORDER_FEED, columns=tuple(sequenced_df.columns), tie_breaks=("serial",)
    )
    with warehouse.transaction() as txn:
        layout.GaplessHistory(txn, "numbered", feed).load(sequenced_df)
    assert to_multiset(
        scd2.get_versions_as_of(warehouse.read("numbered"), at(5)).select(
            "operation_cd"
        )
    ) == to_multiset([("I",)])
