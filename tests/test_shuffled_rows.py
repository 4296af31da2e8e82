"""Tests that order history jobs shuffle no more records or bytes per version than necessary."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from chronomart.operators.sequence import (
    MIN_SLICE_ROWS_SETTING,
    lead_value,
    build_sliced_window,
)
from chronomart.plans.orders import amendments, history
from tests.support import to_multiset, settings, collect_task_metrics

VERSIONS, ORDERS = 20_000, 20


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.chronomart.rowsPerTask": "20000",
        },
    ):
        yield


@pytest.fixture
def log(spark):
    """Return a change log with one change per second, half of them before 2023."""
    return spark.range(0, VERSIONS, 1, 2).selectExpr(
        f"id % {ORDERS} AS order_id",
        "'formed' AS status_nm",
        "TIMESTAMP_NTZ '2022-12-01 00:00:00' AS create_dttm",
        f"TIMESTAMP_NTZ '2023-01-01 00:00:00' + INTERVAL 1 SECOND * (id - {VERSIONS // 2}) AS update_dttm",
        "'U' AS operation_cd",
        "update_dttm AS updated_dttm",
    )


def measure_shuffle_per_version(
    spark, job: Callable[[], object], unit: str = "Records"
) -> float:
    return (
        sum(
            task["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
            for task in collect_task_metrics(spark, job)
        )
        / VERSIONS
    )


def test_key_ranges_span_few_tasks_and_skewed_ranges_are_split(spark):
    df = spark.range(20_000).selectExpr(
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id div 8 END AS key", "id"
    )
    with settings(
        spark, {MIN_SLICE_ROWS_SETTING: "1", "spark.chronomart.rowsPerTask": "1000"}
    ):
        windowed_df = (
            build_sliced_window(df, ["key"], ["id"], ranges="key div 20")
            .add(next=lead_value("id"))
            .rows
        )
        rows = windowed_df.withColumn("task", F.spark_partition_id()).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        df.selectExpr("*", "lead(id) OVER (PARTITION BY key ORDER BY id)")
    )
    assert max(to_multiset(row.task for row in rows).values()) < 2500
    range_task_pairs = {(row.key // 20, row.task) for row in rows if row.key}
    assert len(range_task_pairs) < len(
        {range_id for range_id, _ in range_task_pairs}
    ) + len({task for _, task in range_task_pairs})


def test_load_shuffles_changes_once_to_stage_and_once_to_write(spark, warehouse, log):
    assert (
        measure_shuffle_per_version(spark, lambda: history.load_history(warehouse, log))
        < 2.1
    )
    staged_df = warehouse.read(history.STAGE_TABLE)
    assert to_multiset(
        warehouse.read(history.HISTORY_TABLE).select(*staged_df.columns)
    ) == to_multiset(staged_df)


def test_first_reconciliation_shuffles_history_once(spark, warehouse, log):
    history.load_history(warehouse, log)
    extract_df = log.limit(ORDERS).select(*history.ORDER_LOG.row_columns)
    extracted_at = datetime(2022, 12, 15)
    assert (
        measure_shuffle_per_version(
            spark,
            lambda: amendments.reconcile_history(warehouse, extract_df, extracted_at),
        )
        < 1.1
    )
    assert to_multiset(
        warehouse.read(history.HISTORY_TABLE).select(history.IS_CORRECTION)
    ) == {(False,): VERSIONS, (True,): ORDERS}


def test_late_batch_shuffles_affected_versions_once_to_compare_and_once_to_write(
    spark, warehouse, log
):
    history.load_history(warehouse, log.where("second(updated_dttm) > 0"))
    with warehouse.transaction() as txn:
        late_df = log.where("second(updated_dttm) = 0")
        assert (
            measure_shuffle_per_version(
                spark, lambda: history.merge_changes(txn, late_df)
            )
            < 2.1
        )
    assert warehouse.read(history.HISTORY_TABLE).count() == VERSIONS


def test_incremental_load_shuffles_new_versions_once_after_comparison(
    spark, warehouse, log
):
    history.load_history(warehouse, log.where("year(updated_dttm) < 2023"))
    assert (
        measure_shuffle_per_version(spark, lambda: history.load_history(warehouse, log))
        < 2.1
    )
    assert warehouse.read(history.HISTORY_TABLE).count() == VERSIONS


def test_repair_shuffles_history_once(spark, warehouse, log):
    history.backfill_history(warehouse, log)
    rows_before = to_multiset(
        warehouse.read(history.HISTORY_TABLE).select(*log.columns, "hash")
    )
    assert (
        measure_shuffle_per_version(spark, lambda: history.repair_history(warehouse))
        < 1.1
    )
    assert (
        to_multiset(warehouse.read(history.HISTORY_TABLE).select(*log.columns, "hash"))
        == rows_before
    )


def test_literal_load_of_stored_log_shuffles_once_to_stage_and_once_to_write(
    spark, warehouse, log
):
    warehouse.publish("log", log)
    assert (
        measure_shuffle_per_version(
            spark,
            lambda: history.load_stored_log(
                warehouse, "log", history.ValidityRules.LITERAL
            ),
        )
        < 2.1
    )
    assert warehouse.read(history.HISTORY_TABLE).count() == VERSIONS


def test_literal_incremental_load_closes_versions_without_extra_shuffle(
    spark, warehouse, log
):
    history.load_history(
        warehouse, log.where("year(updated_dttm) < 2023"), history.ValidityRules.LITERAL
    )
    assert (
        measure_shuffle_per_version(
            spark,
            lambda: history.load_history(warehouse, log, history.ValidityRules.LITERAL),
        )
        < 2.1
    )
    assert (
        warehouse.read(history.HISTORY_TABLE)
        .where("year(valid_to_dttm) = 2023")
        .count()
        == ORDERS
    )


def test_erasure_preserves_row_hashes_without_shuffling_them(spark, warehouse, log):
    history.load_history(warehouse, log)
    expected = to_multiset(warehouse.read(history.HISTORY_TABLE).where("order_id > 0"))
    erased_ids_df = spark.range(1).toDF("order_id")
    # The row hash alone would take 32 bytes per row in each of the two shuffles.
    assert (
        measure_shuffle_per_version(
            spark, lambda: history.erase_orders(warehouse, erased_ids_df), "Bytes"
        )
        < 2 * 32
    )
    assert to_multiset(warehouse.read(history.HISTORY_TABLE)) == expected
