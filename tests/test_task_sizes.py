"""Tests that the number of rows sorted per task stays bounded even when the session has few shuffle partitions."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from chronomart.plans.customers import phones
from chronomart.plans.orders import audits, states
from chronomart.sources.tables import CHANGES, CONTACTS, REQUESTS
from tests.awkward_tables import write_tables
from tests.support import to_multiset, settings, collect_task_metrics

ROWS, ROWS_PER_TASK = 12_000, 500
SMALL_TASK_SETTINGS = {"spark.chronomart.rowsPerTask": str(ROWS_PER_TASK)}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write input tables with four changes per order and four synthetic phone numbers per party."""
    timestamps = [datetime(2023, 1, 1) + timedelta(seconds=n) for n in range(ROWS)]
    steps = [("created", "I"), ("formed", "U"), ("delivered", "U"), ("sent", "U")]
    changes = [
        (n // 4, steps[n % 4][0], timestamps[0], ts, steps[n % 4][1], ts)
        for n, ts in enumerate(timestamps)
    ]
    requests = [(n, "update", n // 4, 1, timestamps[n]) for n in range(0, ROWS, 101)]
    contacts = [
        (
            n // 4,
            f"+7{n:010d}",
            "HomePhone",
            "good",
            True,
            "MDMP",
            date(2020, 1 + n % 4, 1),
            date(2021, 9 - n % 4, 1),
        )
        for n in range(ROWS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("sizes"),
        {CHANGES: changes, REQUESTS: requests, CONTACTS: contacts},
    )


def assert_tasks_scale_with_row_count(spark, query, data_dir: str) -> None:
    results = []
    with settings(spark, SMALL_TASK_SETTINGS):
        task_metrics = collect_task_metrics(
            spark, lambda: results.append(to_multiset(query(spark, data_dir)))
        )
    record_counts = [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics
    ]
    assert sum(count for count in record_counts if count < 2 * ROWS_PER_TASK) >= ROWS
    assert results[0] and results[0] == to_multiset(query(spark, data_dir))


def test_main_phone_timeline_has_bounded_task_size(spark, data_dir):
    assert_tasks_scale_with_row_count(spark, phones.main_phone_timeline, data_dir)


def test_status_transitions_have_bounded_task_size(spark, data_dir):
    assert_tasks_scale_with_row_count(spark, states.order_status_transitions, data_dir)


def test_request_status_lookup_has_bounded_task_size(spark, data_dir):
    assert_tasks_scale_with_row_count(spark, states.request_status_lookup, data_dir)


def test_lifecycle_facts_have_bounded_task_size(spark, data_dir):
    assert_tasks_scale_with_row_count(spark, states.order_lifecycle_facts, data_dir)


def test_sequence_audit_has_bounded_task_size(spark, data_dir):
    assert_tasks_scale_with_row_count(spark, audits.change_sequence_audit, data_dir)


def test_outcome_probabilities_have_bounded_task_size(spark, data_dir):
    assert_tasks_scale_with_row_count(
        spark, states.order_outcome_probabilities, data_dir
    )
