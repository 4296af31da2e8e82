"""Tests for audits and reports on a small change log, checked against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from chronomart.plans.orders import audits, cycle, history, reports
from chronomart.sources.tables import CHANGES, ORDERS
from tests.support import to_multiset, create_df

# Noon on the last Friday of a fiscal year and on the following three days.
FRI, SAT, SUN, MON = (datetime(2023, 3, 31, 12) + timedelta(days) for days in range(4))

# Order 1 is delivered and has a late-arriving Saturday change, captured on Monday. Order 2 is updated after
# cancellation. Order 5 predates the log, and an update before its delete is missing.
CHANGE_LOG = [
    (1, "created", FRI, FRI, "I", FRI),
    (1, "created", FRI, FRI, "I", FRI),
    (1, "delivered", FRI, MON, "U", MON),
    (1, "sent", FRI, SAT, "U", MON + timedelta(hours=1)),
    (2, "cancellation", SAT, SAT, "I", SAT),
    (2, "formed", SAT, SUN, "U", SUN),
    (5, "sent", None, None, "D", SUN),
]
INITIAL_SNAPSHOT = [(5, "created", None, None)]


@pytest.fixture
def log(spark):
    return create_df(spark, CHANGES, CHANGE_LOG)


def test_finds_sequence_violations(spark, log):
    violations_df = audits.find_sequence_violations(
        log, create_df(spark, ORDERS, [])
    ).select("order_id", "fault_cd")
    assert to_multiset(violations_df) == to_multiset(
        [(2, "update_after_final"), (5, "write_on_missing")]
    )


def test_summarizes_lateness_by_day(log):
    lateness_by_day = {
        row[0]: row[1:] for row in audits.summarize_lateness_by_day(log).collect()
    }
    assert lateness_by_day[date(2023, 3, 31)] == (1, 0, 0, 0, 0)
    assert lateness_by_day[date(2023, 4, 3)] == (2, 1, 1, 0, 49 * 3600 * 10**6)


def test_reconciliation_and_id_gaps(spark, log):
    source_df = create_df(
        spark, ORDERS, [(2, "delay", SAT, MON), (9, "created", MON, MON)]
    )
    assert to_multiset(
        audits.reconcile(create_df(spark, ORDERS, INITIAL_SNAPSHOT), log, source_df)
    ) == to_multiset(
        [
            (1, "only_in_replay", "delivered", None),
            (2, "different", "formed", "delay"),
            (9, "only_in_source", None, "created"),
        ]
    )
    assert to_multiset(audits.find_id_gaps(source_df, log)) == to_multiset(
        [(3, 8, 6, 1)]
    )


def test_end_of_day_backlog(log):
    backlog_df = (
        reports.compute_daily_backlog(log)
        .where("order_count > 0")
        .selectExpr("date_key % 100", "state")
    )
    first_order_states = [(31, "created"), (1, "sent"), (2, "sent"), (3, "delivered")]
    assert to_multiset(backlog_df) == to_multiset(
        [*first_order_states, (1, "cancellation"), (2, "formed"), (3, "formed")]
    )


def test_fiscal_summary(log):
    march = (1, 1, 0, 0, 0, 1)
    april = (5, 1, 3, 1, 3, 3)
    expected = {
        "2023-03": march,
        "FY2023": march,
        "2023-04": april,
        "FY2024": april,
        "all": (6, 2, 3, 1, 3, 3),
    }
    assert {
        row[0]: row[1:] for row in reports.build_fiscal_summary(log).collect()
    } == expected


def test_cohorts_and_lead_times(log):
    assert to_multiset(reports.build_weekly_cohorts(log)) == to_multiset(
        [(2023, 13, 2, 1, 1, 72.0)]
    )
    assert to_multiset(reports.compute_delivery_lead_times(log)) == to_multiset(
        [(1, FRI, MON, 3, 1, 2024)]
    )


@pytest.mark.parametrize("rules", list(history.ValidityRules))
def test_report_counts_orders_by_latest_change(spark, warehouse, log, rules):
    stale_delete_df = create_df(
        spark, CHANGES, [(2, "cancellation", SAT, SAT, "D", MON)]
    )
    history.load_history(warehouse, log.union(stale_delete_df), rules)
    report_df = cycle.publish_report(warehouse).select(
        "state", "order_count", "mean_hours_unchanged"
    )
    assert to_multiset(report_df) == to_multiset(
        [("delivered", 1, 1.0), ("deleted", 2, 13.0)]
    )
