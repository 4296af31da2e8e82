"""Validate samples and sketches against exact counts, and evaluate models on held-out data."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from chronomart.operators.classifier import Classifier, ClassifierMetrics
from chronomart.plans.customers import links, profiling
from chronomart.plans.orders import changes, estimates, states, states_sql
from chronomart.plans.orders.model import read_log
from chronomart.sources.tables import CHANGES, CONTACTS, LINKS, PARTIES, read_tables
from chronomart.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, to_multiset, connect_duckdb, create_df


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir: str, sql: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def compute_holdout_auc(scored_df, probability_col: str) -> float:
    """Compute ROC AUC on held-out rows as the fraction of positive-negative pairs ranked correctly."""
    rows = (
        scored_df.where("is_held_out AND label IS NOT NULL")
        .select("label", probability_col)
        .collect()
    )
    assert len(rows) >= 500
    positives, negatives = (
        np.sort([score for label, score in rows if label == target_label])
        for target_label in (True, False)
    )
    return (
        (
            np.searchsorted(negatives, positives, "left")
            + np.searchsorted(negatives, positives, "right")
        ).mean()
        / 2
        / len(negatives)
    )


def assert_valid_probabilities(scored_df, probability_col: str) -> None:
    assert scored_df.where(
        f"{probability_col} IS NULL OR NOT {probability_col} BETWEEN 0 AND 1"
    ).isEmpty()


def test_sample_contains_full_history_for_ten_percent_of_orders(
    spark, warehouse, data_dir
):
    orders_df = changes.order_key_sample(spark, data_dir)
    row_counts_sql = "SELECT order_id, count(*) row_count FROM order_data_changes WHERE order_id IS NOT NULL GROUP BY ALL"
    assert_matches_sql(orders_df.drop("is_sampled"), row_counts_sql, data_dir)
    sampled = to_multiset(orders_df.where("is_sampled").drop("is_sampled"))
    total = orders_df.count()
    assert abs(len(sampled) - total / 10) <= 1 + 1.5 * math.sqrt(total)
    assert (
        to_multiset(
            changes.write_sample(warehouse, read_log(spark, data_dir))
            .groupBy("order_id")
            .count()
        )
        == sampled
    )


def test_active_order_estimates_are_within_five_percent(spark, data_dir):
    exact_rows = query_exact_results(
        data_dir,
        """WITH seen AS (SELECT updated_dttm::DATE AS day, order_id, count(*) AS n
                         FROM order_data_changes WHERE order_id IS NOT NULL GROUP BY ALL)
           SELECT today, sum(n) FILTER (day = today), count(*) FILTER (day = today),
                  count(DISTINCT order_id) FILTER (day > today - 30),
                  count(DISTINCT order_id) FILTER (year(day + INTERVAL 9 MONTH) = year(today + INTERVAL 9 MONTH))
           FROM (SELECT DISTINCT day AS today FROM seen) JOIN seen ON day <= today GROUP BY ALL ORDER BY today""",
    )
    for estimated, exact in zip(
        sorted(estimates.approx_active_orders(spark, data_dir).collect()),
        exact_rows,
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_dwell_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"WITH {states_sql.TRANSITIONS_CTES} SELECT from_state, list(seconds) FROM moves GROUP BY ALL"
    dwell_times = {
        state: np.array(seconds)
        for state, seconds in query_exact_results(data_dir, sql)
        if state != "deleted"
    }
    rows = estimates.approx_status_dwell_quantiles(spark, data_dir).collect()
    assert {row.state: row.wait_count for row in rows} == {
        state: len(seconds) for state, seconds in dwell_times.items()
    }
    for state, count, *quantiles in rows:
        for quantile_level, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (dwell_times[state] < estimate).sum() <= (
                quantile_level + 0.005
            ) * count + 1
            assert (dwell_times[state] <= estimate).sum() >= (
                quantile_level - 0.005
            ) * count - 1


def test_heavy_hitters_include_all_frequent_values_and_exclude_rare_values(
    spark, data_dir
):
    sql = "SELECT contact_desc, count(*) FROM counterparty_contact WHERE contact_desc IS NOT NULL GROUP BY ALL"
    counts = dict(query_exact_results(data_dir, sql))
    total = sum(counts.values())
    heavy_hitters = profiling.approx_hot_numbers(spark, data_dir).collect()
    assert {value for value, count in counts.items() if count > 0.002 * total} <= {
        row[0] for row in heavy_hitters
    }
    for value, estimate, total_rows in heavy_hitters:
        assert (
            counts[value] >= 0.001 * total
            and abs(estimate - counts[value]) <= 0.001 * total
        )
        assert total_rows == total


def test_source_overlap_error_is_within_one_percent_of_union_size(spark, data_dir):
    sql = "SELECT lower(src_cd), list(contact_desc) FROM counterparty_contact WHERE contact_desc NOTNULL GROUP BY 1"
    values_by_source = {
        source: set(values) for source, values in query_exact_results(data_dir, sql)
    }
    pairs = profiling.approx_source_number_overlap(spark, data_dir).collect()
    assert len({(a, b) for a, b, *_ in pairs if a < b}) == len(pairs) == 10
    for a, b, *estimated in pairs:
        union_size = len(values_by_source[a] | values_by_source[b])
        assert estimated == pytest.approx(
            [union_size, len(values_by_source[a] & values_by_source[b])],
            abs=max(2, union_size / 100),
        )


def test_source_overlap_stays_accurate_beyond_sketch_capacity(spark):
    contacts_df = spark.range(3_000_000).selectExpr(
        "string(id % 1600000) AS contact_desc",
        "if(id < 1500000, 'MDMP', 'wayn') AS src_cd",
    )
    row = (
        profiling.estimate_source_overlap(contacts_df)
        .where("source_a = 'mdmp' AND source_b = 'wayn'")
        .first()
    )
    assert row[2:] == pytest.approx((1_600_000, 1_400_000), abs=16_000)


def test_outcome_probabilities_match_markov_chain_iteration(spark, data_dir):
    transition_counts = query_exact_results(
        data_dir,
        f"WITH {states_sql.TRANSITIONS_CTES} SELECT from_state, to_state, count(*) FROM moves GROUP BY ALL",
    )
    outcomes = ("delivered", "cancellation", "deleted")
    transition_counts = [
        transition for transition in transition_counts if transition[0] not in outcomes
    ]
    outgoing_counts = {
        state: sum(n for source, _, n in transition_counts if source == state)
        for state, _, _ in transition_counts
    }
    rows = states.order_outcome_probabilities(spark, data_dir).collect()
    assert {row.state: row.move_count for row in rows} == outgoing_counts
    for state, _, *probabilities in rows:
        distribution = {state: 1.0}
        for _ in range(500):
            next_distribution = {
                outcome: distribution.get(outcome, 0) for outcome in outcomes
            }
            for source, target, n in transition_counts:
                next_distribution[target] = (
                    next_distribution.get(target, 0)
                    + distribution.get(source, 0) * n / outgoing_counts[source]
                )
            distribution = next_distribution
        assert probabilities == pytest.approx(
            [distribution[outcome] for outcome in outcomes], abs=1e-12
        )


def test_closed_cycles_and_dead_end_states_reach_no_outcome(spark):
    status_histories = [
        ["created", "delay", "delay"],
        ["created", "delivered"],
        ["created", "sent"],
        ["created", "created"],
    ]
    change_log = [
        (order_id, status, None, None, "U", datetime(2023, 1, 1, hour))
        for order_id, history in enumerate(status_histories)
        for hour, status in enumerate(history)
    ]
    rows_by_state = {
        row[0]: row[1:]
        for row in states.compute_outcome_probabilities(
            create_df(spark, CHANGES, change_log)
        ).collect()
    }
    assert rows_by_state == {
        "created": pytest.approx((4, 1 / 3, 0, 0)),
        "delay": (1, 0, 0, 0),
    }


def test_cancellation_model_scores_every_eligible_order(spark, data_dir, large_dir):
    scored_df = estimates.order_cancellation_model(spark, data_dir)
    eligible_orders_sql = """
        SELECT order_id, create_dttm,
               CASE WHEN bool_or(status_nm = 'cancellation') THEN true
                    WHEN bool_or(status_nm = 'delivered') THEN false END AS label, order_id % 5 = 0 AS is_held_out
        FROM order_data_changes WHERE order_id IS NOT NULL AND create_dttm IS NOT NULL GROUP BY order_id, create_dttm
        HAVING bool_or(operation_cd = 'U' AND update_dttm IS NOT NULL AND status_nm IN ('formed', 'sent', 'delay'))"""
    assert_matches_sql(scored_df.drop("p_cancel"), eligible_orders_sql, data_dir)
    assert_valid_probabilities(scored_df, "p_cancel")
    assert data_dir != large_dir or compute_holdout_auc(scored_df, "p_cancel") >= 0.72


def test_contact_model_scores_every_contact(spark, data_dir, large_dir):
    scored_df = profiling.contact_quality_model(spark, data_dir)
    labeled_contacts_sql = """SELECT *, contains(lower(contact_quality_code), 'good') AS label,
                         (counterparty_rk % 5 = 0) IS TRUE AS is_held_out FROM counterparty_contact"""
    assert_matches_sql(scored_df.drop("p_good"), labeled_contacts_sql, data_dir)
    assert_valid_probabilities(scored_df, "p_good")
    assert data_dir != large_dir or compute_holdout_auc(scored_df, "p_good") >= 0.75


def test_link_model_scores_every_candidate_and_queues_best_match_for_review(
    spark, warehouse, data_dir, large_dir
):
    scored_df = links.suggest_links(
        warehouse, *read_tables(spark, data_dir, CONTACTS, PARTIES, LINKS)
    )
    candidate_pairs_sql = """
        WITH held AS (
            SELECT *, EXISTS (FROM counterparty p WHERE p.counterparty_rk = rk AND src_cd = 'MDMP') AS is_master
            FROM (SELECT DISTINCT counterparty_rk AS rk, contact_desc FROM counterparty_contact WHERE rk NOTNULL)
            QUALIFY count(*) OVER (PARTITION BY contact_desc) <= 10)
        SELECT p.rk AS counterparty_rk, m.rk AS master_rk, count(*) AS shared_count,
               (SELECT bool_or(uniq_counterparty_rk = m.rk) FROM counterparty_x_uniq_counterparty l
                WHERE l.counterparty_rk = p.rk AND src_cd = 'MDMP') AS label, p.rk % 5 = 0 AS is_held_out
        FROM held p JOIN held m USING (contact_desc) WHERE m.is_master AND NOT p.is_master GROUP BY p.rk, m.rk"""
    assert_matches_sql(scored_df.drop("p_same"), candidate_pairs_sql, data_dir)
    assert_valid_probabilities(scored_df, "p_same")
    best_scores_df = (
        scored_df.where("label IS NULL").groupBy("counterparty_rk").max("p_same")
    )
    assert to_multiset(
        warehouse.read(links.REVIEW_QUEUE).select("counterparty_rk", "p_same")
    ) == to_multiset(best_scores_df)
    if data_dir == large_dir:
        auc = compute_holdout_auc(scored_df, "p_same")
        assert auc >= 0.7
        assert links.SAME_PARTY_CLASSIFIER.held_out_quality(
            scored_df
        ).auc == pytest.approx(auc, rel=1e-12)


def test_persisted_model_scores_in_later_run_without_label_leakage(spark, warehouse):
    model = Classifier("weights", {"colour": "colour"}, "p")
    schema = "colour string, label boolean, is_held_out boolean"
    examples = [("red", True, False), (None, False, False)] * 20 + [
        ("red", False, True),
        (None, True, True),
    ] * 500
    model.train(warehouse, create_df(spark, schema, examples))

    scored_df = model.score(
        Warehouse(spark, warehouse.root),
        create_df(spark, schema, [*examples, ("unseen", None, True)]),
    )
    probabilities = dict(scored_df.select("colour", "p").distinct().collect())
    assert (
        probabilities[None] < 0.2 < probabilities["unseen"] < 0.8 < probabilities["red"]
    )
    assert model.held_out_quality(scored_df) == ClassifierMetrics(examples=1000, auc=0)


def test_classifier_learns_rare_values_of_high_cardinality_feature(spark, warehouse):
    model = Classifier("weights", {"code": "code"}, "p")
    common_df = spark.range(15_000).selectExpr(
        "id % 5000 AS code", "id % 2 = 0 AS label"
    )
    rare_df = spark.range(-2, 0).selectExpr("id AS code", "id = -1 AS label")
    model.train(
        warehouse, common_df.union(rare_df).selectExpr("*", "false AS is_held_out")
    )
    probabilities = dict(model.score(warehouse, rare_df).select("code", "p").collect())
    assert probabilities[-2] < 0.3 and probabilities[-1] > 0.7


def test_forecast_outperforms_historical_mean_baseline(spark, large_dir):
    sql = """SELECT updated_dttm::DATE, operation_cd, count(*)
             FROM (SELECT DISTINCT * FROM order_data_changes) GROUP BY ALL"""
    counts = {
        (day, operation): count
        for day, operation, count in query_exact_results(large_dir, sql)
    }
    history_start = min(counts)[0]
    holdout_start = max(counts)[0] - timedelta(27)
    rows = estimates.daily_change_forecast(spark, large_dir).collect()
    holdout_keys = [
        (holdout_start + timedelta(offset), operation)
        for offset in range(28)
        for operation in "IUD"
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*key, counts.get(key, 0)) for key in holdout_keys
    )

    history_totals = {
        code: sum(
            n for (day, op), n in counts.items() if op == code and day < holdout_start
        )
        for code in "IUD"
    }
    baseline_error = sum(
        abs(
            row.actual_count
            - history_totals[row.operation_cd] / (holdout_start - history_start).days
        )
        for row in rows
    )
    assert (
        sum(abs(row.actual_count - row.forecast_count) for row in rows)
        <= 0.5 * baseline_error
    )


@pytest.mark.parametrize("past_days", [0, 3, 70])
def test_forecast_ignores_future_data_and_is_non_negative(spark, past_days):
    forecast_start = date(2023, 5, 1)

    def run_forecast(future_count: int) -> dict:
        volumes = [
            (forecast_start + timedelta(day), "U", -day if day < 0 else future_count)
            for day in range(-past_days, 28)
        ]
        volumes_df = create_df(
            spark,
            "capture_date date, operation_cd string, actual_count bigint",
            volumes,
        )
        rows = estimates.forecast_volumes(
            volumes_df, forecast_start - timedelta(past_days), forecast_start
        ).collect()
        return {row[:2]: row.forecast_count for row in rows}

    baseline_forecast = run_forecast(0)
    assert len(baseline_forecast) == 84 and min(baseline_forecast.values()) >= 0
    assert run_forecast(10_000) == pytest.approx(baseline_forecast)


def test_forecast_uses_full_history_and_is_stable_when_a_day_is_added(spark):
    forecast_start = date(2023, 5, 1)

    def compute_mean_forecast(past_days: int, oldest_day_spike: int = 0) -> float:
        counts = {
            day: 3000 + 10 * day + oldest_day_spike * (day == -past_days)
            for day in range(-past_days, 0)
        }
        volumes = [
            (forecast_start + timedelta(day), "U", count)
            for day, count in counts.items()
        ]
        volumes_df = create_df(
            spark,
            "capture_date date, operation_cd string, actual_count bigint",
            volumes,
        )
        forecast_df = estimates.forecast_volumes(
            volumes_df, forecast_start - timedelta(past_days), forecast_start
        ).where("operation_cd = 'U'")
        return forecast_df.selectExpr("avg(forecast_count)").first()[0]

    assert compute_mean_forecast(56) == pytest.approx(
        compute_mean_forecast(55), rel=0.002
    )
    assert compute_mean_forecast(280) == pytest.approx(3135, rel=0.01)
    assert compute_mean_forecast(280) != pytest.approx(
        compute_mean_forecast(280, oldest_day_spike=5000), abs=0.5
    )
