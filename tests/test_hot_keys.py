"""Test that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from chronomart.operators import groups, joins
from chronomart.operators import sequence as steps
from chronomart.operators.joins import (
    flag_matches,
    semi_join,
    profile_hot_keys,
    lookup_join,
    anti_join,
    null_safe_join,
    prefilter_by_keys,
)
from chronomart.operators.mutations import assign_surrogate_keys
from chronomart.operators.sequence import build_sliced_window
from chronomart.plans.customers.model import LOAD_DATE
from chronomart.plans.customers.phones import find_unreachable_individuals
from chronomart.plans.orders.history import ERASED_ORDERS_TABLE, exclude_erased_orders
from chronomart.sources.tables import (
    CHANGES,
    CONTACTS,
    LINKS,
    PARTIES,
    PARTY_TYPES,
    read_table,
    read_tables,
)
from tests.support import to_multiset, create_df, get_physical_plan, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def generate_skewed_rows(seed: int) -> list[tuple]:
    """Generate (key, time, value) rows with two hot keys (1 and null) and mostly null values."""
    rng = random.Random(seed)
    return [
        (
            rng.choice([1, None, rng.randrange(2, 60)]),
            time,
            rng.randrange(100) if rng.random() < 0.05 else None,
        )
        for time in rng.sample(range(5000), 900)
    ]


def get_max_partition_size(df) -> int:
    return (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("n").alias("n"))
        .agg(F.max("n"))
        .first()[0]
    )


@pytest.mark.parametrize("least_rows", ["1", "1000000"], ids=["sliced", "whole"])
def test_window_functions_match_python_reference(spark, least_rows):
    rows = generate_skewed_rows(1)
    has_value = F.col("value").isNotNull()
    with settings(spark, {steps.MIN_SLICE_ROWS_SETTING: least_rows}):
        df = create_df(spark, "key int, time int, value int", rows + rows[:200])
        window = build_sliced_window(df, ["key"], ["time"], distinct=True)
    assert (window.is_hot is not None) == (least_rows == "1")
    result = window.add(
        after=steps.lead_value("value"),
        before=steps.lag_value("value"),
        first=steps.first_value("time"),
        seen=steps.last_non_null("value"),
        seen_before=steps.last_non_null("value", inclusive=False),
        peak=steps.running_max("value"),
    ).add(
        n=steps.position(),
        so_far=steps.running_count(has_value),
        in_all=steps.total_count(has_value),
    )

    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (row[0] or 0, row[1])), key=lambda row: row[0]
    ):
        group = list(group)
        padded = [None, *(value for _, _, value in group), None]
        for n, row in enumerate(group, start=1):
            prior_values, running_values, all_values = (
                [v for v in padded[:end] if v is not None] for end in (n, n + 1, None)
            )
            window_values = (
                padded[n + 1],
                padded[n - 1],
                group[0][1],
                [None, *running_values][-1],
                [None, *prior_values][-1],
            )
            expected.append(
                (
                    *row,
                    *window_values,
                    max(running_values, default=None),
                    n,
                    len(running_values),
                    len(all_values),
                )
            )
    assert to_multiset(result.rows) == to_multiset(expected)


@pytest.mark.parametrize(
    "key, time",
    [
        ("if(id % 2 = 0, 0, id)", "id"),
        ("if(id % 2 = 0, NULL, id)", "id"),
        ("if(id % 2 = 0, 0, id)", "0"),
    ],
    ids=["one key", "the null key", "one key at one instant"],
)
def test_hot_key_sort_is_distributed_across_tasks(spark, key, time):
    df = spark.range(200_000).selectExpr(f"{key} AS key", f"{time} AS time", "id")
    with settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = (
            build_sliced_window(df, ["key"], ["time", "id"])
            .add(n=steps.position())
            .rows
        )
        assert get_max_partition_size(numbered_df) < 60_000
        assert numbered_df.agg(F.max("n")).first()[0] == 100_000


def test_duplicates_are_partially_aggregated_before_shuffle(spark):
    df = spark.range(200_000).selectExpr("if(id % 2 = 0, 0, id) AS key", "0 AS time")
    numbered_df = (
        build_sliced_window(df, ["key"], ["time"], distinct=True)
        .add(n=steps.position())
        .rows
    )
    plan = get_physical_plan(numbered_df)
    assert plan.rindex("HashAggregate") > plan.rindex("Exchange")
    assert numbered_df.count() == 100_001


def test_surrogate_keys_are_assigned_in_parallel_without_gaps(spark):
    df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS asked")
    with settings(spark, NO_COALESCE_SETTINGS):
        keyed_df = assign_surrogate_keys(df, "n", 101, ["asked"])
        assert get_max_partition_size(keyed_df) < 8_000
        assert [row.n for row in keyed_df.orderBy("asked").collect()] == list(
            range(101, 20_101)
        )


def test_lookup_join_between_aggregations_uses_aqe_skew_join(spark):
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 1, id % 1000) AS key", "xxhash64(id) AS value"
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        joined_df = lookup_join(
            df, df.groupBy("key").agg(F.max("value").alias("top")), ["key"]
        )
        counts_df = joined_df.groupBy("key").agg(
            F.count_if(F.col("value") < F.col("top"))
        )
        assert len(counts_df.collect()) == 500
        assert "skew=true" in get_physical_plan(counts_df)


@pytest.mark.parametrize(
    "key, value, tasks",
    [("1", "0", 32), ("NULL", "0", 32), ("1", "id", 1)],
    ids=["copies of one row", "null keys", "one key in one file"],
)
def test_hot_keys_are_salted_with_default_shuffle_partitions_and_aqe_disabled(
    spark, key, value, tasks
):
    df = spark.range(0, 200_000, 1, tasks).selectExpr(
        f"if(id % 2 = 0, {key}, id) AS key", f"{value} AS n"
    )
    with settings(
        spark,
        {
            **LARGE_TABLE_SETTINGS,
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = lookup_join(
            df,
            spark.range(1000).toDF("key"),
            ["key"],
            "left",
            *profile_hot_keys(df, ["key"]),
        )
        assert get_max_partition_size(joined_df) < 20_000


@pytest.mark.parametrize(
    "table, key",
    [
        (CHANGES, {"order_id": "1"}),
        (CONTACTS, {"counterparty_rk": "1"}),
        (
            CONTACTS,
            {
                "contact_desc": "'+70000000000'",
                "effective_to_date": "DATE '2999-12-31'",
            },
        ),
    ],
    ids=["the monitoring order", "the walk-in customer", "the placeholder number"],
)
def test_sample_table_hot_keys_are_salted_with_default_shuffle_partitions(
    spark, data_root, table, key
):
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        [profile] = profile_hot_keys(
            read_table(spark, f"{data_root}/sf0.1", table), list(key)
        )
    hot_key_df = spark.range(1).withColumns(
        {name: F.expr(value) for name, value in key.items()}
    )
    assert hot_key_df.selectExpr(profile.ways_for(list(key))).first()[0] >= 8


def test_profiles_multiple_keys_in_one_pass_and_builds_join_lazily(spark):
    df = spark.range(8000).selectExpr("id", "if(id % 2 = 0, 1, id) AS key")
    uniform_profile, skewed_profile = profile_hot_keys(df, ["id"], ["key"])
    assert (
        uniform_profile.rows,
        uniform_profile.ways,
        list(skewed_profile.ways.values()),
    ) == (8000, {}, [9])
    failing_df = df.where(F.raise_error("was run").isNull())
    assert "_salt" in get_physical_plan(
        lookup_join(failing_df, df.select("key"), ["key"], hot=skewed_profile)
    )


def test_contacts_are_not_reaggregated_for_skew_profiling(spark, sample_dir):
    contacts_df, *master_data = read_tables(
        spark, sample_dir, CONTACTS, LINKS, PARTIES, PARTY_TYPES
    )
    failing_df = contacts_df.where(F.raise_error("was run").isNull())
    assert (
        "reason_cd"
        in find_unreachable_individuals(failing_df, *master_data, LOAD_DATE).columns
    )


def test_erased_orders_are_excluded_with_salted_join(spark, warehouse):
    warehouse.publish(
        ERASED_ORDERS_TABLE, create_df(spark, "order_id bigint", [(1,), (7,)])
    )
    rows = generate_skewed_rows(4)
    filtered_df = exclude_erased_orders(
        warehouse.snapshot(),
        create_df(spark, "order_id bigint, time int, value int", rows),
    )
    assert "_salt" in get_physical_plan(filtered_df)
    assert to_multiset(filtered_df) == to_multiset(
        row for row in rows if row[0] not in (1, 7)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = create_df(
        spark, "key int, time int, value int", generate_skewed_rows(3)
    ).repartition(8, "time")
    lookup_df = create_df(
        spark, "key bigint, name string", [(1, "a"), (1, "b"), (7, "c"), (None, "d")]
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how, *profile_hot_keys(df, ["key"]))
    assert "_salt" in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))


def test_null_keys_match_only_in_null_safe_join(spark):
    df = create_df(spark, "k int", [(1,), (1,), (2,), (None,)])
    keys_df = create_df(spark, "k int", [(1,), (1,), (None,)])
    assert to_multiset(semi_join(df, keys_df, ["k"])) == to_multiset([(1,), (1,)])
    assert to_multiset(anti_join(df, keys_df, ["k"])) == to_multiset([(2,), (None,)])
    assert to_multiset(flag_matches(df, keys_df, ["k"], "found")) == to_multiset(
        [(1, True), (1, True), (2, False), (None, False)]
    )
    assert to_multiset(null_safe_join(df, keys_df, ["k"], "left_anti")) == to_multiset(
        [(2,)]
    )


@pytest.mark.parametrize(
    "words, most_others",
    [(1, 95_000), (420, 10_000), (2100, 400), (joins.SCREEN_WORDS, 0)],
)
def test_prefilter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(joins, "SCREEN_WORDS", words)
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 20).selectExpr("int(id) AS id")
    counts_by_match = dict(
        prefilter_by_keys(df, keys_df, ["id"])
        .groupBy(F.expr("id % 20 = 0"))
        .count()
        .collect()
    )
    assert counts_by_match[True] == 5000
    assert counts_by_match.get(False, 0) <= most_others


def test_median_is_exact_across_slices(spark, small_slices):
    rows = [
        (key, time, None if time % 11 == 0 else time % 97)
        for key, time, _ in generate_skewed_rows(2)
    ]
    medians_df = groups.exact_median(
        create_df(spark, "key int, time int, value int", rows),
        ["key"],
        "value",
        ["time"],
    )
    non_null_pairs = [(key, value) for key, _, value in rows if value is not None]
    assert dict(medians_df.collect()) == {
        key: statistics.median(v for k, v in non_null_pairs if k == key)
        for key, _ in non_null_pairs
    }


def test_row_replication_is_distributed_across_tasks(spark):
    with settings(spark, NO_COALESCE_SETTINGS):
        df = create_df(spark, "name string, copies bigint", [("b", 95_001), ("a", 2)])
        replicated_df = groups.replicate_sorted(df, "copies", ["name"], "n")
        assert get_max_partition_size(replicated_df) <= 2 * groups.COPIES_PER_CHUNK
        assert replicated_df.toArrow()["n"].to_pylist() == [1, 2, *range(1, 95_002)]
