"""Test that incremental loads read only the data affected by a batch, regardless of history size."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame, SparkSession

from chronomart.operators import cdc
from chronomart.plans.customers import mart, model
from chronomart.plans.loading import KEYS_PER_RANGE_SETTING
from chronomart.plans.orders import feeds, history
from chronomart.sources.tables import (
    CHANGES,
    CONTACTS,
    LINKS,
    ORDERS,
    PARTY_TYPES,
    REQUESTS,
)
from chronomart.sources.warehouse import Warehouse
from chronomart.streaming import changes, contacts, orders
from tests.support import (
    to_multiset,
    create_df,
    get_physical_plan,
    count_rows_read,
    settings,
)

NOW = datetime(2024, 6, 1)
CHANGE = (7, "sent", None, NOW, "U", NOW)
CONTACT = (
    7,
    "+70000000007",
    "HomePhone",
    "good",
    True,
    "MDMP",
    date(2023, 1, 1),
    date(2999, 12, 31),
)


@pytest.fixture(autouse=True)
def small_partitions(spark, monkeypatch):
    monkeypatch.setattr(mart, "_CONTACTS_PER_PARTITION", 1001)
    with settings(spark, {KEYS_PER_RANGE_SETTING: "1000"}):
        yield


def make_historical_changes(spark: SparkSession, scale: int) -> DataFrame:
    """Generate `1000 * scale` orders, each with `2 * scale` changes in January 2023."""
    return spark.range(2000 * scale**2).selectExpr(
        f"id % {1000 * scale} AS order_id",
        "'formed' AS status_nm",
        "TIMESTAMP_NTZ '2023-01-01 00:00:00' AS create_dttm",
        "create_dttm + INTERVAL 1 SECOND * id AS update_dttm",
        "'U' AS operation_cd",
        "update_dttm AS updated_dttm",
    )


def make_historical_contacts(spark: SparkSession, scale: int) -> DataFrame:
    """Generate one synthetic phone number for each of `1000 * scale` parties."""
    template_df = create_df(spark, CONTACTS, [CONTACT]).drop(
        model.PARTY_KEY, model.CONTACT_VALUE
    )
    return template_df.selectExpr(
        f"explode(sequence(0L, {1000 * scale - 1})) AS {model.PARTY_KEY}", "*"
    ).selectExpr(
        model.PARTY_KEY,
        f"format_string('+7%010d', {model.PARTY_KEY}) AS {model.CONTACT_VALUE}",
        *template_df.columns,
    )


def assert_reads_independent_of_history_size(
    spark: SparkSession, prepare_load: Callable[[Warehouse, int], Callable]
) -> None:
    """`prepare_load` seeds a warehouse with history at a given scale and returns the load whose reads are counted."""
    small_read_count, large_read_count = (
        count_rows_read(spark, prepare_load(Warehouse.scratch(spark), scale))
        for scale in (1, 10)
    )
    assert 0 < large_read_count < 1.2 * small_read_count


@pytest.mark.parametrize(
    "merge",
    [
        history.merge_changes,
        orders.replicate_orders,
        orders.watch_for_stalls,
        changes.append_unseen,
    ],
)
def test_change_batch_reads_only_affected_orders(spark, merge):
    def load_batch(warehouse: Warehouse, changes_df: DataFrame) -> None:
        with warehouse.transaction() as txn:
            merge(txn, changes_df)

    def prepare_load(warehouse: Warehouse, scale: int):
        load_batch(
            warehouse,
            make_historical_changes(spark, scale).union(
                create_df(spark, CHANGES, [(8, *CHANGE[1:])])
            ),
        )
        return lambda: load_batch(warehouse, create_df(spark, CHANGES, [CHANGE]))

    assert_reads_independent_of_history_size(spark, prepare_load)


def test_event_batch_reads_only_affected_keys(spark):
    def load_batch(warehouse: Warehouse, events_df: DataFrame) -> None:
        feeds.load_events(
            warehouse, "states", events_df, ["order_id"], "updated_dttm", ["status_nm"]
        )

    def prepare_load(warehouse: Warehouse, scale: int):
        load_batch(warehouse, make_historical_changes(spark, scale))
        return lambda: load_batch(warehouse, create_df(spark, CHANGES, [CHANGE]))

    assert_reads_independent_of_history_size(spark, prepare_load)


def test_contact_batch_reads_only_affected_customers_and_phone_numbers(spark):
    links_df = create_df(spark, LINKS, [])
    new_contacts_df = create_df(spark, CONTACTS, [CONTACT])
    party_types_df = create_df(
        spark, PARTY_TYPES, [(1, model.INDIVIDUAL_TYPE_DESC, *CONTACT[-2:])]
    )

    def update_main_contacts(warehouse: Warehouse, batch_df: DataFrame) -> None:
        with warehouse.transaction() as txn:
            contacts.elect_main_contacts(txn, batch_df, links_df)

    def prepare_load(warehouse: Warehouse, scale: int):
        stored_contacts_df = warehouse.publish(
            CONTACTS, make_historical_contacts(spark, scale)
        )
        parties_df = warehouse.publish(
            "parties", stored_contacts_df.selectExpr("*", "1L AS counterparty_type_cd")
        )
        phone_mart = mart.PhoneMart(
            links_df, parties_df, party_types_df, model.LOAD_DATE
        )
        phone_mart.rebuild(warehouse, stored_contacts_df)
        update_main_contacts(warehouse, stored_contacts_df)
        return lambda: (
            phone_mart.refresh(warehouse, new_contacts_df, "monday"),
            update_main_contacts(warehouse, new_contacts_df),
        )

    assert_reads_independent_of_history_size(spark, prepare_load)


def test_unseen_matches_set_difference_with_single_shuffle(spark):
    incoming_df = create_df(
        spark,
        "a int, b string",
        [(1, "x"), (1, "x"), (1, "X"), (None, None), (None, "x"), (2, None)] * 2,
    )
    existing_df = create_df(
        spark, "b string, a int, more int", [("X", 1, 0), (None, None, 0), ("y", 3, 0)]
    )
    assert to_multiset(cdc.unseen(incoming_df, existing_df)) == to_multiset(
        incoming_df.subtract(existing_df.select("a", "b"))
    )
    assert (
        get_physical_plan(cdc.unseen(incoming_df, existing_df)).count("Exchange") == 1
    )
