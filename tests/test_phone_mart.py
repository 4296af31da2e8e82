"""Tests for phone mart builds and incremental refreshes against hand-computed results. All parties and numbers are synthetic."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chronomart.plans import releases
from chronomart.plans.customers import cleansing, mart_sql, model
from chronomart.plans.customers.mart import (
    MART,
    PhoneMart,
    StaleMartError,
    find_ranking_changes,
    find_uncallable_main_contacts,
)
from chronomart.sources.tables import (
    CHANGES,
    CONTACTS,
    LINKS,
    PARTIES,
    PARTY_TYPES,
    read_table,
)
from chronomart.sources.warehouse import Transaction
from chronomart.streaming.replay import split_by_hash
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    to_multiset,
    create_df,
    stop,
)

LONG_AGO = date(2000, 1, 1)
OPEN = date(2999, 12, 31)


@pytest.fixture
def mart(spark):
    """Return a mart with active individuals 1, 2 and 5, company 3, expired individual 4, and source record 11 linked to 1."""
    parties = [(key, 1, "MDMP", LONG_AGO, OPEN) for key in (1, 2, 5)]
    parties += [
        (3, 2, "MDMP", LONG_AGO, OPEN),
        (4, 1, "MDMP", LONG_AGO, date(2022, 12, 31)),
    ]
    types = [
        (1, "физическое лицо", LONG_AGO, OPEN),
        (2, "юридическое лицо", LONG_AGO, OPEN),
    ]
    links = create_df(spark, LINKS, [(11, 1, "MDMP"), (2, 1, "WAYN")])
    return PhoneMart(
        links,
        create_df(spark, PARTIES, parties),
        create_df(spark, PARTY_TYPES, types),
        model.LOAD_DATE,
    )


@pytest.fixture
def contacts(spark):
    rows = [
        (1, "+70000000001", "HomePhone", "good", True, "MDMP", date(2020, 1, 1), OPEN),
        (
            11,
            "+70000000002",
            "NotificPhone",
            "good",
            False,
            "RTLL",
            date(2021, 1, 1),
            OPEN,
        ),
        (
            2,
            "+70000000001",
            "ATMPhone",
            "good",
            True,
            "WAYN",
            date(2021, 1, 1),
            date(2021, 12, 31),
        ),
        (
            2,
            "+70000000003",
            "MobilePersonalPhone",
            "bad",
            True,
            "MDMP",
            date(2022, 1, 1),
            OPEN,
        ),
        (
            3,
            "+70000000003",
            "MobileWorkNumber",
            "good",
            True,
            "MDMP",
            date(2022, 6, 1),
            OPEN,
        ),
        (4, "+70000000004", "HomePhone", "good", True, "MDMP", date(2020, 1, 1), OPEN),
        (5, None, "Email", "good", None, "XXXX", date(2023, 1, 1), OPEN),
        (5, "+70000000005", "HomePhone", "GOOD", False, "CFTB", date(2022, 1, 1), OPEN),
    ]
    return create_df(spark, CONTACTS, rows)


def test_rebuild_writes_expected_rows_in_sort_order(warehouse, mart, contacts):
    mart_df = mart.rebuild(warehouse, contacts).drop(
        "phone_type_cd", "business_start_dt", "business_end_dt"
    )
    assert [tuple(row) for row in mart_df.collect()] == [
        # Flag order: notification, ATM, trust, duplication, main among non-duplicated numbers, main.
        (1, "+70000000001", False, False, True, True, False, True),
        (1, "+70000000002", True, False, False, False, True, False),
        (2, "+70000000001", False, True, True, False, True, True),
        (2, "+70000000003", False, False, True, True, False, False),
        (5, "+70000000005", False, False, False, False, True, True),
        (5, None, False, False, None, False, False, False),
    ]


@pytest.mark.parametrize(
    "ranking", [model.LITERAL, model.RankingConfig(case_sensitive_patterns=True)]
)
def test_ranking_config_changes_main_contact(warehouse, mart, contacts, ranking):
    mart_df = replace(mart, ranking=ranking).rebuild(warehouse, contacts)
    assert to_multiset(
        mart_df.where("mdm_customer_rk = 5 AND main_phone_flg").select("phone_type_cd")
    ) == to_multiset([("Email",)])


def test_new_company_contact_updates_individual_flags_exactly_once(
    spark, warehouse, mart, contacts
):
    rows_before = to_multiset(mart.rebuild(warehouse, contacts))
    new_contacts_df = create_df(
        spark,
        CONTACTS,
        [(3, "+70000000005", "Fax", None, None, None, date(2023, 5, 1), OPEN)],
    )
    with pytest.raises(ValueError, match="rebuild"):
        replace(mart, load_date=LONG_AGO).refresh(warehouse, new_contacts_df, "monday")
    with stop(Transaction, "rewrite"), pytest.raises(SimulatedJobFailure):
        mart.refresh(warehouse, new_contacts_df, "monday")
    assert to_multiset(warehouse.read(MART)) == rows_before

    diff_df = mart.refresh(warehouse, new_contacts_df, "monday")
    diff_df = diff_df.select(
        "phone_num",
        "duplication_flg",
        "main_dup_flg",
        F.expr("copies_after - copies_before"),
    )
    assert to_multiset(diff_df) == to_multiset(
        [
            ("+70000000005", False, True, -1),
            ("+70000000005", True, False, 1),
            (None, False, False, -1),
            (None, False, True, 1),
        ]
    )
    state = warehouse.snapshot().state
    assert mart.refresh(warehouse, new_contacts_df, "monday").isEmpty()
    assert warehouse.snapshot().state == state


def test_refresh_rejects_changed_master_data(
    spark, warehouse, mart, contacts, tmp_path
):
    def append_and_reload_links() -> PhoneMart:
        mart.links.write.mode("append").parquet(f"{tmp_path}/the links")
        return replace(mart, links=spark.read.parquet(f"{tmp_path}/the links"))

    built_mart = append_and_reload_links()
    built_mart.rebuild(warehouse, contacts)
    with pytest.raises(StaleMartError, match="other links;"):
        append_and_reload_links().refresh(warehouse, contacts, "monday")
    with pytest.raises(StaleMartError, match="other parties;"):
        replace(built_mart, parties=mart.parties.where("counterparty_rk != 5")).refresh(
            warehouse, contacts, "monday"
        )


def test_finds_ranking_changes_and_uncallable_main_contacts(mart, contacts):
    individuals_df = model.get_active_individuals(
        mart.parties, mart.types, model.LOAD_DATE
    )
    assert to_multiset(
        find_ranking_changes(contacts, mart.links, individuals_df)
    ) == to_multiset([(5, None, "+70000000005")])
    uncallable_df = find_uncallable_main_contacts(
        contacts, mart.links, individuals_df, model.LOAD_DATE
    )
    assert to_multiset(uncallable_df) == to_multiset(
        [(2, "+70000000001", "ATMPhone", "expired")]
    )


def test_cleansing_normalizes_and_deduplicates_idempotently(spark, warehouse, mart):
    cases = [
        (1, "8 (900) 000-00-01", " HomePhone", LONG_AGO, None),
        (1, "+79000000001", "HOMEPHONE ", LONG_AGO, None),
        (77, None, "Fax", None, "unknown_owner"),
        (1, None, "Fax", None, "bad_period"),
        (1, None, "Fax", LONG_AGO, "not_phone"),
        (1, "+1 900 000 0001", "HomePhone", LONG_AGO, "bad_number"),
        (1, "80000000000", "HomePhone", LONG_AGO, "placeholder"),
    ]
    raw_df = create_df(
        spark,
        CONTACTS,
        [(*case[:3], "good", True, "MDMP ", case[3], OPEN) for case in cases],
    )
    expected = to_multiset(
        [(1, "+79000000001", "homephone", "good", True, "mdmp", LONG_AGO, OPEN)]
    )
    assert cleansing.clean_contacts(
        warehouse, raw_df, mart.parties
    ) == cleansing.CleansingResult(accepted=1, rejected=5)
    quarantine_df = warehouse.read(cleansing.CONTACT_QUARANTINE).select(
        "contact_desc", "reject_reason"
    )
    assert to_multiset(quarantine_df) == to_multiset(
        (case[1], case[4]) for case in cases[2:]
    )

    rerun_result = cleansing.clean_contacts(
        warehouse, warehouse.read(cleansing.CLEAN_CONTACTS), mart.parties
    )
    assert (
        rerun_result.rejected == 0
        and to_multiset(warehouse.read(cleansing.CLEAN_CONTACTS).drop("copy_count"))
        == expected
    )


def test_parquet_reader_sees_consistent_release_after_job_failure(
    spark, warehouse, mart, contacts
):
    def read_latest_release() -> dict:
        manifest_tables = json.loads(
            max(Path(warehouse.root).glob("releases/[0-9]*/release.json")).read_text()
        )["tables"]
        return {
            name: spark.read.parquet(*table["folders"])
            for name, table in manifest_tables.items()
        }

    log = [(1, "sent", None, None, "U", datetime(2023, 5, day)) for day in (1, 2)]
    releases.publish_release(
        warehouse, create_df(spark, CHANGES, log[:1]), mart, contacts
    )
    with stop(PhoneMart, "rebuild"), pytest.raises(SimulatedJobFailure):
        releases.publish_release(
            warehouse, create_df(spark, CHANGES, log), mart, contacts
        )
    assert [table.count() for table in read_latest_release().values()] == [1, 36_890, 6]

    release = releases.publish_release(
        warehouse, create_df(spark, CHANGES, log), mart, contacts
    )
    assert release["tables"]["order_history"]["totals"] == {
        "rows": 2,
        "keys": 1,
        "open": 1,
        "deleted": 0,
    }
    assert to_multiset(read_latest_release()["order_history"]) == to_multiset(
        warehouse.read("order_history")
    )


def test_out_of_order_refreshes_match_full_rebuild(spark, warehouse, awkward_dir):
    mart = PhoneMart.from_folder(spark, awkward_dir, model.LOAD_DATE)
    initial_batch, *incremental_batches = split_by_hash(
        read_table(spark, awkward_dir, CONTACTS), "contact_type_cd", "src_cd"
    )
    mart.rebuild(warehouse, initial_batch)
    for batch_id, batch_df in enumerate(incremental_batches):
        mart.refresh(warehouse, batch_df, f"delivery {batch_id}")
    assert_matches_sql(warehouse.read(MART), mart_sql.PHONE_MART_BUILD_SQL, awkward_dir)
