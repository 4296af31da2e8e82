"""Streaming job that keeps each customer's main contact up to date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.plans.customers.model import (
    CUSTOMER_KEY,
    EFFECTIVE_PERIOD,
    RANK_COLUMNS,
    CONTACT_VALUE,
    get_customer_contacts,
    with_ranks,
)
from chronomart.plans.loading import upsert_best_per_key
from chronomart.sources.tables import CONTACTS, LINKS, read_tables
from chronomart.sources.warehouse import Transaction, Warehouse
from chronomart.streaming.replay import split_by_time, replay_merges

MAIN_CONTACTS = "main_contacts"

_RANKING_COLUMNS = (*RANK_COLUMNS, "lacks_value", CONTACT_VALUE, EFFECTIVE_PERIOD.start)


def elect_main_contacts(
    tables: Transaction, contacts: DataFrame, links: DataFrame
) -> None:
    """Upsert each customer's top-ranked contact, storing its ranks for comparison with later batches."""
    ranked_df = with_ranks(get_customer_contacts(contacts, links)).withColumn(
        "lacks_value", F.isnull(CONTACT_VALUE)
    )
    upsert_best_per_key(
        tables,
        MAIN_CONTACTS,
        ranked_df,
        [CUSTOMER_KEY],
        _RANKING_COLUMNS,
        greater_wins=False,
    )


def main_contacts(warehouse: Warehouse) -> DataFrame:
    """Return each customer's main contact and its start date."""
    return warehouse.read(MAIN_CONTACTS).selectExpr(
        CUSTOMER_KEY,
        f"{CONTACT_VALUE} AS phone_num",
        f"{EFFECTIVE_PERIOD.start} AS business_start_dt",
    )


def stream_main_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all contact versions and return each customer's main contact."""
    contacts, links = read_tables(spark, data_dir, CONTACTS, LINKS)
    batches = split_by_time(contacts, EFFECTIVE_PERIOD.start)
    return main_contacts(
        replay_merges(
            spark, batches, CONTACTS, partial(elect_main_contacts, links=links)
        )
    )
