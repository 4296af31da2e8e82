"""Main phone selection: as of a date, by phone type and over time, plus the deciding ranking rule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.codes import is_true
from chronomart.functions.columns import first_matching_label
from chronomart.operators.election import find_deciding_rule, select_winners_over_time
from chronomart.operators.groups import least_per_key
from chronomart.plans.customers import model
from chronomart.plans.customers.model import (
    CUSTOMER_KEY,
    EFFECTIVE_PERIOD,
    LOAD_DATE,
    PARTY_KEY,
    RANK_COLUMNS,
    CONTACT_VALUE,
)
from chronomart.sources.tables import CONTACTS, LINKS, PARTIES, PARTY_TYPES, read_tables
from chronomart.sources.warehouse import Warehouse

PROFILE_TABLE = "customer_phone_profile"

# One profile column per entry in `model.PHONE_TYPES`, in the same order.
PROFILE_COLUMNS = ("notification_num", "atm_num", "mobile_num", "work_num", "home_num")


def get_ranked_phones(contacts: DataFrame, links: DataFrame) -> DataFrame:
    """Return phone contacts with their customer key and rank columns."""
    return model.with_ranks(
        model.get_customer_contacts(contacts.where(model.is_phone()), links)
    )


def select_main_phones(
    contacts: DataFrame,
    links: DataFrame,
    parties: DataFrame,
    party_types: DataFrame,
    as_of_date: date,
) -> DataFrame:
    """Return the top-ranked valid phone for each individual customer on `as_of_date`.

    Unlike the mart's ranking, this excludes expired numbers and non-phone contacts.
    """
    phones = get_ranked_phones(
        contacts.where(EFFECTIVE_PERIOD.covers(as_of_date)), links
    )
    phone_type = F.element_at(F.lit(list(model.PHONE_TYPES)), F.col("type_rank"))
    return (
        least_per_key(phones, [CUSTOMER_KEY], [*RANK_COLUMNS, CONTACT_VALUE])
        .join(
            model.get_active_individuals(parties, party_types, as_of_date), CUSTOMER_KEY
        )
        .select(
            CUSTOMER_KEY,
            F.col(CONTACT_VALUE).alias("phone_num"),
            phone_type.alias("phone_type_cd"),
        )
    )


def build_phone_profiles(
    contacts: DataFrame, links: DataFrame, as_of_date: date
) -> DataFrame:
    """Return each customer's top-ranked number per phone type and count of distinct numbers on `as_of_date`."""
    sort_key = F.struct(*RANK_COLUMNS, CONTACT_VALUE)
    best_number_columns = (
        F.min(F.when(F.col("type_rank") == rank, sort_key))[CONTACT_VALUE].alias(name)
        for rank, name in enumerate(PROFILE_COLUMNS, start=1)
    )
    phones = get_ranked_phones(
        contacts.where(EFFECTIVE_PERIOD.covers(as_of_date)), links
    )
    return phones.groupBy(CUSTOMER_KEY).agg(
        *best_number_columns, F.count_distinct(CONTACT_VALUE).alias("number_count")
    )


def find_unreachable_individuals(
    contacts: DataFrame,
    links: DataFrame,
    parties: DataFrame,
    party_types: DataFrame,
    as_of_date: date,
) -> DataFrame:
    """Return individuals with no valid phone on `as_of_date`.

    `reason_cd` is 'no_contact' if they have no contacts, 'no_phone' if they have only non-phone contacts,
    and 'none_valid' if they have phones but none is valid on that date.
    """
    is_phone = is_true(model.is_phone())
    party_flags = contacts.groupBy(PARTY_KEY).agg(
        F.bool_or(is_phone).alias("has_phone"),
        F.bool_or(is_phone & EFFECTIVE_PERIOD.covers(as_of_date)).alias("has_valid"),
    )
    customer_flags = (
        model.with_customer_keys(party_flags, links)
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.bool_or("has_phone").alias("has_phone"),
            F.bool_or("has_valid").alias("has_valid"),
        )
    )
    reason = first_matching_label(
        {"no_contact": F.isnull("has_phone"), "none_valid": F.col("has_phone")},
        "no_phone",
    )
    return (
        model.get_active_individuals(parties, party_types, as_of_date)
        .join(customer_flags, CUSTOMER_KEY, "left")
        .where(~is_true("has_valid"))
        .select(CUSTOMER_KEY, reason.alias("reason_cd"))
    )


def current_main_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main phone number of each active individual on the load date."""
    return select_main_phones(
        *read_tables(spark, data_dir, CONTACTS, LINKS, PARTIES, PARTY_TYPES), LOAD_DATE
    )


def main_phone_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each customer's main number, equivalent to re-ranking their valid phones daily."""
    contacts, links = read_tables(spark, data_dir, CONTACTS, LINKS)
    phones = get_ranked_phones(contacts, links).withColumnRenamed(
        CONTACT_VALUE, "phone_num"
    )
    return select_winners_over_time(
        phones,
        [CUSTOMER_KEY],
        EFFECTIVE_PERIOD,
        RANK_COLUMNS,
        "phone_num",
        profile=contacts,
    )


def main_phone_deciding_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ranking rule determines each customer's main phone, or whether the top candidates tie."""
    candidates = model.with_ranks(
        model.get_customer_contacts(*read_tables(spark, data_dir, CONTACTS, LINKS))
    )
    return find_deciding_rule(
        candidates, [CUSTOMER_KEY], model.RANK_COLUMN_BY_RULE, copies="link_count"
    )


def customer_phone_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a wide table of each customer's top-ranked current number per phone type."""
    profiles = build_phone_profiles(
        *read_tables(spark, data_dir, CONTACTS, LINKS), LOAD_DATE
    )
    return Warehouse.scratch(spark).publish(PROFILE_TABLE, profiles)


def individuals_without_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active individuals with no valid phone on the load date, with a reason code."""
    return find_unreachable_individuals(
        *read_tables(spark, data_dir, CONTACTS, LINKS, PARTIES, PARTY_TYPES), LOAD_DATE
    )
