"""Contact values shared between customers: duplicates, overlaps, reassignments and customer clusters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.operators.graphs import connected_components
from chronomart.operators.joins import profile_hot_keys, lookup_join
from chronomart.operators.periods import (
    count_ends_within,
    count_overlaps,
    merge_periods,
)
from chronomart.plans.customers import model
from chronomart.plans.customers.model import (
    CUSTOMER_KEY,
    EFFECTIVE_PERIOD,
    LOAD_DATE,
    PARTY_KEY,
    CONTACT_VALUE,
)
from chronomart.sources.scratch import materialize
from chronomart.sources.tables import CONTACTS, LINKS, read_tables


def holdings(contacts: DataFrame, links: DataFrame) -> DataFrame:
    """Return the customer, value and period of each contact with a customer, a non-null value and a valid period."""
    valid_contacts = contacts.where(
        F.col(CONTACT_VALUE).isNotNull() & EFFECTIVE_PERIOD.has_days
    )
    return model.get_customer_contacts(valid_contacts, links).select(
        CUSTOMER_KEY, CONTACT_VALUE, EFFECTIVE_PERIOD.start, EFFECTIVE_PERIOD.end
    )


def normalize_phone_number(column: str) -> Column:
    """Normalize an 11-digit number starting with 7 or 8, in any format, to '+7' and ten digits; otherwise null."""
    digits = F.regexp_replace(column, "[^0-9]", "")
    return F.when(
        digits.rlike("^[78][0-9]{10}$"),
        F.concat(F.lit("+7"), F.substring(digits, 2, 10)),
    )


def find_shared_numbers(
    contacts: DataFrame, links: DataFrame, as_of_date: date
) -> DataFrame:
    """Return the normalized phone numbers shared by two or more customers on `as_of_date`."""
    return (
        model.get_customer_contacts(
            contacts.where(EFFECTIVE_PERIOD.covers(as_of_date)), links
        )
        .groupBy(normalize_phone_number(CONTACT_VALUE).alias("phone_num"))
        .agg(
            F.count_distinct(CUSTOMER_KEY).alias("customer_count"),
            F.min(CUSTOMER_KEY).alias("first_customer_rk"),
            F.count_distinct(CONTACT_VALUE).alias("spelling_count"),
        )
        .where("phone_num IS NOT NULL AND customer_count > 1")
    )


def find_number_reassignments(contacts: DataFrame, links: DataFrame) -> DataFrame:
    """Find values acquired by a customer after all earlier owners released them, along with the previous owner.

    Among ownership periods starting on the same date only the first can qualify, so the window needs just one
    row per date.
    """
    ownership_periods = (
        holdings(contacts, links)
        .groupBy(CONTACT_VALUE, CUSTOMER_KEY)
        .agg(
            F.min(EFFECTIVE_PERIOD.start).alias("acquired_date"),
            F.max(EFFECTIVE_PERIOD.end).alias("released_date"),
        )
    )
    latest_release = F.expr(
        f"min(struct(-unix_date(released_date), {CUSTOMER_KEY}, released_date)) AS release"
    )
    preceding_window = (
        Window.partitionBy(CONTACT_VALUE)
        .orderBy("acquired_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ownership_periods.groupBy(CONTACT_VALUE, "acquired_date")
        .agg(F.min(CUSTOMER_KEY).alias("to_customer_rk"), latest_release)
        .withColumn("release", F.min("release").over(preceding_window))
        .where("release.released_date < acquired_date")
        .selectExpr(
            CONTACT_VALUE,
            "to_customer_rk",
            "acquired_date",
            f"release.{CUSTOMER_KEY} AS from_customer_rk",
            "release.released_date",
        )
    )


def cluster_customers(
    contacts: DataFrame, links: DataFrame, max_holders: int = model.MAX_PERSONAL_HOLDERS
) -> DataFrame:
    """Cluster customers into connected components, linked by values shared by at most `max_holders` customers.

    Each holder of a value gets one edge to the holder with the smallest key, which yields the same components
    as generating all pairs.
    """
    customer_values = materialize(
        model.get_customer_contacts(contacts, links)
        .select(CUSTOMER_KEY, CONTACT_VALUE)
        .distinct()
    )
    linking_values = (
        customer_values.groupBy(CONTACT_VALUE)
        .agg(F.count("*").alias("holders"), F.min(CUSTOMER_KEY).alias("first_holder"))
        .where(F.col("holders").between(2, max_holders))
    )
    shared_contacts = lookup_join(
        customer_values,
        linking_values,
        [CONTACT_VALUE],
        "inner",
        *profile_hot_keys(customer_values, [CONTACT_VALUE]),
    )
    edges = shared_contacts.selectExpr(f"{CUSTOMER_KEY} AS a", "first_holder AS b")
    members = materialize(
        connected_components(edges.where("a != b")).toDF(CUSTOMER_KEY, "component")
    )
    component_stats = members.groupBy("component").agg(
        F.min(CUSTOMER_KEY).alias("smallest"), F.count("*").alias("size")
    )
    clustered = lookup_join(
        members,
        component_stats,
        ["component"],
        "left",
        *profile_hot_keys(members, ["component"]),
    )
    return (
        customer_values.select(CUSTOMER_KEY)
        .distinct()
        .join(clustered, CUSTOMER_KEY, "left")
        .selectExpr(
            CUSTOMER_KEY,
            f"coalesce(smallest, {CUSTOMER_KEY}) AS cluster_rk",
            "coalesce(size, 1) AS cluster_size",
        )
    )


def contact_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each contact, count the contacts with the same value that end within its period; null if fewer than two."""
    contacts, links = read_tables(spark, data_dir, CONTACTS, LINKS)
    party_hot_keys, *date_hot_keys = profile_hot_keys(
        contacts,
        [PARTY_KEY],
        [CONTACT_VALUE, EFFECTIVE_PERIOD.start],
        [CONTACT_VALUE, EFFECTIVE_PERIOD.end],
    )
    resolved = model.with_master_keys(contacts, links, party_hot_keys)
    contact_periods = materialize(
        resolved.select(
            CUSTOMER_KEY, CONTACT_VALUE, EFFECTIVE_PERIOD.start, EFFECTIVE_PERIOD.end
        )
    )
    return count_ends_within(
        contact_periods,
        CONTACT_VALUE,
        EFFECTIVE_PERIOD,
        "duplicate_count",
        *date_hot_keys,
    )


def contact_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct customer, value and period, count other customers' overlapping periods for that value."""
    distinct_periods = materialize(
        holdings(*read_tables(spark, data_dir, CONTACTS, LINKS)).distinct()
    )
    return count_overlaps(
        distinct_periods, CONTACT_VALUE, CUSTOMER_KEY, EFFECTIVE_PERIOD, "overlap_count"
    )


def contact_period_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and adjacent periods per customer and contact value, across all sources and versions."""
    return merge_periods(
        holdings(*read_tables(spark, data_dir, CONTACTS, LINKS)),
        [CUSTOMER_KEY, CONTACT_VALUE],
        EFFECTIVE_PERIOD,
    )


def shared_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phone numbers shared by multiple customers on the load date."""
    return find_shared_numbers(
        *read_tables(spark, data_dir, CONTACTS, LINKS), LOAD_DATE
    )


def phone_number_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbers reassigned from one customer to another, to avoid notifying the wrong person."""
    return find_number_reassignments(*read_tables(spark, data_dir, CONTACTS, LINKS))


def customer_phone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of customers connected by shared contacts, as candidates for households or merges."""
    return cluster_customers(*read_tables(spark, data_dir, CONTACTS, LINKS))
