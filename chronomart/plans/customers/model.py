"""Shared business rules for resolving customer keys, identifying individuals and ranking contacts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.codes import (
    is_true,
    allowed_code_or_default,
    matches_like,
    priority_rank,
)
from chronomart.operators.joins import HotKeys, profile_hot_keys, lookup_join, anti_join
from chronomart.operators.periods import Period, join_as_of

PARTY_KEY = "counterparty_rk"
MASTER_KEY = "uniq_counterparty_rk"
CUSTOMER_KEY = "mdm_customer_rk"
CONTACT_VALUE = "contact_desc"
EFFECTIVE_PERIOD = Period("effective_from_date", "effective_to_date")

# Business codes: the master data (MDM) source system, the party type description for individuals,
# source systems and phone types from highest to lowest priority, and the LIKE patterns for ranks and flags.
MASTER_SOURCE = "MDMP"
INDIVIDUAL_TYPE_DESC = "физическое лицо"
SOURCES = ("mdmp", "wayn", "rtll", "rtls", "cftb")
PHONE_TYPES = (
    "notificphone",
    "atmphone",
    "mobilepersonalphone",
    "mobileworknumber",
    "homephone",
)
GOOD_QUALITY_PATTERN = "%good%"
NOTIFICATION_TYPE = "NotificPhone"
ATM_TYPE_PATTERN = "ATM%"

# A value with more holders than this is treated as a placeholder or switchboard number and does not identify them.
MAX_PERSONAL_HOLDERS = 10

# The as-of date for the customer queries.
LOAD_DATE = date(2023, 5, 5)

# Ranking rules in order of precedence, each mapped to the column that `with_ranks` adds for it.
RANK_COLUMN_BY_RULE = {
    rule: f"{rule}_rank" for rule in ("trust", "quality", "source", "type", "start")
}
RANK_COLUMNS = tuple(RANK_COLUMN_BY_RULE.values())


@dataclass(frozen=True)
class RankingConfig:
    """Code matching options: case sensitivity of priority lists and patterns, and where unlisted codes rank."""

    fold_case: bool = True
    unlisted_first: bool = False
    case_sensitive_patterns: bool = False


# The intended ranking ignores case. The literal one matches only lowercase codes and ranks all others first.
INTENDED_RANKING = RankingConfig()
LITERAL = RankingConfig(fold_case=False, unlisted_first=True)


def with_ranks(
    contacts: DataFrame, ranking: RankingConfig = INTENDED_RANKING
) -> DataFrame:
    """Add the rank columns in `RANK_COLUMN_BY_RULE`. Lower is better, and ranks are never null.

    Contacts are ranked by, in order: trusted source system, quality code containing 'good', position in
    `SOURCES`, position in `PHONE_TYPES`, and latest start date.
    """
    code_col = F.lower if ranking.fold_case else F.col
    ranks = {
        "trust": ~is_true("trust_system_flg"),
        "quality": ~is_true(
            matches_like(
                "contact_quality_code",
                GOOD_QUALITY_PATTERN,
                ranking.case_sensitive_patterns,
            )
        ),
        "source": priority_rank(code_col("src_cd"), SOURCES, ranking.unlisted_first),
        "type": priority_rank(
            code_col("contact_type_cd"), PHONE_TYPES, ranking.unlisted_first
        ),
        "start": F.expr(f"coalesce(-unix_date({EFFECTIVE_PERIOD.start}), {2**31 - 1})"),
    }
    return contacts.withColumns(
        {RANK_COLUMN_BY_RULE[rule]: rank for rule, rank in ranks.items()}
    )


def is_phone() -> Column:
    """Return a predicate for contacts with a non-null value and a type in `PHONE_TYPES`."""
    return F.col(CONTACT_VALUE).isNotNull() & F.lower("contact_type_cd").isin(
        *PHONE_TYPES
    )


def source_code() -> Column:
    """Return the `source_cd` column: the lowercase source if it is in `SOURCES`, otherwise 'other'."""
    return allowed_code_or_default(F.lower("src_cd"), SOURCES, "other").alias(
        "source_cd"
    )


def filter_master_links(links: DataFrame) -> DataFrame:
    """Return the links from the master system that have a non-null party key."""
    return links.where(
        f"src_cd = '{MASTER_SOURCE}' AND {PARTY_KEY} IS NOT NULL"
    ).select(PARTY_KEY, MASTER_KEY)


def with_master_keys(
    df: DataFrame, links: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left join to the master links, adding the customer key and `is_linked`. Rows repeat once per link."""
    linked = lookup_join(
        df,
        filter_master_links(links).withColumn("is_linked", F.lit(True)),
        [PARTY_KEY],
        hot=hot_keys,
    )
    return linked.selectExpr(
        f"coalesce({MASTER_KEY}, {PARTY_KEY}) AS {CUSTOMER_KEY}",
        "is_linked IS NOT NULL AS is_linked",
        *df.columns,
    )


def with_customer_keys(
    df: DataFrame, links: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Like `with_master_keys`, but count duplicate links in `link_count` instead of repeating the row."""
    link_counts = (
        filter_master_links(links)
        .groupBy(PARTY_KEY, MASTER_KEY)
        .agg(F.count("*").alias("link_count"))
    )
    return lookup_join(df, link_counts, [PARTY_KEY], hot=hot_keys).selectExpr(
        f"coalesce({MASTER_KEY}, {PARTY_KEY}) AS {CUSTOMER_KEY}",
        "coalesce(link_count, 1) AS link_count",
        *df.columns,
    )


def get_customer_contacts(contacts: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per stored contact and customer, dropping contacts with no customer key."""
    return with_customer_keys(
        contacts, links, *profile_hot_keys(contacts, [PARTY_KEY])
    ).where(f"{CUSTOMER_KEY} IS NOT NULL")


def filter_master_parties(parties: DataFrame) -> DataFrame:
    """Return the party versions from the master system."""
    return parties.where(F.col("src_cd") == MASTER_SOURCE)


def filter_individual_types(party_types: DataFrame) -> DataFrame:
    """Return the party type versions that describe an individual."""
    return party_types.where(F.col("counterparty_type_desc") == INDIVIDUAL_TYPE_DESC)


def active_individuals(
    parties: DataFrame, party_types: DataFrame, as_of_date: date
) -> DataFrame:
    """Return master party versions that are individuals on `as_of_date`, once per matching party type row."""
    return join_as_of(
        filter_master_parties(parties),
        filter_individual_types(party_types),
        ["counterparty_type_cd"],
        EFFECTIVE_PERIOD,
        as_of_date,
    )


def get_active_individuals(
    parties: DataFrame, party_types: DataFrame, as_of_date: date
) -> DataFrame:
    """Return one row per customer who is an individual on `as_of_date`, counting matches in `version_count`."""
    individuals = active_individuals(parties, party_types, as_of_date).where(
        f"{PARTY_KEY} IS NOT NULL"
    )
    return individuals.groupBy(F.col(PARTY_KEY).alias(CUSTOMER_KEY)).agg(
        F.count("*").alias("version_count")
    )


def map_parties_to_customers(links: DataFrame, individuals: DataFrame) -> DataFrame:
    """Map each party that is linked or in `individuals` to its customers, with `link_count` and `version_count`."""
    customer_key = F.coalesce(MASTER_KEY, PARTY_KEY).alias(CUSTOMER_KEY)
    link_counts = (
        filter_master_links(links)
        .groupBy(PARTY_KEY, customer_key)
        .agg(F.count("*").alias("link_count"))
    )
    self_links = individuals.selectExpr(
        f"{CUSTOMER_KEY} AS {PARTY_KEY}", "1L AS link_count", "*"
    )
    return lookup_join(link_counts, individuals, [CUSTOMER_KEY]).unionByName(
        anti_join(self_links, link_counts, [PARTY_KEY])
    )
