"""Contact cleansing for the phone mart: normalize and deduplicate contacts, and quarantine invalid ones."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.codes import is_true
from chronomart.functions.columns import first_matching_label
from chronomart.operators.joins import flag_matches, profile_hot_keys
from chronomart.plans.customers.model import (
    EFFECTIVE_PERIOD,
    PARTY_KEY,
    PHONE_TYPES,
    CONTACT_VALUE,
)
from chronomart.plans.customers.sharing import normalize_phone_number
from chronomart.sources.scratch import materialize, short_lived_tables
from chronomart.sources.tables import CONTACTS, PARTIES, read_tables
from chronomart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CLEAN_CONTACTS = "clean_contacts"
CONTACT_QUARANTINE = "contact_quarantine"

PLACEHOLDER_PHONE = "+70000000000"


@dataclass(frozen=True)
class CleansingResult:
    """Counts of distinct contacts written to the clean and quarantine tables."""

    accepted: int
    rejected: int


def validate_contacts(contacts: DataFrame, parties: DataFrame) -> DataFrame:
    """Validate, normalize and deduplicate contacts, adding `copy_count` and the first matching `reject_reason`.

    Accepted contacts have a null `reject_reason`, a number formatted as '+7' plus ten digits, and trimmed,
    lowercase codes. Rejected contacts keep their original values.
    """
    normalized_columns = {
        code_column: F.lower(F.trim(code_column))
        for code_column in ("contact_type_cd", "src_cd")
    }
    normalized_columns[CONTACT_VALUE] = normalize_phone_number(CONTACT_VALUE)
    reject_reason = first_matching_label(
        {
            "unknown_owner": ~F.col("has_owner"),
            "bad_period": ~is_true(EFFECTIVE_PERIOD.has_days),
            "not_phone": ~is_true(
                normalized_columns["contact_type_cd"].isin(*PHONE_TYPES)
            ),
            "bad_number": normalized_columns[CONTACT_VALUE].isNull(),
            "placeholder": normalized_columns[CONTACT_VALUE] == PLACEHOLDER_PHONE,
        }
    )
    is_accepted = F.isnull("reject_reason")
    return (
        flag_matches(
            contacts,
            parties,
            [PARTY_KEY],
            "has_owner",
            *profile_hot_keys(contacts, [PARTY_KEY]),
        )
        .withColumn("reject_reason", reject_reason)
        .withColumns(
            {
                name: F.when(is_accepted, value).otherwise(F.col(name))
                for name, value in normalized_columns.items()
            }
        )
        .groupBy(*contacts.columns, "reject_reason")
        .agg(F.count("*").alias("copy_count"))
    )


def clean_contacts(
    warehouse: Warehouse, contacts: DataFrame, parties: DataFrame
) -> CleansingResult:
    """Atomically overwrite the clean and quarantine tables. The clean table can be used to build the mart."""
    with warehouse.transaction() as tables, short_lived_tables():
        validated = materialize(validate_contacts(contacts.drop("copy_count"), parties))
        result = CleansingResult(
            tables.replace(
                CLEAN_CONTACTS,
                validated.where("reject_reason IS NULL").drop("reject_reason"),
            ),
            tables.replace(
                CONTACT_QUARANTINE, validated.where("reject_reason IS NOT NULL")
            ),
        )
    logger.info("%s", result)
    return result


def contact_feed_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the contacts and return the distinct clean and quarantined rows, with any reject reason."""
    warehouse = Warehouse.scratch(spark)
    clean_contacts(warehouse, *read_tables(spark, data_dir, CONTACTS, PARTIES))
    return warehouse.read(CONTACT_QUARANTINE).unionByName(
        warehouse.read(CLEAN_CONTACTS), allowMissingColumns=True
    )
