"""The phone mart: all contacts of active individuals, with shared numbers and main phones flagged.

The grain is one contact version, of any type and period, under its master customer key. The flags are:

- `notification_flg`, `atm_flg` and `trust_system_flg`: the contact's type, and whether its source system is trusted.
- `duplication_flg`: another row with the same number, from any party, ends within this row's period.
- `main_phone_flg`: the customer's top-ranked row according to `model.RANK_COLUMN_BY_RULE`.
- `main_dup_flg`: the customer's top-ranked row when rows without `duplication_flg` are ranked first.

Duplicate links and overlapping party versions cause join fan-out, which `reconcile_row_counts` measures.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.codes import is_true, matches_like
from chronomart.functions.columns import first_matching_label
from chronomart.operators.election import rank_candidates
from chronomart.operators.groups import multiset_difference, replicate_sorted
from chronomart.operators.joins import (
    HotKeys,
    prefiltered_semi_join,
    semi_join,
    profile_hot_keys,
    lookup_join,
    anti_join,
    prefilter_by_keys,
)
from chronomart.operators.periods import flag_ends_within
from chronomart.plans.customers import model
from chronomart.plans.customers.model import (
    CUSTOMER_KEY,
    EFFECTIVE_PERIOD,
    LOAD_DATE,
    PARTY_KEY,
    RANK_COLUMNS,
    CONTACT_VALUE,
    RankingConfig,
)
from chronomart.plans.loading import hash_bucket_sql, key_range
from chronomart.sources.scratch import materialize, short_lived_tables
from chronomart.sources.tables import (
    CONTACTS,
    LINKS,
    PARTIES,
    PARTY_TYPES,
    read_table,
    read_tables,
    compute_data_version,
)
from chronomart.sources.warehouse import Snapshot, Warehouse

MART = "dfct_phone"
# Lookup tables for incremental refresh: customers by party, ranked contacts by customer, and contacts by number.
# Contacts of non-individuals are stored with a null customer key because their numbers still count as duplicates.
OWNERS = "phone_owners"
CANDIDATES = "phone_candidates"
HOLDINGS = "phone_holdings"
DELIVERIES = "phone_mart_deliveries"
MART_CHANGES = "dfct_phone_changes"

# The incremental refresh query builds its initial mart from contacts that start before this date.
REFRESH_CUT = date(2023, 5, 1)
EARLIER_LOAD_DATE = date(2022, 5, 5)

# Tie-breakers applied after the ranking rules, sorted ascending with nulls last.
_TIE_BREAKS = (
    CONTACT_VALUE,
    EFFECTIVE_PERIOD.end,
    "contact_type_cd",
    "trust_system_flg",
)
_BALLOT = (
    *RANK_COLUMNS,
    *(sort_expr for name in _TIE_BREAKS for sort_expr in (f"{name} IS NULL", name)),
)
_HOLDING = (
    CONTACT_VALUE,
    EFFECTIVE_PERIOD.start,
    EFFECTIVE_PERIOD.end,
    "copies",
    CUSTOMER_KEY,
)
_MART_ORDER = (CUSTOMER_KEY, "business_start_dt")

# Target partition size and maximum partition count when a rebuild hash-partitions the holdings table.
_CONTACTS_PER_PARTITION = 2**15
_MOST_HOLDING_PARTITIONS = 4096


class StaleMartError(ValueError):
    """Raised when the master data or settings changed since the mart was built, so a full rebuild is required."""


@dataclass(frozen=True)
class PhoneMart:
    """Builds and refreshes the mart. A refresh must use the same master data and settings as the build."""

    links: DataFrame
    parties: DataFrame
    types: DataFrame
    load_date: date
    ranking: RankingConfig = model.INTENDED_RANKING

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        load_date: date | None = None,
        ranking: RankingConfig = model.INTENDED_RANKING,
    ) -> PhoneMart:
        """Read the master data using its declared schemas. `load_date` defaults to today."""
        return cls(
            *read_tables(spark, data_dir, LINKS, PARTIES, PARTY_TYPES),
            load_date or date.today(),
            ranking,
        )

    def rebuild(self, warehouse: Warehouse, contacts: DataFrame) -> DataFrame:
        """Overwrite the stored mart, sorted by customer and start date, and return it."""
        hot_parties, hot_end_keys = profile_hot_keys(
            contacts, [PARTY_KEY], [CONTACT_VALUE, EFFECTIVE_PERIOD.end]
        )
        phone_partitioning = hash_bucket_sql(
            CONTACT_VALUE,
            min(
                hot_parties.rows // _CONTACTS_PER_PARTITION + 1,
                _MOST_HOLDING_PARTITIONS,
            ),
        )
        with warehouse.transaction() as tables:
            owners = model.map_parties_to_customers(
                self.links,
                model.get_active_individuals(self.parties, self.types, self.load_date),
            )
            tables.replace(OWNERS, owners, key_range(owners, PARTY_KEY))
            customer_partitioning = key_range(owners, CUSTOMER_KEY)
            tables.replace(
                CANDIDATES,
                self._candidates(contacts, tables.read(OWNERS), hot_parties),
                customer_partitioning,
            )
            candidates = tables.read(CANDIDATES)
            tables.replace(HOLDINGS, candidates.select(*_HOLDING), phone_partitioning)
            tables.replace(
                MART,
                self._mart_rows(candidates, candidates, hot_end_keys),
                customer_partitioning,
                _MART_ORDER,
            )
            tables.truncate(DELIVERIES)
            tables.set_mark(MART, self._basis())
        return tables.read(MART)

    def refresh(
        self, warehouse: Warehouse, new_contacts: DataFrame, delivery: str
    ) -> DataFrame:
        """Incrementally load new contacts into the stored mart and return the rows whose copy count changed.

        A customer is recomputed only if they have a new contact, or a previously unshared row whose number
        appears in the batch. Only the partitions for these customers and their numbers are read.
        Contacts have no unique ID and duplicates are significant, so the `delivery` name serves as the
        idempotency key. Raises `StaleMartError` if the master data or settings have changed.
        """
        with warehouse.transaction() as tables, short_lived_tables():
            empty_mart = tables.read(MART, partitions=())
            build_metadata = tables.mark(MART)
            if changed_inputs := [
                name
                for name, value in self._basis().items()
                if build_metadata[name] != value
            ]:
                raise StaleMartError(
                    f"The stored mart was built from other {' and '.join(changed_inputs)}; rebuild it instead"
                )
            delivery_df = warehouse.spark.range(1).select(
                F.lit(delivery).alias("delivery")
            )
            if not tables.append(
                DELIVERIES,
                delivery_df.subtract(tables.read(DELIVERIES, like=delivery_df)),
            ):
                return multiset_difference(empty_mart, empty_mart)

            owners = tables.read(
                OWNERS, partitions=tables.partitions_for(OWNERS, new_contacts)
            )
            new_candidates = materialize(
                self._candidates(
                    new_contacts, owners, *profile_hot_keys(new_contacts, [PARTY_KEY])
                )
            )
            existing_holdings = materialize(
                _read_rows_by_partition_key(
                    tables, HOLDINGS, new_candidates.select(CONTACT_VALUE)
                )
            )
            [hot_end_keys] = profile_hot_keys(
                existing_holdings, [CONTACT_VALUE, EFFECTIVE_PERIOD.end]
            )
            unshared_holdings = flag_ends_within(
                existing_holdings,
                existing_holdings,
                CONTACT_VALUE,
                EFFECTIVE_PERIOD,
                "copies",
                "is_shared",
                hot_end_keys,
            ).where("NOT is_shared")
            affected_customers = materialize(
                new_candidates.select(CUSTOMER_KEY)
                .union(unshared_holdings.select(CUSTOMER_KEY))
                .dropna()
                .distinct()
            )
            tables.append(CANDIDATES, new_candidates)
            tables.append(HOLDINGS, new_candidates)

            affected_candidates = materialize(
                _read_rows_by_partition_key(tables, CANDIDATES, affected_customers)
            )
            related_holdings = tables.read(
                HOLDINGS,
                partitions=tables.partitions_for(HOLDINGS, affected_candidates),
            )
            [hot_end_keys] = profile_hot_keys(
                affected_candidates, [CONTACT_VALUE, EFFECTIVE_PERIOD.end]
            )
            rebuilt_rows = materialize(
                self._mart_rows(
                    affected_candidates,
                    prefilter_by_keys(
                        related_holdings, affected_candidates, [CONTACT_VALUE]
                    ),
                    hot_end_keys,
                )
            )

            affected_partitions = tables.partitions_for(MART, affected_customers)
            existing_rows = tables.read(MART, partitions=affected_partitions)
            [hot_customers] = profile_hot_keys(existing_rows, [CUSTOMER_KEY])
            tables.replace(
                MART_CHANGES,
                multiset_difference(
                    semi_join(
                        existing_rows, affected_customers, [CUSTOMER_KEY], hot_customers
                    ),
                    rebuilt_rows,
                ),
            )
            refreshed_rows = anti_join(
                existing_rows, affected_customers, [CUSTOMER_KEY], hot_customers
            ).unionByName(rebuilt_rows)
            tables.rewrite(
                MART,
                affected_partitions,
                refreshed_rows.orderBy(*_MART_ORDER),
                _MART_ORDER,
            )
        return tables.read(MART_CHANGES)

    def _basis(self) -> dict[str, str]:
        master_data = {
            "links": self.links,
            "parties": self.parties,
            "party types": self.types,
        }
        versions = {name: compute_data_version(df) for name, df in master_data.items()}
        return {**versions, "settings": f"{self.load_date} with {self.ranking}"}

    def _candidates(
        self, contacts: DataFrame, owners: DataFrame, hot_parties: HotKeys
    ) -> DataFrame:
        """Rank and deduplicate contacts, counting them in `copies`. The customer key is null for non-individuals."""
        individual_key = F.when(
            F.isnotnull("version_count"), F.col(CUSTOMER_KEY)
        ).alias(CUSTOMER_KEY)
        return (
            model.with_ranks(
                lookup_join(contacts, owners, [PARTY_KEY], hot=hot_parties),
                self.ranking,
            )
            .groupBy(
                individual_key,
                "version_count",
                EFFECTIVE_PERIOD.start,
                *RANK_COLUMNS,
                *_TIE_BREAKS,
            )
            .agg(F.expr("sum(coalesce(link_count, 1)) AS copies"))
        )

    def _mart_rows(
        self, candidates: DataFrame, holdings: DataFrame, hot_end_keys: HotKeys
    ) -> DataFrame:
        """Build mart rows for a set of customers. Requires all their candidates and all holdings of their numbers."""
        individual_candidates = candidates.where(F.isnotnull(CUSTOMER_KEY))
        flagged = flag_ends_within(
            individual_candidates,
            holdings,
            CONTACT_VALUE,
            EFFECTIVE_PERIOD,
            "copies",
            "duplication_flg",
            hot_end_keys,
        )
        ranked = rank_candidates(
            flagged,
            [CUSTOMER_KEY],
            _BALLOT,
            preferred=~F.col("duplication_flg"),
            profile=individual_candidates,
        )
        # Only the first copy of the top-ranked row is flagged as main, and it appears once per customer version.
        with_copy_counts = ranked.withColumn("copies", F.expr("copies * version_count"))
        is_main_copy = F.expr("copy_no <= version_count")
        case_sensitive = self.ranking.case_sensitive_patterns
        return replicate_sorted(
            with_copy_counts,
            "copies",
            [CUSTOMER_KEY, EFFECTIVE_PERIOD.start, "place"],
            "copy_no",
        ).select(
            CUSTOMER_KEY,
            F.col("contact_type_cd").alias("phone_type_cd"),
            F.col(EFFECTIVE_PERIOD.start).alias("business_start_dt"),
            F.col(EFFECTIVE_PERIOD.end).alias("business_end_dt"),
            F.col(CONTACT_VALUE).alias("phone_num"),
            matches_like(
                "contact_type_cd", model.NOTIFICATION_TYPE, case_sensitive
            ).alias("notification_flg"),
            matches_like(
                "contact_type_cd", model.ATM_TYPE_PATTERN, case_sensitive
            ).alias("atm_flg"),
            "trust_system_flg",
            "duplication_flg",
            (is_main_copy & F.col("wins_preferred")).alias("main_dup_flg"),
            (is_main_copy & F.col("wins")).alias("main_phone_flg"),
        )


def _read_rows_by_partition_key(
    tables: Snapshot, table: str, keys: DataFrame
) -> DataFrame:
    """Read the rows whose partition key is in `keys`, scanning only the matching partitions."""
    return prefiltered_semi_join(
        tables.read(table, partitions=tables.partitions_for(table, keys)),
        keys,
        keys.columns,
    )


def compare_load_dates(
    contacts: DataFrame,
    links: DataFrame,
    parties: DataFrame,
    party_types: DataFrame,
    before: date,
    after: date,
) -> DataFrame:
    """Return customers whose mart row count differs between two load dates, without building either mart."""
    party_row_counts = contacts.groupBy(PARTY_KEY).agg(F.count("*").alias("rows"))
    customer_row_counts = (
        model.with_customer_keys(party_row_counts, links)
        .groupBy(CUSTOMER_KEY)
        .agg(F.expr("sum(rows * link_count) AS rows"))
    )
    individuals_before = model.get_active_individuals(
        parties, party_types, before
    ).withColumnRenamed("version_count", "before")
    individuals_after = model.get_active_individuals(
        parties, party_types, after
    ).withColumnRenamed("version_count", "after")
    change_type = first_matching_label(
        {"entered": F.col("rows_before") == 0, "left": F.col("rows_after") == 0},
        "resized",
    )
    return (
        individuals_before.join(individuals_after, CUSTOMER_KEY, "full")
        .fillna({"before": 0, "after": 0})
        .where("before != after")
        .join(customer_row_counts, CUSTOMER_KEY)
        .selectExpr(
            CUSTOMER_KEY, "rows * before AS rows_before", "rows * after AS rows_after"
        )
        .withColumn("change_cd", change_type)
    )


def reconcile_row_counts(
    contacts: DataFrame,
    links: DataFrame,
    parties: DataFrame,
    party_types: DataFrame,
    as_of_date: date,
) -> DataFrame:
    """Count contact rows per source: in the input, after linking, dropped as non-individuals, and in the mart.

    `resolved_rows` exceeds `contact_rows` when a party has multiple links. `mart_rows` exceeds
    `resolved_rows - dropped_rows` when multiple versions qualify a customer as an individual.
    """
    input_counts = contacts.groupBy(model.source_code(), PARTY_KEY).agg(
        F.count("*").alias("rows")
    )
    individuals = model.get_active_individuals(parties, party_types, as_of_date)
    [hot_masters] = profile_hot_keys(links, [model.MASTER_KEY])
    resolved = lookup_join(
        model.with_customer_keys(input_counts, links),
        individuals,
        [CUSTOMER_KEY],
        hot=hot_masters,
    )
    output_counts = resolved.groupBy("source_cd").agg(
        F.expr("sum(rows * link_count) AS resolved_rows"),
        F.expr("sum(if(version_count IS NULL, rows * link_count, 0)) AS dropped_rows"),
        F.expr("sum(rows * link_count * coalesce(version_count, 0)) AS mart_rows"),
    )
    return (
        contacts.groupBy(model.source_code())
        .agg(F.count("*").alias("contact_rows"))
        .join(output_counts, "source_cd")
    )


def main_contacts(
    contacts: DataFrame,
    links: DataFrame,
    ranking: RankingConfig = model.INTENDED_RANKING,
) -> DataFrame:
    """Return the contact that the mart would flag as each customer's main phone, without building the mart."""
    ranked = model.with_ranks(model.get_customer_contacts(contacts, links), ranking)
    output_columns = (
        CONTACT_VALUE,
        "contact_type_cd",
        EFFECTIVE_PERIOD.start,
        EFFECTIVE_PERIOD.end,
    )
    best_contact = F.expr(
        f"min(struct({', '.join(_BALLOT)}, {EFFECTIVE_PERIOD.start})) AS best"
    )
    return (
        ranked.groupBy(CUSTOMER_KEY)
        .agg(best_contact)
        .select(CUSTOMER_KEY, *(f"best.{name}" for name in output_columns))
    )


def find_ranking_changes(
    contacts: DataFrame, links: DataFrame, individuals: DataFrame
) -> DataFrame:
    """Return individuals whose main number differs between the literal and intended rankings."""
    literal_phones, intended_phones = (
        main_contacts(contacts, links, ranking).select(
            CUSTOMER_KEY, F.col(CONTACT_VALUE).alias(name)
        )
        for name, ranking in (
            ("literal_phone_num", model.LITERAL),
            ("intended_phone_num", model.INTENDED_RANKING),
        )
    )
    mismatches = literal_phones.join(intended_phones, CUSTOMER_KEY).where(
        "literal_phone_num IS DISTINCT FROM intended_phone_num"
    )
    return mismatches.join(individuals, CUSTOMER_KEY, "left_semi")


def find_uncallable_main_contacts(
    contacts: DataFrame, links: DataFrame, individuals: DataFrame, as_of_date: date
) -> DataFrame:
    """Return individuals whose main contact in the mart cannot be called on `as_of_date`, with a `reason_cd`.

    The mart ranks contacts of every type and period, so an address or an expired number can rank first.
    """
    reason = first_matching_label(
        {
            "not_a_phone": ~is_true(model.is_phone()),
            "broken_period": ~is_true(EFFECTIVE_PERIOD.has_days),
            "expired": F.col(EFFECTIVE_PERIOD.end) < as_of_date,
            "not_yet_valid": F.col(EFFECTIVE_PERIOD.start) > as_of_date,
        }
    )
    return (
        main_contacts(contacts, links)
        .withColumn("reason_cd", reason)
        .where("reason_cd IS NOT NULL")
        .join(individuals, CUSTOMER_KEY, "left_semi")
        .selectExpr(
            CUSTOMER_KEY,
            f"{CONTACT_VALUE} AS phone_num",
            "contact_type_cd AS phone_type_cd",
            "reason_cd",
        )
    )


def phone_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the phone mart, selecting main phones by case-insensitive code priority."""
    mart = PhoneMart.from_folder(spark, data_dir, LOAD_DATE)
    return mart.rebuild(Warehouse.scratch(spark), read_table(spark, data_dir, CONTACTS))


def phone_mart_literal_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the phone mart with the literal ranking: only lowercase codes match, and all others rank first."""
    mart = PhoneMart.from_folder(spark, data_dir, LOAD_DATE, model.LITERAL)
    return mart.rebuild(Warehouse.scratch(spark), read_table(spark, data_dir, CONTACTS))


def phone_mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from contacts starting before the cutoff, refresh it with the rest, and return the changes."""
    mart = PhoneMart.from_folder(spark, data_dir, LOAD_DATE)
    warehouse = Warehouse.scratch(spark)
    contacts = read_table(spark, data_dir, CONTACTS)
    is_before_cutoff = is_true(F.col(EFFECTIVE_PERIOD.start) < REFRESH_CUT)
    mart.rebuild(warehouse, contacts.where(is_before_cutoff))
    return mart.refresh(
        warehouse, contacts.where(~is_before_cutoff), delivery=f"from {REFRESH_CUT}"
    )


def phone_mart_load_date_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who entered or left the mart, or whose row count changed, in the year to the load date."""
    inputs = read_tables(spark, data_dir, CONTACTS, LINKS, PARTIES, PARTY_TYPES)
    return compare_load_dates(*inputs, EARLIER_LOAD_DATE, LOAD_DATE)


def phone_mart_row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals by source, showing how many contact rows the mart's joins duplicate or drop."""
    return reconcile_row_counts(
        *read_tables(spark, data_dir, CONTACTS, LINKS, PARTIES, PARTY_TYPES), LOAD_DATE
    )


def phone_mart_ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose main number changes when switching from the literal to the intended ranking."""
    contacts, links, parties, party_types = read_tables(
        spark, data_dir, CONTACTS, LINKS, PARTIES, PARTY_TYPES
    )
    return find_ranking_changes(
        contacts, links, model.get_active_individuals(parties, party_types, LOAD_DATE)
    )


def phone_mart_uncallable_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose main contact in the mart is not a phone or is not valid on the load date."""
    contacts, links, parties, party_types = read_tables(
        spark, data_dir, CONTACTS, LINKS, PARTIES, PARTY_TYPES
    )
    return find_uncallable_main_contacts(
        contacts,
        links,
        model.get_active_individuals(parties, party_types, LOAD_DATE),
        LOAD_DATE,
    )
