"""Apply, audit, resolve and suggest links from parties to their master records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.operators.classifier import Classifier, held_out
from chronomart.operators.graphs import resolve_roots
from chronomart.operators.groups import greatest_per_key, repeated_keys
from chronomart.operators.joins import flag_matches, profile_hot_keys, lookup_join
from chronomart.plans.customers import model
from chronomart.plans.customers.model import (
    EFFECTIVE_PERIOD,
    MASTER_KEY,
    PARTY_KEY,
    CONTACT_VALUE,
)
from chronomart.sources.scratch import materialize
from chronomart.sources.tables import CONTACTS, LINKS, PARTIES, read_table, read_tables
from chronomart.sources.warehouse import Warehouse

PAIR_SCORES = "master_link_scores"
REVIEW_QUEUE = "master_link_review"

SAME_PARTY_CLASSIFIER = Classifier(
    weights="same_party_weights",
    features={
        "shared_values": "least(shared_count, 4)",
        "share_of_party": "floor(4 * shared_count / party_values)",
        "share_of_master": "floor(4 * shared_count / master_values)",
        "fewest_holders": "least(holders, 5)",
        "fewest_masters": "least(masters, 3)",
        "same_type": "same_type",
        "contact_type": "contact_type",
        "start_distance": "floor(log(4, 1 + start_distance))",
        "held_together": "held_together",
    },
    probability="p_same",
)


def audit_master_links(
    links: DataFrame, contacts: DataFrame, parties: DataFrame
) -> DataFrame:
    """Return parties with multiple master links and the number of extra contact rows from the join fan-out.

    A `master_count` above 1 indicates conflicting links rather than just duplicates. A master is unknown
    if it is missing from the party table.
    """
    link_counts = (
        model.filter_master_links(links)
        .groupBy(PARTY_KEY, MASTER_KEY)
        .agg(F.count("*").alias("links"))
    )
    contact_counts = contacts.groupBy(PARTY_KEY).agg(
        F.count("*").alias("contact_count")
    )
    return (
        flag_matches(
            link_counts,
            parties.withColumnRenamed(PARTY_KEY, MASTER_KEY),
            [MASTER_KEY],
            "is_known",
            *profile_hot_keys(links, [MASTER_KEY]),
        )
        .groupBy(PARTY_KEY)
        .agg(
            F.sum("links").alias("link_count"),
            F.count(MASTER_KEY).alias("master_count"),
            F.expr(
                f"count_if({MASTER_KEY} IS NOT NULL AND NOT is_known) AS unknown_master_count"
            ),
        )
        .where("link_count > 1")
        .join(contact_counts, PARTY_KEY, "left")
        .fillna({"contact_count": 0})
        .withColumn("surplus_rows", F.expr("contact_count * (link_count - 1)"))
    )


def resolve_final_masters(links: DataFrame) -> DataFrame:
    """Follow links transitively and return each linked party's root master and hop count.

    If a party has several masters, the smallest key is followed. Self-links are ignored. If the path
    reaches a cycle, `is_looping` is true and `root_rk` and `hop_count` are null.
    """
    edges = (
        model.filter_master_links(links)
        .where(f"{PARTY_KEY} != {MASTER_KEY}")
        .groupBy(PARTY_KEY)
        .agg(F.min(MASTER_KEY))
    )
    return resolve_roots(edges.toDF("node", "target")).selectExpr(
        f"node AS {PARTY_KEY}",
        "root AS root_rk",
        "hops AS hop_count",
        "root IS NULL AS is_looping",
    )


def build_candidate_pairs(contacts: DataFrame, parties: DataFrame) -> DataFrame:
    """Pair non-master parties with masters that share a personal contact value, and compute match features.

    Values are filtered by holder count before `collect_list`, so placeholders are never exploded into pairs.
    """
    party_values = materialize(
        contacts.dropna(subset=[PARTY_KEY, CONTACT_VALUE])
        .groupBy(PARTY_KEY, CONTACT_VALUE)
        .agg(
            F.min(F.lower("contact_type_cd")).alias("type"),
            F.min(EFFECTIVE_PERIOD.start).alias("since"),
            F.max(EFFECTIVE_PERIOD.end).alias("until"),
        )
    )
    personal_values = repeated_keys(party_values, [CONTACT_VALUE], "holders").where(
        F.col("holders") <= model.MAX_PERSONAL_HOLDERS
    )
    party_stats = party_values.groupBy(PARTY_KEY).agg(F.count("*").alias("value_count"))
    party_stats = flag_matches(
        party_stats, model.filter_master_parties(parties), [PARTY_KEY], "is_master"
    )
    holder = F.struct(PARTY_KEY, "type", "since", "until", "value_count")
    hot_values, hot_parties = profile_hot_keys(
        party_values, [CONTACT_VALUE], [PARTY_KEY]
    )
    holders_by_value = (
        lookup_join(
            lookup_join(
                party_values, personal_values, [CONTACT_VALUE], "inner", hot_values
            ),
            party_stats,
            [PARTY_KEY],
            "inner",
            hot_parties,
        )
        .groupBy(CONTACT_VALUE, "holders")
        .agg(
            F.collect_list(F.when(~F.col("is_master"), holder)).alias("parties"),
            F.collect_list(F.when(F.col("is_master"), holder)).alias("masters"),
        )
    )
    return (
        holders_by_value.withColumn("party", F.explode("parties"))
        .withColumn("master", F.explode("masters"))
        .groupBy(f"party.{PARTY_KEY}", F.col(f"master.{PARTY_KEY}").alias("master_rk"))
        .agg(
            F.expr("count(*) AS shared_count"),
            F.expr("min(party.value_count) AS party_values"),
            F.expr("min(master.value_count) AS master_values"),
            F.expr("min(holders) AS holders"),
            F.expr("min(size(masters)) AS masters"),
            F.expr("bool_or(party.type = master.type) AS same_type"),
            F.expr("min(party.type) AS contact_type"),
            F.expr("min(abs(datediff(party.since, master.since))) AS start_distance"),
            F.expr(
                "bool_or(party.since <= master.until AND master.since <= party.until) AS held_together"
            ),
        )
    )


def label_pairs(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Add `label` (whether the party links to this master; null for unlinked parties) and `is_held_out`."""
    known_links = (
        model.filter_master_links(links)
        .dropna()
        .withColumnRenamed(MASTER_KEY, "master_rk")
    )
    flagged = flag_matches(
        flag_matches(pairs, known_links, [PARTY_KEY, "master_rk"], "is_named"),
        known_links,
        [PARTY_KEY],
        "is_linked",
    )
    return flagged.select(
        *pairs.columns,
        F.expr("if(is_linked, is_named, NULL) AS label"),
        held_out(PARTY_KEY),
    )


def suggest_links(
    warehouse: Warehouse,
    contacts: DataFrame,
    parties: DataFrame,
    links: DataFrame,
    retrain: bool = False,
) -> DataFrame:
    """Score all candidate pairs, queue each unlinked party's best match for review, and return the scores.

    The classifier is trained on the existing links if no model is stored or `retrain` is set.
    """
    pairs = materialize(label_pairs(build_candidate_pairs(contacts, parties), links))
    if retrain or not SAME_PARTY_CLASSIFIER.is_trained(warehouse):
        SAME_PARTY_CLASSIFIER.train(warehouse, pairs)
    scored_pairs = SAME_PARTY_CLASSIFIER.score(warehouse, pairs)
    with warehouse.transaction() as tables:
        tables.replace(
            PAIR_SCORES,
            scored_pairs.select(
                PARTY_KEY, "master_rk", "shared_count", "label", "is_held_out", "p_same"
            ),
        )
        scores = tables.read(PAIR_SCORES)
        best_matches = greatest_per_key(
            scores.where("label IS NULL"),
            [PARTY_KEY],
            ["p_same", "shared_count", "master_rk"],
        )
        tables.replace(REVIEW_QUEUE, best_matches)
    SAME_PARTY_CLASSIFIER.held_out_quality(scores)
    return scores


def contact_master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every contact with its master customer key, falling back to the party key if unlinked."""
    contacts, links = read_tables(spark, data_dir, CONTACTS, LINKS)
    return model.with_master_keys(
        contacts, links, *profile_hot_keys(contacts, [PARTY_KEY])
    )


def master_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parties with duplicate or conflicting master links."""
    return audit_master_links(*read_tables(spark, data_dir, LINKS, CONTACTS, PARTIES))


def master_key_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked party's root master and hop count, flagging parties whose links reach a cycle."""
    return resolve_final_masters(read_table(spark, data_dir, LINKS))


def master_link_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match probability for each party and master that share a personal contact value."""
    return suggest_links(
        Warehouse.scratch(spark),
        *read_tables(spark, data_dir, CONTACTS, PARTIES, LINKS),
    )
