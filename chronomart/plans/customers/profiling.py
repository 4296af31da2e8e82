"""Contact data quality profiling at the source, value and row level."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.codes import is_true, matches_like
from chronomart.operators.classifier import Classifier, ClassifierMetrics, held_out
from chronomart.operators.joins import flag_matches, profile_hot_keys
from chronomart.plans.customers import model
from chronomart.plans.customers.model import EFFECTIVE_PERIOD, PARTY_KEY, CONTACT_VALUE
from chronomart.sources.tables import CONTACTS, PARTIES, read_table, read_tables
from chronomart.sources.warehouse import Warehouse

CONTACT_SCORES_TABLE = "contact_quality_scores"

# Minimum share of non-null rows for a value to be reported as hot. A sketch tracking `MAX_TRACKED_VALUES`
# values has an error below 0.05% of its row count.
HOT_VALUE_MIN_SHARE = 0.0015
MAX_TRACKED_VALUES = 10_000
# Per-partition sketches are merged in this many groups, so that no single task has to merge them all.
SKETCH_MERGE_GROUPS = 256
# 2**18 hashes per source: at most 4 MB, with a standard error of 0.2%.
THETA_LG_NOM_ENTRIES = 18

CONTACT_QUALITY_CLASSIFIER = Classifier(
    weights="good_contact_weights",
    features={
        "source": "lower(trim(src_cd))",
        "type": "lower(trim(contact_type_cd))",
        "trusted": "trust_system_flg",
        "start_year": f"year({EFFECTIVE_PERIOD.start})",
        "shape": f"""CASE WHEN length({CONTACT_VALUE}) < 6 THEN 'junk'
                          WHEN {CONTACT_VALUE} RLIKE '0{{9}}' THEN 'placeholder'
                          WHEN {CONTACT_VALUE} RLIKE '^[+]7[0-9]{{10}}$' THEN 'standard number'
                          WHEN contains({CONTACT_VALUE}, '@') THEN 'address'
                          WHEN {CONTACT_VALUE} IS NOT NULL THEN 'other' END""",
    },
    probability="p_good",
)


def profile_quality_by_source(contacts: DataFrame, parties: DataFrame) -> DataFrame:
    """Count total, distinct, trusted, good-quality, missing-value, invalid-period and orphan rows per source."""
    metric_conditions = {
        "trusted_count": F.col("trust_system_flg"),
        "good_count": matches_like("contact_quality_code", model.GOOD_QUALITY_PATTERN),
        "missing_value_count": ~is_true(F.col(CONTACT_VALUE) != ""),
        "bad_period_count": ~is_true(EFFECTIVE_PERIOD.has_days),
        "orphan_count": ~F.col("has_owner"),
    }
    distinct_contacts = contacts.groupBy(*contacts.columns).agg(
        F.count("*").alias("copies")
    )
    return (
        flag_matches(
            distinct_contacts,
            parties,
            [PARTY_KEY],
            "has_owner",
            *profile_hot_keys(contacts, [PARTY_KEY]),
        )
        .groupBy(model.source_code())
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_row_count"),
            *(
                F.sum(F.when(condition, F.col("copies")).otherwise(0)).alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
    )


def find_hot_values(contacts: DataFrame) -> DataFrame:
    """Find contact values estimated to make up at least `HOT_VALUE_MIN_SHARE` of the non-null rows.

    Only frequent-item sketches are shuffled.
    """
    non_null_contacts = contacts.where(f"{CONTACT_VALUE} IS NOT NULL")
    return (
        non_null_contacts.groupBy(F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(
            F.expr(
                f"approx_top_k({CONTACT_VALUE}, {MAX_TRACKED_VALUES}, {MAX_TRACKED_VALUES}) AS commonest"
            )
        )
        .select(F.inline("commonest"))
        .groupBy(F.col("item").alias(CONTACT_VALUE))
        .agg(F.sum("count").alias("estimated_rows"))
        .withColumn("total_rows", non_null_contacts.agg(F.count("*")).scalar())
        .where(f"estimated_rows >= {HOT_VALUE_MIN_SHARE} * total_rows")
    )


def estimate_source_overlap(contacts: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of each source pair's values, using one theta sketch per source."""
    # Hash the values first: theta sketches ignore empty strings, which must count as a value here.
    hashed_values = contacts.where(f"{CONTACT_VALUE} IS NOT NULL").select(
        model.source_code(), F.xxhash64(CONTACT_VALUE).alias("value")
    )
    sketches = hashed_values.selectExpr(
        *(
            f"theta_sketch_agg(if(source_cd = '{source}', value, NULL), {THETA_LG_NOM_ENTRIES}) AS {source}"
            for source in model.SOURCES
        )
    )
    pair_estimates = (
        F.struct(
            F.lit(source_a).alias("source_a"),
            F.lit(source_b).alias("source_b"),
            F.theta_sketch_estimate(
                F.theta_union(source_a, source_b, THETA_LG_NOM_ENTRIES)
            ).alias("union_count"),
            F.theta_sketch_estimate(F.theta_intersection(source_a, source_b)).alias(
                "shared_count"
            ),
        )
        for source_a, source_b in combinations(sorted(model.SOURCES), 2)
    )
    return sketches.select(F.inline(F.array(*pair_estimates)))


def label_contacts(contacts: DataFrame) -> DataFrame:
    """Add `label` (whether the contact passed its quality check, null if unchecked) and `is_held_out`."""
    return contacts.select(
        "*",
        matches_like("contact_quality_code", model.GOOD_QUALITY_PATTERN).alias("label"),
        held_out(PARTY_KEY),
    )


def score_contacts(
    warehouse: Warehouse, contacts: DataFrame, retrain: bool = False
) -> ClassifierMetrics:
    """Publish each contact's predicted probability of good quality and return the holdout metrics.

    The model is trained only if none is stored or `retrain` is set.
    """
    labelled = label_contacts(contacts)
    if retrain or not CONTACT_QUALITY_CLASSIFIER.is_trained(warehouse):
        CONTACT_QUALITY_CLASSIFIER.train(warehouse, labelled)
    return CONTACT_QUALITY_CLASSIFIER.held_out_quality(
        warehouse.publish(
            CONTACT_SCORES_TABLE, CONTACT_QUALITY_CLASSIFIER.score(warehouse, labelled)
        )
    )


def contact_quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a data quality scorecard per source, to validate the source priorities used to rank contacts."""
    return profile_quality_by_source(*read_tables(spark, data_dir, CONTACTS, PARTIES))


def approx_hot_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-frequency values, such as placeholder and switchboard numbers, with estimated row counts."""
    return find_hot_values(read_table(spark, data_dir, CONTACTS))


def approx_source_number_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in contact values between sources, to identify largely redundant sources."""
    return estimate_source_overlap(read_table(spark, data_dir, CONTACTS))


def contact_quality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each contact's probability of good quality, using a model trained on the checked contacts."""
    warehouse = Warehouse.scratch(spark)
    score_contacts(warehouse, read_table(spark, data_dir, CONTACTS))
    return warehouse.read(CONTACT_SCORES_TABLE)
