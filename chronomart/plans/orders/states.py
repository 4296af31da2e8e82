"""Order state over time: point-in-time state, status periods, lifecycles and status transitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronomart.functions.columns import first_matching_label
from chronomart.functions.times import seconds_between
from chronomart.operators import cdc
from chronomart.operators.cdc import IS_DELETE, START
from chronomart.operators.joins import profile_hot_keys, lookup_join
from chronomart.operators.sequence import (
    lead_value,
    group_size,
    first_value,
    position,
    lag_value,
    running_count,
)
from chronomart.plans.orders.model import DELETED, ORDER_LOG, order_state, read_log
from chronomart.sources.tables import CHANGES, REQUESTS, read_tables
from chronomart.sources.warehouse import Warehouse

STATUS_PERIODS_TABLE = "order_status_spells"
LIFECYCLE_FACTS_TABLE = "order_lifecycle_facts"

# The as-of timestamp and month-start cutoffs used by the point-in-time queries.
AS_OF = datetime(2023, 2, 15)
MONTH_CUTOFFS = (date(2022, 12, 1), *(date(2023, month, 1) for month in range(1, 6)))

MILESTONES = {
    "formed": "formed",
    "sent": "sent",
    "delivered": "delivered",
    "cancelled": "cancellation",
}
OUTCOMES = {
    "p_delivered": "delivered",
    "p_cancelled": "cancellation",
    "p_deleted": DELETED,
}


def find_restatements(changes: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Find orders whose state at a cutoff, as reported then, differs from their state at that cutoff as known now.

    Only a late-arriving change (effective by the cutoff but captured after it) can cause a restatement,
    so only orders with such a change are compared.
    """
    enriched_changes = cdc.add_change_metadata(changes, ORDER_LOG)
    candidates = (
        enriched_changes.where(f"{START} < updated_dttm")
        .withColumn("cut_date", F.explode(F.lit(list(cutoffs))))
        .where(f"{START} <= cut_date AND cut_date < updated_dttm")
        .select("order_id", "cut_date")
        .distinct()
    )
    change = F.struct(*ORDER_LOG.order)
    return (
        lookup_join(
            enriched_changes,
            candidates,
            ["order_id"],
            "inner",
            *profile_hot_keys(changes, ["order_id"]),
        )
        .where(f"{START} <= cut_date")
        .groupBy("cut_date", "order_id")
        .agg(
            F.max(change).alias("actual"),
            F.max(F.when(F.expr("updated_dttm <= cut_date"), change)).alias("known"),
        )
        .selectExpr(
            "cut_date",
            "order_id",
            "coalesce(NOT known.is_delete, false) AS reported_live",
            "if(NOT known.is_delete, known.status_nm, NULL) AS reported_status_nm",
            "NOT actual.is_delete AS true_live",
            "if(NOT actual.is_delete, actual.status_nm, NULL) AS true_status_nm",
        )
        .where(
            "reported_live != true_live OR reported_status_nm IS DISTINCT FROM true_status_nm"
        )
        .drop("true_live")
    )


def build_status_periods(changes: DataFrame) -> DataFrame:
    """Collapse an order's consecutive changes with the same status into one period, numbered by `spell_no`.

    Deletes form separate periods. Each period ends when the next starts, and the last has a null `end_dttm`.
    """
    state = F.struct("status_nm", IS_DELETE)
    period_starts = (
        cdc.order_changes(changes, ORDER_LOG)
        .add(change_no=position(), changes=group_size(), previous=lag_value(state))
        .where(~state.eqNullSafe(F.col("previous")))
    )
    periods = period_starts.add(
        spell_no=position(), end_dttm=lead_value(START), next_no=lead_value("change_no")
    )
    return periods.rows.selectExpr(
        "order_id",
        "spell_no",
        "status_nm",
        f"{IS_DELETE} AS is_deleted",
        START,
        "end_dttm",
        "coalesce(next_no, changes + 1) - change_no AS change_count",
    )


def build_lifecycle_facts(changes: DataFrame) -> DataFrame:
    """Return one row per order lifecycle, with the time it first reached each milestone, or null if it never did.

    A lifecycle starts at the order's first change and at each later insert, since the ID of a deleted
    order may be reused. `life_no` numbers the lifecycles from 1.
    """
    is_insert = F.col("operation_cd") == cdc.INSERT
    is_delete = F.col(IS_DELETE)
    start = F.col(START)
    ordered_changes = cdc.order_changes(changes, ORDER_LOG).add(
        change_no=position(),
        inserts=running_count(is_insert),
        opens_with_insert=first_value(is_insert),
    )
    milestone_aggs = (
        F.min(F.when(~is_delete & (F.col("status_nm") == status), start)).alias(
            f"{name}_dttm"
        )
        for name, status in MILESTONES.items()
    )
    return ordered_changes.rows.groupBy(
        "order_id", F.expr("inserts + if(opens_with_insert, 0, 1) AS life_no")
    ).agg(
        F.min(start).alias(START),
        *milestone_aggs,
        F.min(F.when(is_delete, start)).alias("deleted_dttm"),
        F.count("*").alias("change_count"),
        F.max_by("status_nm", "change_no").alias("last_status_nm"),
    )


def get_state_transitions(changes: DataFrame) -> DataFrame:
    """Return `from_state`, `to_state` and the elapsed `seconds` for each pair of consecutive changes to an order."""
    ordered_changes = cdc.order_changes(changes, ORDER_LOG).add(
        to_state=lead_value(order_state()), until=lead_value(START)
    )
    return ordered_changes.rows.where("until IS NOT NULL").select(
        "order_id",
        order_state().alias("from_state"),
        "to_state",
        seconds_between(START, "until").alias("seconds"),
    )


def summarize_transitions(changes: DataFrame) -> DataFrame:
    """Aggregate the transition count, distinct order count and mean duration for each pair of states.

    `share` is the fraction of all transitions out of the same `from_state`. Self-transitions are included.
    """
    transition_stats = (
        get_state_transitions(changes)
        .groupBy("from_state", "to_state")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("seconds").cast("double").alias("seconds"),
        )
    )
    outgoing_count = F.sum("move_count").over(Window.partitionBy("from_state"))
    return transition_stats.withColumns(
        {
            "share": F.col("move_count") / outgoing_count,
            "mean_seconds": F.col("seconds") / F.col("move_count"),
        }
    ).drop("seconds")


def compute_outcome_probabilities(changes: DataFrame) -> DataFrame:
    """Compute outcome probabilities per transient state, modeling transitions as an absorbing Markov chain.

    Spark counts the transitions. With only eight states, the linear system solved on the driver has at
    most five equations.
    """
    counts = (
        get_state_transitions(changes)
        .groupBy("from_state", "to_state")
        .count()
        .collect()
    )
    transient_states = sorted(
        {state for state, _, _ in counts} - set(OUTCOMES.values())
    )
    to_states = [*transient_states, *OUTCOMES.values()]
    count_matrix = np.zeros((len(transient_states), len(to_states)))
    outgoing_counts = np.zeros(len(transient_states), dtype=np.int64)
    for from_state, to_state, count in counts:
        if from_state in transient_states:
            outgoing_counts[transient_states.index(from_state)] += count
            if to_state in to_states:
                count_matrix[
                    transient_states.index(from_state), to_states.index(to_state)
                ] = count
    probabilities = _solve_absorption_probabilities(
        *np.hsplit(count_matrix / outgoing_counts[:, None], [len(transient_states)])
    )
    table = pa.table(
        {
            "state": pa.array(transient_states, pa.string()),
            "move_count": outgoing_counts,
            **dict(zip(OUTCOMES, probabilities.T)),
        }
    )
    return changes.sparkSession.createDataFrame(table)


def _solve_absorption_probabilities(
    transient: np.ndarray, absorbing: np.ndarray
) -> np.ndarray:
    """Solve `x = transient @ x + absorbing`.

    States that cannot reach an outcome get 0 and are excluded, since they would make the system singular.
    """
    reaches_outcome = absorbing.any(axis=1)
    for _ in range(len(transient)):
        reaches_outcome = reaches_outcome | transient[:, reaches_outcome].any(axis=1)
    probabilities = np.zeros_like(absorbing)
    submatrix = transient[np.ix_(reaches_outcome, reaches_outcome)]
    probabilities[reaches_outcome] = np.linalg.solve(
        np.eye(len(submatrix)) - submatrix, absorbing[reaches_outcome]
    )
    return probabilities.clip(0, 1)


def order_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders that were live at `AS_OF`, each with the validity interval of its effective version."""
    return cdc.get_state_as_of(read_log(spark, data_dir), ORDER_LOG, AS_OF).selectExpr(
        "order_id",
        "status_nm",
        "create_dttm",
        f"{START} AS valid_from_dttm",
        "next_change_dttm",
    )


def order_state_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-end order states that were restated by late-arriving changes."""
    return find_restatements(read_log(spark, data_dir), MONTH_CUTOFFS)


def request_status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each request to the order version in effect at request time.

    `state_cd` is 'live', 'deleted', or 'unknown' if the log has no change for the order up to that time.
    """
    requests, changes = read_tables(spark, data_dir, REQUESTS, CHANGES)
    state = first_matching_label(
        {"unknown": F.isnull("change"), "deleted": F.col("change.is_delete")}, "live"
    )
    return cdc.join_change_as_of(
        requests, changes, ORDER_LOG, "requested_dttm", "request_id"
    ).select(
        "request_id",
        "order_id",
        "requested_dttm",
        state.alias("state_cd"),
        "change.status_nm",
        F.col(f"change.{START}").alias("valid_from_dttm"),
    )


def order_status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the status period table, which merges consecutive versions with the same status."""
    return Warehouse.scratch(spark).publish(
        STATUS_PERIODS_TABLE, build_status_periods(read_log(spark, data_dir))
    )


def order_lifecycle_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the order lifecycle fact table, with a separate row for each reuse of an order ID."""
    return Warehouse.scratch(spark).publish(
        LIFECYCLE_FACTS_TABLE, build_lifecycle_facts(read_log(spark, data_dir))
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, share and mean duration of each order state transition."""
    return summarize_transitions(read_log(spark, data_dir))


def order_outcome_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that an order in each state ends up delivered, cancelled or deleted."""
    return compute_outcome_probabilities(read_log(spark, data_dir))
