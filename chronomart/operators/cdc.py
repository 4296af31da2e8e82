"""Change data capture: deriving, staging, ordering and applying row changes.

A log may contain duplicate and out-of-order rows. A *change* is a distinct log row, using null-safe equality
and exact string comparison. `ChangeLog.start` defines its effective time, and `ChangeLog.order` defines the
order of changes within a key.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.columns import all_not_null, first_matching_label
from chronomart.functions.fingerprint import row_fingerprint
from chronomart.functions.times import timestamp_literal
from chronomart.operators.groups import greatest_per_key
from chronomart.operators.joins import profile_hot_keys, anti_join
from chronomart.operators.sequence import (
    SlicedWindow,
    last_non_null,
    build_sliced_window,
)

INSERT, UPDATE, DELETE = "I", "U", "D"
OPERATIONS = (INSERT, UPDATE, DELETE)
COUNT_COLUMNS = {
    INSERT: "inserted_count",
    UPDATE: "updated_count",
    DELETE: "deleted_count",
}

START = "start_dttm"
IS_DELETE = "is_delete"
HASH = "hash"


@dataclass(frozen=True)
class ChangeLog:
    """Column layout of a CDC log that holds a row image for every write to a table.

    Inserts and updates carry the after image, and deletes the before image. `modified` names the column in
    `values` that holds the row's last-modified time; `captured` names the time the write was logged.
    """

    keys: tuple[str, ...]
    values: tuple[str, ...]
    modified: str
    operation: str
    captured: str

    @property
    def row_columns(self) -> tuple[str, ...]:
        return (*self.keys, *self.values)

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.row_columns, self.operation, self.captured)

    @property
    def required(self) -> tuple[str, ...]:
        """The columns that are never null in a valid log."""
        return (self.operation, self.captured)

    @property
    def is_delete(self) -> str:
        return f"{self.operation} = '{DELETE}'"

    @property
    def start(self) -> str:
        """SQL for a change's effective time. Deletes use the capture time, since their modified time is stale."""
        return f"if({self.is_delete}, {self.captured}, coalesce({self.modified}, {self.captured}))"

    @property
    def order(self) -> tuple[str, ...]:
        """The `add_change_metadata` output columns that sort a key's changes; the log has no sequence number."""
        return (START, self.captured, IS_DELETE, self.operation, *self.values)


def add_change_metadata(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Drop changes with a null key, and add `start_dttm` and `is_delete`."""
    return changes.where(all_not_null(log.keys)).selectExpr(
        *log.columns, f"{log.start} AS {START}", f"{log.is_delete} AS {IS_DELETE}"
    )


def order_changes(changes: DataFrame, log: ChangeLog) -> SlicedWindow:
    """Return a window over each key's deduplicated changes, ordered by effective time."""
    return build_sliced_window(
        add_change_metadata(changes, log), log.keys, log.order, distinct=True
    )


def get_latest_changes(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Return the latest change for each key."""
    return greatest_per_key(add_change_metadata(changes, log), log.keys, log.order)


def to_change_records(
    df: DataFrame, log: ChangeLog, operation: str | Column, captured_at: datetime
) -> DataFrame:
    """Convert rows to CDC records with the given operation and capture time."""
    cdc_cols = {
        log.operation: F.lit(operation),
        log.captured: timestamp_literal(captured_at),
    }
    return df.withColumns(cdc_cols).select(*log.columns)


def unseen(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in `existing_df`, using null-safe equality on all columns of `df`.

    Equivalent to `subtract`, but needs one shuffle instead of two and deduplicates map-side before it.
    """
    combined = df.select("*", F.lit(False).alias("_is_known")).union(
        existing_df.select(*df.columns, F.lit(True))
    )
    deduplicated = combined.groupBy(*df.columns).agg(
        F.bool_or("_is_known").alias("_is_known")
    )
    return deduplicated.where("NOT _is_known").drop("_is_known")


def add_fingerprint(changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Add a `hash` column with the fingerprint of each change's log columns."""
    return changes.withColumn(HASH, row_fingerprint(changes, log.columns))


def operation_counts(log: ChangeLog) -> list[Column]:
    """Return aggregate expressions that count inserts, updates and deletes."""
    return [
        F.expr(f"count_if({log.operation} = '{code}') AS {name}")
        for code, name in COUNT_COLUMNS.items()
    ]


def apply_changes(target: DataFrame, changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Merge changes into `target`: each key's latest change replaces or deletes all rows for that key."""
    upserts = (
        get_latest_changes(changes, log)
        .where(~F.col(IS_DELETE))
        .select(*log.row_columns)
    )
    return anti_join(
        target, changes, log.keys, *profile_hot_keys(target, log.keys)
    ).unionByName(upserts)


def compare_extracts(before: DataFrame, after: DataFrame, log: ChangeLog) -> DataFrame:
    """Return the keys that differ between two extracts, with `before` and `after` structs (null if absent).

    Rows with a null key are dropped. For duplicate keys, the most recently modified row is used.
    """
    row_image = F.struct(
        log.modified, *(name for name in log.values if name != log.modified)
    )
    before_images, after_images = (
        df.where(all_not_null(log.keys))
        .groupBy(*log.keys)
        .agg(F.max(row_image).alias(side))
        for side, df in (("before", before), ("after", after))
    )
    return before_images.join(after_images, list(log.keys), "full").where(
        "before IS DISTINCT FROM after"
    )


def diff_extracts(
    before: DataFrame, after: DataFrame, log: ChangeLog, captured_at: datetime
) -> DataFrame:
    """Return the net changes from `before` to `after` as CDC records with capture time `captured_at`."""
    operation = first_matching_label(
        {INSERT: F.isnull("before"), DELETE: F.isnull("after")}, UPDATE
    )
    differences = compare_extracts(before, after, log).withColumn(
        "image", F.coalesce("after", "before")
    )
    return to_change_records(
        differences.select("*", "image.*"), log, operation, captured_at
    )


def net_changes(changes: DataFrame, log: ChangeLog, period: Column) -> DataFrame:
    """Return one net change per key and `period` (a named column), with the latest row image.

    A key is omitted from a period if its first change there is an insert and its last is a delete.
    """
    sort_key = F.struct(*log.order)
    is_inserted = F.col(f"first.{log.operation}") == INSERT
    is_deleted = F.col(f"last.{IS_DELETE}")
    return (
        add_change_metadata(changes.distinct(), log)
        .groupBy(*log.keys, period)
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.count("*").alias("size"),
        )
        .where(~(is_inserted & is_deleted))
        .withColumn(
            "net_operation_cd",
            first_matching_label({DELETE: is_deleted, INSERT: is_inserted}, UPDATE),
        )
        .select(
            "*",
            *(f"last.{name}" for name in log.values),
            F.col("size").alias("change_count"),
        )
        .drop("first", "last", "size")
    )


def get_state_as_of(changes: DataFrame, log: ChangeLog, as_of: datetime) -> DataFrame:
    """Return the change in effect at `as_of` for each key that exists then, with the start of its next change."""
    has_started = F.col(START) <= timestamp_literal(as_of)
    return (
        add_change_metadata(changes, log)
        .groupBy(*log.keys)
        .agg(
            F.max(F.when(has_started, F.struct(*log.order))).alias("change"),
            F.min(F.when(~has_started, F.col(START))).alias("next_change_dttm"),
        )
        .where(f"NOT change.{IS_DELETE}")
        .select(*log.keys, "change.*", "next_change_dttm")
    )


def join_change_as_of(
    probes: DataFrame, changes: DataFrame, log: ChangeLog, time_col: str, id_col: str
) -> DataFrame:
    """As-of join: add a `change` struct with the latest change for each probe's key at or before `time_col`.

    Probes and changes are unioned and sorted, which avoids joining each probe to every change for its key.
    `id_col` must be a unique, non-null probe column. The two inputs may share only the key column names.
    """
    timed_probes = probes.select("*", F.col(time_col).alias(START))
    combined = add_change_metadata(changes, log).unionByName(
        timed_probes, allowMissingColumns=True
    )
    change = F.when(F.isnull(id_col), F.struct(*log.order))
    window = build_sliced_window(
        combined, log.keys, [START, id_col, *log.order[1:]], distinct=True
    )
    forward_filled = window.add(change=last_non_null(change)).rows
    return forward_filled.where(F.col(id_col).isNotNull()).select(
        *probes.columns, "change"
    )
