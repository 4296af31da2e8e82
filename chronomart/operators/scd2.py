"""SCD Type 2 history: one row per version, valid from its start (inclusive) to its end (exclusive).

Two merge strategies are supported. With the *gapless* strategy, each version ends where the key's next version
starts, regardless of load order and batching. The *literal* strategy closes a key's latest stored version and
then appends all staged changes as open versions, so its result depends on how the changes were batched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.columns import all_not_null
from chronomart.functions.times import timestamp_literal
from chronomart.operators.cdc import DELETE, UPDATE, ChangeLog
from chronomart.operators.joins import HotKeys, profile_hot_keys, lookup_join
from chronomart.operators.sequence import lead_value, build_sliced_window
from chronomart.sources.scratch import materialize

VALID_FROM = "valid_from_dttm"
VALID_TO = "valid_to_dttm"
# Literal strategy only: true if a later load may still close the version, or if it is the key's last change.
IS_LATEST = "is_latest"

# Sentinel end timestamp for open versions.
OPEN_END = datetime(2999, 12, 31, 23, 59, 59)


@dataclass(frozen=True)
class VersionSpec:
    """Specification for deriving SCD2 versions from source rows.

    `columns` uniquely identify a version. `recorded` is the non-null column among them that holds the time the
    row was recorded. A key's versions are ordered by `start`, then by `tie_breaks`; both are SQL expressions.
    """

    keys: tuple[str, ...]
    columns: tuple[str, ...]
    recorded: str
    start: str
    tie_breaks: tuple[str, ...] = ()
    open_end: datetime | None = OPEN_END

    @classmethod
    def of_log(cls, log: ChangeLog) -> VersionSpec:
        """Build the spec for a change log, with versions ordered as in `ChangeLog.order`."""
        tie_breaks = (log.captured, log.is_delete, log.operation, *log.values)
        return cls(
            log.keys,
            log.columns,
            recorded=log.captured,
            start=log.start,
            tie_breaks=tie_breaks,
        )

    @classmethod
    def of_events(
        cls, keys: Sequence[str], time_col: str, tracked_cols: Sequence[str]
    ) -> VersionSpec:
        """Build the spec for events that each set a key's `tracked_cols`, effective from `time_col`."""
        return cls(
            tuple(keys),
            (*keys, time_col, *tracked_cols),
            recorded=time_col,
            start=time_col,
            tie_breaks=tuple(tracked_cols),
        )


def mark_deletes(versions_df: DataFrame, log: ChangeLog) -> DataFrame:
    """Mark delete versions as tombstones, with `deleted_flg` set to '1' and `deleted_dttm` to their start."""
    is_delete = F.expr(log.is_delete)
    return versions_df.withColumns(
        {
            "deleted_flg": F.when(is_delete, "1").otherwise("0"),
            "deleted_dttm": F.when(is_delete, F.col(VALID_FROM)),
        }
    )


def get_versions_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the versions valid at `as_of`, including tombstones."""
    return history_df.where(
        (F.col(VALID_FROM) <= timestamp_literal(as_of))
        & (timestamp_literal(as_of) < F.col(VALID_TO))
    )


def build_version_history(
    df: DataFrame, spec: VersionSpec, ranges: str | None = None
) -> DataFrame:
    """Assign gapless validity periods to distinct rows. Rows with a null key have no successor and stay open.

    See `build_sliced_window` for the meaning of `ranges`, both here and in the merge functions.
    """
    valid_from = F.expr(spec.start)
    sliced_window = build_sliced_window(
        df, spec.keys, [spec.start, *spec.tie_breaks], ranges=ranges
    ).add(_next=lead_value(valid_from))
    valid_to = F.coalesce(
        F.when(all_not_null(spec.keys), F.col("_next")),
        timestamp_literal(spec.open_end),
    )
    return sliced_window.rows.withColumns(
        {VALID_FROM: valid_from, VALID_TO: valid_to}
    ).drop("_next")


def merge_gapless(
    stored_df: DataFrame,
    staged_df: DataFrame,
    spec: VersionSpec,
    ranges: str | None = None,
) -> DataFrame:
    """Merge new, distinct staged rows with stored versions of a gapless history and recompute their validity periods.

    For each staged row, `stored_df` must include every version of its key that does not end before the row starts.
    Other versions are optional, since the end of a closed version can only move earlier.
    """
    old_valid_to = F.nullif(F.col(VALID_TO), timestamp_literal(spec.open_end)).alias(
        "_old_end"
    )
    union_df = staged_df.unionByName(
        stored_df.select(*staged_df.columns, old_valid_to), allowMissingColumns=True
    )
    valid_to = F.coalesce(
        F.least(VALID_TO, "_old_end"), timestamp_literal(spec.open_end)
    )
    return (
        build_version_history(union_df, replace(spec, open_end=None), ranges)
        .withColumn(VALID_TO, valid_to)
        .drop("_old_end")
    )


def to_open_versions(changes_df: DataFrame, log: ChangeLog) -> DataFrame:
    """Convert each change to a version valid from its modified time until `OPEN_END`."""
    return changes_df.withColumns(
        {VALID_FROM: F.col(log.modified), VALID_TO: timestamp_literal(OPEN_END)}
    )


def _closes(log: ChangeLog) -> Column:
    return F.col(log.operation).isin(UPDATE, DELETE)


def merge_literal(
    latest_df: DataFrame | None,
    staged_df: DataFrame,
    log: ChangeLog,
    ranges: str | None = None,
) -> DataFrame:
    """Merge staged changes with the latest stored versions using the literal strategy, and add `IS_LATEST`.

    All stored versions tied for a key's latest start are closed at its earliest staged update or delete,
    overwriting any previous end.
    """
    versions_df = to_open_versions(staged_df, log).withColumn(
        "_is_stored", F.lit(False)
    )
    if latest_df is not None:
        versions_df = versions_df.union(
            latest_df.withColumn("_is_stored", F.lit(True)).select(*versions_df.columns)
        )
    is_closing = ~F.col("_is_stored") & _closes(log)
    key_summary_df = versions_df.groupBy(*log.keys).agg(
        F.max(F.when(F.col("_is_stored"), F.col(VALID_FROM))).alias("_closed_start"),
        F.bool_or(is_closing).alias("_closes"),
        F.min(F.when(is_closing, F.col(log.modified))).alias("_end"),
        *_latest_time_aggregates(log),
    )
    is_closed = F.expr(f"_is_stored AND _closes AND {VALID_FROM} = _closed_start")
    return lookup_join(
        versions_df,
        key_summary_df,
        log.keys,
        "left",
        *profile_hot_keys(versions_df, log.keys),
        ranges=ranges,
    ).select(
        *staged_df.columns,
        VALID_FROM,
        F.when(is_closed, F.col("_end")).otherwise(F.col(VALID_TO)).alias(VALID_TO),
        _is_latest(log),
    )


def flag_latest(
    versions_df: DataFrame,
    changes_df: DataFrame,
    log: ChangeLog,
    hot: HotKeys,
    ranges: str | None = None,
) -> DataFrame:
    """Add `IS_LATEST` to versions built from `changes_df` with the literal strategy."""
    key_summary_df = changes_df.groupBy(*log.keys).agg(*_latest_time_aggregates(log))
    joined_df = lookup_join(
        versions_df,
        key_summary_df,
        log.keys,
        hot=hot,
        ranges=ranges,
        profile=changes_df,
    )
    return joined_df.select(*versions_df.columns, _is_latest(log))


def _latest_time_aggregates(log: ChangeLog) -> list[Column]:
    return [
        F.max(log.modified).alias("_last_modified"),
        F.max(F.expr(log.start)).alias("_last_start"),
    ]


def _is_latest(log: ChangeLog) -> Column:
    return F.expr(
        f"coalesce({log.modified} = _last_modified OR {log.start} = _last_start, false) AS {IS_LATEST}"
    )


def replay_literal(
    changes_df: DataFrame, log: ChangeLog, run_id: Column, hot: HotKeys | None = None
) -> DataFrame:
    """Compute in a single pass the history that calling `merge_literal` once per `run_id` would build.

    A run closes the versions with the latest start among the key's earlier runs, and a later run that finds
    the same latest start overwrites that end. The window holds one row per run, regardless of key skew.
    `hot` is the skew profile of `changes_df` on (key, modified time).
    """
    is_closing = _closes(log)
    runs_df = changes_df.groupBy(*log.keys, run_id.alias("_run")).agg(
        F.max(log.modified).alias("_latest"),
        F.bool_or(is_closing).alias("_closes"),
        F.min(F.when(is_closing, F.col(log.modified))).alias("_end"),
    )
    prior_runs_window = (
        Window.partitionBy(*log.keys)
        .orderBy("_run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end_times_df = (
        runs_df.withColumn(VALID_FROM, F.max("_latest").over(prior_runs_window))
        .where("_closes")
        .groupBy(*log.keys, VALID_FROM)
        .agg(F.max("_run").alias("_run"), F.max_by("_end", "_run").alias("_end"))
    )
    versions_df = lookup_join(
        to_open_versions(changes_df.distinct(), log),
        end_times_df,
        [*log.keys, VALID_FROM],
        hot=hot,
    )
    valid_to = F.when(run_id < F.col("_run"), F.col("_end")).otherwise(F.col(VALID_TO))
    return versions_df.withColumn(VALID_TO, valid_to).drop("_run", "_end")


def audit_versions(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each key's versions and validity period anomalies, and flag valid histories in `is_sound`."""
    periods_df = materialize(
        history_df.where(all_not_null(keys))
        .groupBy(
            *keys, F.col(VALID_FROM).alias("begins"), F.col(VALID_TO).alias("ends")
        )
        .agg(F.count("*").alias("copies"))
    ).withColumn("bounded", all_not_null(["begins", "ends"]))
    # Periods with a null bound sort first, so they never follow a bounded period. Every duplicate of a period
    # except the last is followed by another duplicate, hence `copies - 1` below.
    ordered_df = (
        build_sliced_window(periods_df, keys, ["bounded", "begins", "ends"])
        .add(next=lead_value("begins"))
        .rows
    )
    metrics = {
        "version_count": "copies",
        "open_count": f"if(ends = TIMESTAMP_NTZ '{OPEN_END}', copies, 0)",
        "null_bound_count": "if(bounded, 0, copies)",
        "zero_length_count": "if(ends = begins, copies, 0)",
        "reversed_count": "if(ends < begins, copies, 0)",
        "overlap_count": "if(ends > begins, copies - 1, 0) + if(bounded AND ends > next, 1, 0)",
        "gap_count": "if(ends < begins, copies - 1, 0) + if(bounded AND ends < next, 1, 0)",
    }
    is_valid_sql = "open_count = 1 AND null_bound_count + reversed_count + overlap_count + gap_count = 0"
    return (
        ordered_df.groupBy(*keys)
        .agg(
            *(
                F.expr(f"sum({metric_sql}) AS {name}")
                for name, metric_sql in metrics.items()
            )
        )
        .withColumn("is_sound", F.expr(is_valid_sql))
    )
