"""Operators on date periods with inclusive start and end dates.

None of these operators self-joins the rows of a key. Rows are first aggregated to one per key and date, so
a window partition is bounded by the number of distinct dates, regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.columns import all_not_null
from chronomart.operators.joins import HotKeys, lookup_join
from chronomart.operators.sequence import running_count, build_sliced_window


@dataclass(frozen=True)
class Period:
    """Names of a period's start and end date columns. A period with a null bound or reversed bounds is empty."""

    start: str
    end: str

    @property
    def has_days(self) -> Column:
        return F.expr(f"{self.start} <= {self.end}")

    def covers(self, day: date) -> Column:
        return F.expr(f"{self.start} <= DATE '{day}' AND DATE '{day}' <= {self.end}")


# Output period columns for every operator that intersects or merges periods.
RESULT_PERIOD = Period("from_date", "to_date")


def join_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    on: Sequence[str],
    period: Period,
    as_of_date: date,
) -> DataFrame:
    """Join the rows valid on `as_of_date` to the versions of their key that are valid on the same date."""
    current_df = versions_df.where(period.covers(as_of_date)).drop(
        period.start, period.end
    )
    return lookup_join(df.where(period.covers(as_of_date)), current_df, on, "inner")


def join_overlapping_periods(
    df: DataFrame, versions_df: DataFrame, on: Sequence[str], period: Period
) -> DataFrame:
    """Join rows to the overlapping versions of their key, adding the intersection as `RESULT_PERIOD`."""
    versions_df = versions_df.where(period.has_days).withColumnsRenamed(
        {period.start: "_start", period.end: "_end"}
    )
    intersection = {
        RESULT_PERIOD.start: F.greatest(period.start, "_start"),
        RESULT_PERIOD.end: F.least(period.end, "_end"),
    }
    return (
        lookup_join(df.where(period.has_days), versions_df, on, "inner")
        .withColumns(intersection)
        .where(RESULT_PERIOD.has_days)
        .drop("_start", "_end")
    )


def merge_periods(df: DataFrame, keys: Sequence[str], period: Period) -> DataFrame:
    """Merge each key's overlapping or adjacent periods, counting the distinct input periods in `period_count`."""
    starts_df = (
        df.where(period.has_days)
        .groupBy(*keys, F.col(period.start).alias("_start"))
        .agg(
            F.max(period.end).alias("_end"),
            F.count_distinct(period.end).alias("_periods"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("_start")
    max_previous_end = F.max("_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        starts_df.withColumn("_after_gap", F.datediff("_start", max_previous_end) > 1)
        .withColumn("_run", F.count_if("_after_gap").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("_start").alias(RESULT_PERIOD.start),
            F.max("_end").alias(RESULT_PERIOD.end),
            F.sum("_periods").alias("period_count"),
        )
        .drop("_run")
    )


def summarize_coverage(df: DataFrame, keys: Sequence[str], period: Period) -> DataFrame:
    """Count each key's versions, invalid (empty) periods, overlapping days and gap days."""
    boundaries = F.expr(
        f"array(struct(unix_date({period.start}) AS day, 1 AS step),"
        f" struct(unix_date({period.end}) + 1 AS day, -1 AS step))"
    )
    null_boundary = F.expr("array(struct(int(NULL) AS day, 0 AS step))")
    daily_df = (
        df.select(
            *keys,
            F.inline(F.when(period.has_days, boundaries).otherwise(null_boundary)),
        )
        .groupBy(*keys, "day")
        .agg(F.sum("step").alias("step"), F.expr("count_if(step >= 0) AS versions"))
    )
    window = Window.partitionBy(*keys).orderBy("day")
    segments_df = daily_df.withColumns(
        {
            "depth": F.sum("step").over(window),
            "length": F.lead("day").over(window) - F.col("day"),
        }
    )
    return segments_df.groupBy(*keys).agg(
        F.expr("sum(versions) AS version_count"),
        F.expr("sum(if(day IS NULL, versions, 0)) AS invalid_count"),
        F.expr("sum(if(depth > 1, length, 0)) AS overlap_days"),
        F.expr("sum(if(depth = 0, coalesce(length, 0), 0)) AS gap_days"),
    )


def _ends(df: DataFrame, value_col: str, period: Period, weight: Column) -> DataFrame:
    """Return the weighted row count per value and end date."""
    non_null_df = df.where(all_not_null([value_col, period.end]))
    return non_null_df.groupBy(value_col, period.end).agg(F.sum(weight).alias("_ends"))


def count_ends_within(
    df: DataFrame,
    value_col: str,
    period: Period,
    count_col: str,
    hot_by_start: HotKeys | None = None,
    hot_by_end: HotKeys | None = None,
) -> DataFrame:
    """For each row, count the rows with the same value that end within its period, including itself.

    Counts below 2 are returned as null. The count is the cumulative number of end dates through the period's
    last day minus the number before its first day. `hot_by_start` and `hot_by_end` are the skew profiles
    of `df` on (value, start date) and (value, end date).
    """
    boundaries = F.expr(
        f"array(struct({period.start} AS day, 0 AS ends), struct({period.end} AS day, 1 AS ends))"
    )
    daily_df = (
        df.where(all_not_null([value_col, period.end]))
        .select(value_col, F.inline(boundaries))
        .groupBy(value_col, "day")
        .agg(F.sum("ends").alias("ends"))
    )
    window = Window.partitionBy(value_col)
    cumulative_df = daily_df.withColumns(
        {
            "so_far": F.sum("ends").over(window.orderBy("day")),
            "total": F.sum("ends").over(window),
        }
    ).where("total > 1")
    before_df = cumulative_df.where("so_far > ends").selectExpr(
        value_col, f"day AS {period.start}", "so_far - ends AS _before"
    )
    through_df = cumulative_df.where("ends > 0").selectExpr(
        value_col, f"day AS {period.end}", "so_far AS _through"
    )
    end_count = F.expr("_through - coalesce(_before, 0)")
    joined_df = lookup_join(df, before_df, [value_col, period.start], hot=hot_by_start)
    return (
        lookup_join(joined_df, through_df, [value_col, period.end], hot=hot_by_end)
        .withColumn(count_col, F.when(period.has_days & (end_count > 1), end_count))
        .drop("_before", "_through")
    )


def flag_ends_within(
    df: DataFrame,
    reference_df: DataFrame,
    value_col: str,
    period: Period,
    copies_col: str,
    flag_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Flag the rows for which `count_ends_within` over `reference_df` would return a non-null count.

    `reference_df` must include `df`, and each of its rows represents `copies_col` identical rows. A period
    contains its own end date, so only that date and the previous end date need checking, which takes one join
    instead of two. `hot` is the skew profile of `df` on (value, end date).
    """
    previous_end = F.lag(period.end).over(
        Window.partitionBy(value_col).orderBy(period.end)
    )
    nearest_ends_df = (
        _ends(reference_df, value_col, period, F.col(copies_col))
        .select(
            value_col,
            period.end,
            F.when(F.col("_ends") > 1, F.col(period.end))
            .otherwise(previous_end)
            .alias("_rival"),
        )
        .where("_rival IS NOT NULL")
    )
    has_other_end = F.expr(f"coalesce(_rival >= {period.start}, false)")
    return (
        lookup_join(df, nearest_ends_df, [value_col, period.end], hot=hot)
        .withColumn(flag_col, has_other_end)
        .drop("_rival")
    )


def count_overlaps(
    df: DataFrame, value_col: str, owner_col: str, period: Period, count_col: str
) -> DataFrame:
    """For each row, count the overlapping periods that have the same value but a different owner.

    Rows must be distinct and have non-empty periods. The overlap count is the number of periods started by the
    row's last day minus those ended before its first day. The same count for the row's own owner is then subtracted.
    """
    boundaries = F.expr(
        f"array(struct({period.start} AS _day, false AS _is_end), struct({period.end} AS _day, true AS _is_end))"
    )
    events_df = df.select("*", F.inline(boundaries))
    order = ["_day", "_is_end", owner_col, period.start, period.end]
    start_count = running_count(~F.col("_is_end"))
    end_count = running_count(F.col("_is_end"))
    value_counts_df = (
        build_sliced_window(events_df, [value_col], order)
        .add(_begun=start_count, _over=end_count)
        .rows
    )
    owner_window = build_sliced_window(
        value_counts_df, [value_col, owner_col], order, profile=events_df
    ).add(_own_begun=start_count, _own_over=end_count)
    return owner_window.rows.groupBy(*df.columns).agg(
        F.expr("sum(if(_is_end, _begun - _own_begun, _own_over - _over))").alias(
            count_col
        )
    )
