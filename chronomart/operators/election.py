"""Rule-based selection of one winning row per key. A rule is a column in which lower values rank first."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronomart.functions.columns import first_matching_label
from chronomart.operators.periods import RESULT_PERIOD, Period
from chronomart.operators.sequence import (
    position,
    running_count,
    build_sliced_window,
    total_count,
)
from chronomart.operators.tasks import repartition_by_keys

# Added to epoch days so that dates before 1970 are also positive.
_DAY_OFFSET = 2**31


def rank_candidates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    preferred: Column,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Keep all rows, and add their rank within the key by `order_by` as `place`, plus two winner flags.

    `wins` marks the first row. `wins_preferred` marks the first `preferred` row, or the first row overall
    if there is none. Both flags share one sort; `order_by` and `profile` are passed to `build_sliced_window`.
    """
    ranked = build_sliced_window(df, keys, order_by, profile=profile).add(
        place=position(),
        _preferred_place=running_count(preferred),
        _preferred_count=total_count(preferred),
    )
    wins = F.col("place") == 1
    wins_preferred = F.when(preferred, F.col("_preferred_place") == 1).otherwise(
        wins & F.expr("_preferred_count = 0")
    )
    flagged = ranked.rows.withColumns({"wins": wins, "wins_preferred": wins_preferred})
    return flagged.drop("_preferred_place", "_preferred_count")


def find_deciding_rule(
    df: DataFrame, keys: Sequence[str], rules: Mapping[str, str], copies: str
) -> DataFrame:
    """Return each key's `candidate_count` and `rule_cd`, the label of the first rule its top two rows differ on.

    Each row represents `copies` identical rows. The label is 'tie' if no rule separates them, and 'only' for
    a single candidate. Rules must not be null. Spark also applies the `row_number` limit before the shuffle,
    so each task emits at most two rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*rules.values()))
    cases = {
        "only": F.count("*") == 1,
        **{label: F.min(rule) != F.max(rule) for label, rule in rules.items()},
    }
    deciding_rules = (
        df.withColumn("_copy", F.expr(f"explode(sequence(1, least({copies}, 2)))"))
        .withColumn("_rank", rank)
        .where("_rank <= 2")
        .groupBy(*keys)
        .agg(first_matching_label(cases, "tie").alias("rule_cd"))
    )
    return (
        df.groupBy(*keys)
        .agg(F.sum(copies).alias("candidate_count"))
        .join(deciding_rules, list(keys))
    )


def select_winners_over_time(
    df: DataFrame,
    keys: Sequence[str],
    period: Period,
    rules: Sequence[str],
    value_col: str,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Select a winner per key and day, and return the date ranges over which the winning `value_col` is constant.

    `value_col` must not be null; it also breaks ties. Rows are neither exploded per day nor compared pairwise
    within a key, and a key's load on a task is bounded by its number of distinct dates. `df` is counted to
    size the partitions: if that is expensive, pass a cheaper `profile` with a similar row count.
    """
    row_count = (df if profile is None else profile).count()
    candidates = _reduce_to_candidate_intervals(
        df.where(period.has_days), keys, period, [*rules, value_col], row_count
    )
    winners = _find_winners_at_boundaries(candidates, keys).select(
        *keys, "_day", f"_ballot.{value_col}"
    )
    day_window = Window.partitionBy(*keys).orderBy("_day")
    return (
        winners.withColumn(
            "_changes", ~F.col(value_col).eqNullSafe(F.lag(value_col).over(day_window))
        )
        .where("_changes")
        .withColumn("_until", F.lead("_day").over(day_window))
        .where(F.col(value_col).isNotNull())
        .selectExpr(
            *keys,
            f"date_from_unix_date(int(_day - {_DAY_OFFSET})) AS {RESULT_PERIOD.start}",
            f"date_from_unix_date(int(_until - 1 - {_DAY_OFFSET})) AS {RESULT_PERIOD.end}",
            value_col,
        )
    )


def _reduce_to_candidate_intervals(
    df: DataFrame,
    keys: Sequence[str],
    period: Period,
    order_by: Sequence[str],
    row_count: int,
) -> DataFrame:
    """Reduce periods to intervals `[_from, _until)` with few overlaps on any day, preserving every winner.

    Each period is split at its pivot: the day number within it that is divisible by the highest power of
    two. So [5, 11) becomes [5, 8) and [8, 11), and [7, 14) becomes [7, 8) and [8, 14). Halves on the same
    side of a pivot are nested, so a running minimum from the outermost to the innermost leaves one candidate
    per day. A day is covered by the halves of at most one pivot per power of two.
    """
    half_intervals = (
        df.selectExpr(
            *keys,
            f"struct({', '.join(order_by)}) AS _ballot",
            f"unix_date({period.start}) + {_DAY_OFFSET} AS _from",
            f"unix_date({period.end}) + {_DAY_OFFSET} + 1 AS _until",
        )
        .withColumn("_bit", F.expr("length(bin(_from ^ _until)) - 1"))
        .withColumn("_pivot", F.expr("shiftleft(shiftright(_until, _bit), _bit)"))
        .withColumn("_reach", F.expr("explode(array(_from - _pivot, _until - _pivot))"))
        .where("_reach != 0")
        .groupBy(*keys, "_pivot", "_reach")
        .agg(F.min("_ballot").alias("_ballot"))
    )
    pivot_window = Window.partitionBy(*keys, "_pivot", F.expr("_reach > 0")).orderBy(
        F.abs("_reach").desc()
    )
    return (
        repartition_by_keys(half_intervals, keys, 2 * row_count)
        .withColumns(
            {
                "_ballot": F.min("_ballot").over(pivot_window),
                "_next": F.lead("_reach", 1, 0).over(pivot_window),
            }
        )
        .selectExpr(
            *keys,
            "_ballot",
            "_pivot + least(_reach, _next) AS _from",
            "_pivot + greatest(_reach, _next) AS _until",
        )
    )


def _find_winners_at_boundaries(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each `_day` on which an interval starts or ends, return the lowest `_ballot` then in effect, or null."""
    boundary_rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy("_day"))
    return (
        intervals.withColumn("_day", F.expr("explode(array(_from, _until))"))
        .withColumn("_border", boundary_rank)
        .groupBy(*keys, "_from", "_until")
        .agg(
            F.min("_ballot").alias("_ballot"),
            F.min("_border").alias("_first"),
            F.max("_border").alias("_last"),
        )
        .withColumn("_border", F.expr("explode(sequence(_first, _last))"))
        .groupBy(*keys, "_border")
        .agg(
            F.expr(
                "max(CASE _border WHEN _first THEN _from WHEN _last THEN _until END) AS _day"
            ),
            F.expr("min(if(_border < _last, _ballot, NULL)) AS _ballot"),
        )
    )
