"""Skew-tolerant window functions for groups that may be too large for one task.

`Window.partitionBy(key)` sends all rows of a key to one task. `build_sliced_window` instead splits a hot key's
rows into consecutive slices, which are sorted in parallel. Values that depend on other slices, such as the
next value or a running total, come from a summary with one row per slice.

Key counts determine whether any key can be hot; if none can, the plan is an ordinary window. Otherwise the hot
keys and their slice boundaries are chosen by sampling. The sample only affects load balancing: any boundaries
give the same result. The same counts set the number of tasks, so task size does not grow with the table.

    build_sliced_window(changes_df, ["order_id"], ["start"]).add(end=lead_value("start"), n=position()).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from chronomart.functions.columns import ColumnOrName, to_column
from chronomart.operators.joins import null_safe_join
from chronomart.operators.tasks import (
    TASK,
    repartition_by_keys,
    copartition_by_ranges,
    get_rows_per_task,
    get_task_count,
)

MIN_SLICE_ROWS_SETTING = "spark.chronomart.minSliceRows"
MIN_SLICE_ROWS = 10_000
# A key is hot if it would fill a whole shuffle partition, which holds this many slices.
SLICES_PER_PARTITION = 4
# Caps the size of the sample, the boundary list and the broadcast summary, regardless of input size.
MAX_SLICES = 32_768
SAMPLE_ROWS_PER_SLICE = 32

_SLICE = "_slice"


@dataclass(frozen=True)
class WindowStep:
    """A window function decomposed so that it can be computed slice by slice."""

    within: Callable[[WindowSpec], Column]
    """Computes the local value over the rows of one slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice into the summary that other slices need, given the rows' sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice from the slice summaries of the same key."""
    merge: Callable[[Column, Column], Column]
    """Combines the local and carried values. The carried value is null if there are no other slices."""
    counts_rows: bool = False


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _full_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _offset_step(
    value: ColumnOrName, offset_fn: Callable, boundary_agg: Callable
) -> WindowStep:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = F.struct(to_column(value).alias("value"))
    return WindowStep(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_agg(wrapped, sort_key),
        carry=lambda summary, window: offset_fn(summary).over(window),
        merge=lambda local, carried: F.coalesce(local, carried)["value"],
    )


def lead_value(value: ColumnOrName) -> WindowStep:
    """Return the value from the next row, like `lead`."""
    return _offset_step(value, F.lead, F.min_by)


def lag_value(value: ColumnOrName) -> WindowStep:
    """Return the value from the previous row, like `lag`."""
    return _offset_step(value, F.lag, F.max_by)


def first_value(value: ColumnOrName) -> WindowStep:
    """Return the value from the key's first row."""
    wrapped = F.struct(to_column(value).alias("value"))
    return WindowStep(
        within=lambda window: F.first(wrapped).over(_running_frame(window)),
        summary=lambda sort_key: F.min_by(wrapped, sort_key),
        carry=lambda summary, window: F.first(summary).over(_running_frame(window)),
        merge=lambda local, carried: F.coalesce(carried, local)["value"],
    )


def last_non_null(value: ColumnOrName, inclusive: bool = True) -> WindowStep:
    """Return the last non-null value up to the current row, which is excluded if `inclusive` is false."""
    frame = _running_frame if inclusive else _before
    return WindowStep(
        within=lambda window: F.last(value, ignorenulls=True).over(frame(window)),
        summary=lambda sort_key: F.max_by(
            value, F.when(to_column(value).isNotNull(), sort_key)
        ),
        carry=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _before(window)
        ),
        merge=F.coalesce,
    )


def running_max(value: ColumnOrName) -> WindowStep:
    """Return the maximum value up to and including the current row."""
    return WindowStep(
        within=lambda window: F.max(value).over(_running_frame(window)),
        summary=lambda sort_key: F.max(value),
        carry=lambda summary, window: F.max(summary).over(_before(window)),
        merge=F.greatest,
    )


def running_sum(value: ColumnOrName) -> WindowStep:
    """Return the sum up to and including the current row. `value` must not be null."""
    return WindowStep(
        within=lambda window: F.sum(value).over(_running_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_before(window)),
        merge=lambda local, carried: local + F.coalesce(carried, F.lit(0)),
        counts_rows=True,
    )


def running_count(condition: Column) -> WindowStep:
    """Count the rows that meet the condition, up to and including the current row."""
    return running_sum(F.when(condition, 1).otherwise(0))


def total_count(condition: Column) -> WindowStep:
    """Count all of the key's rows that meet the condition."""
    return WindowStep(
        within=lambda window: F.count_if(condition).over(_full_frame(window)),
        summary=lambda sort_key: F.count_if(condition),
        carry=lambda summary, window: F.sum(summary).over(_full_frame(window)),
        merge=lambda local, carried: F.coalesce(carried, local),
        counts_rows=True,
    )


def position() -> WindowStep:
    """Return the 1-based row number within the key, like `row_number` but as a long."""
    return running_count(F.lit(True))


def group_size() -> WindowStep:
    """Count the rows that share the current row's key."""
    return total_count(F.lit(True))


@dataclass(frozen=True)
class SlicedWindow:
    """Rows ordered within each key. Subsequent steps reuse the same slices and the same shuffle."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_hot: Column | None = None
    unshuffled: DataFrame | None = None
    drops_repeats: bool = False
    dealt_by: tuple[str, ...] = ()

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE, *self.dealt_by)

    @property
    def partition(self) -> tuple[str, ...]:
        return self.keys if self.is_hot is None else (*self.keys, _SLICE)

    def where(self, condition: Column | str) -> SlicedWindow:
        """Filter the rows that subsequent steps operate on."""
        return replace(self, sliced=self.sliced.where(condition), unshuffled=None)

    def add(self, **steps: WindowStep) -> SlicedWindow:
        """Add one column per step."""
        window = Window.partitionBy(*self.partition, *self.dealt_by).orderBy(
            *map(F.expr, self.order)
        )
        df = self.sliced.withColumns(
            {f"_near_{name}": step.within(window) for name, step in steps.items()}
        )
        if self.is_hot is None:
            carried_cols = {name: F.lit(None) for name in steps}
        else:
            carried_cols = {name: F.col(f"_far_{name}") for name in steps}
            df = null_safe_join(
                df, F.broadcast(self._carried(steps)), self.partition, "left"
            )
        merged_cols = {
            name: step.merge(F.col(f"_near_{name}"), carried_cols[name])
            for name, step in steps.items()
        }
        temp_cols = (
            f"_{prefix}_{name}" for name in steps for prefix in ("near", "far")
        )
        return replace(
            self, sliced=df.withColumns(merged_cols).drop(*temp_cols), unshuffled=None
        )

    def _carried(self, steps: dict[str, WindowStep]) -> DataFrame:
        """Compute the carried values: one row per hot key slice, so at most about `MAX_SLICES` rows."""
        needs_dedup = self.drops_repeats and any(
            step.counts_rows for step in steps.values()
        )
        df = self.sliced if self.unshuffled is None or needs_dedup else self.unshuffled
        sort_key = _to_struct(self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        carry_steps = {f"_far_{name}": step for name, step in steps.items()}
        return (
            df.where(self.is_hot)
            .groupBy(*self.partition)
            .agg(
                *(
                    step.summary(sort_key).alias(name)
                    for name, step in carry_steps.items()
                )
            )
            .withColumns(
                {
                    name: step.carry(F.col(name), slice_window)
                    for name, step in carry_steps.items()
                }
            )
        )


def build_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    distinct: bool = False,
    profile: DataFrame | None = None,
    ranges: str | None = None,
) -> SlicedWindow:
    """Build a window partitioned by `keys`. Null keys form one group, and empty `keys` give a global window.

    `order` holds SQL expressions, sorted ascending with nulls first. Rows that tie on all of them stay in one
    slice, so it should order distinct rows uniquely. `distinct` deduplicates rows within the same shuffle.
    The input is read more than once: if that is expensive, materialize it or pass a cheaper `profile` with a
    similar distribution of keys and sort values. With `ranges` (see `copartition_by_ranges`), the result can
    be written by range without another shuffle.
    """
    profile = df if profile is None else profile
    row_count, boundaries = _sample_slice_boundaries(profile, keys, order)
    if distinct and len(set(boundaries)) < len(boundaries):
        # Duplicates of a single row fill a whole slice, so deduplicate before they are shuffled to one task.
        df = df.distinct()
    sliced_window = SlicedWindow(df, tuple(keys), tuple(order))
    if boundaries:
        is_hot = F.expr(_key_hash_sql(keys)).isin(
            *{boundary.key_hash for boundary in boundaries}
        )
        sliced_window = replace(
            sliced_window,
            sliced=_assign_slices(df, is_hot, _point(keys, order), boundaries),
            is_hot=is_hot,
        )
    partitioned_df = sliced_window.sliced
    if ranges:
        [partitioned_df] = copartition_by_ranges(
            [partitioned_df], sliced_window.partition, ranges, profile
        )
        sliced_window = replace(sliced_window, dealt_by=(TASK,))
    elif sliced_window.partition and (
        distinct or row_count > get_rows_per_task(df.sparkSession)
    ):
        partitioned_df = repartition_by_keys(
            partitioned_df, sliced_window.partition, row_count
        )
    if distinct:
        partitioned_df = partitioned_df.distinct()
    return replace(
        sliced_window,
        sliced=partitioned_df,
        unshuffled=sliced_window.sliced,
        drops_repeats=distinct,
    )


class _SliceBoundary(NamedTuple):
    """Lower bound of a slice: its key hash and its `_point` sort key serialized as JSON."""

    key_hash: int
    point: str


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys) or 0})"


def _to_struct(expressions: Sequence[str]) -> Column:
    return F.expr(
        f"struct({', '.join(f'{expr} AS _{index}' for index, expr in enumerate(expressions))})"
    )


def _point(keys: Sequence[str], order: Sequence[str]) -> Column:
    """Build a global sort key: a struct of the key hash followed by the `order` expressions."""
    return _to_struct([_key_hash_sql(keys), *order])


def _estimate_key_skew(
    df: DataFrame, keys: Sequence[str], buckets: int
) -> tuple[int, int]:
    """Return the total row count and the largest hash bucket's, an upper bound for any key. Reads only the keys."""
    bucket_counts = (
        df.groupBy(F.expr(f"pmod({_key_hash_sql(keys)}, {buckets})")).count().collect()
    )
    return sum(count for _, count in bucket_counts), max(
        (count for _, count in bucket_counts), default=0
    )


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[int, list[_SliceBoundary]]:
    """Return the row count and evenly spaced slice boundaries sampled from each hot key, in `_point` order."""
    conf = df.sparkSession.conf
    num_slices = min(
        int(conf.get("spark.sql.shuffle.partitions")) * SLICES_PER_PARTITION, MAX_SLICES
    )
    min_slice_rows = (
        int(conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))) if keys else 1
    )
    row_count, max_bucket_rows = _estimate_key_skew(df, keys, buckets=num_slices)
    num_slices = min(
        max(
            num_slices,
            get_task_count(df.sparkSession, row_count) * SLICES_PER_PARTITION,
        ),
        MAX_SLICES,
    )
    rows_per_slice = max(row_count // num_slices, min_slice_rows)
    if max_bucket_rows < rows_per_slice * SLICES_PER_PARTITION:
        return row_count, []
    stride = min(SAMPLE_ROWS_PER_SLICE, rows_per_slice)
    window = Window.partitionBy("point._0").orderBy("point")
    boundaries_df = (
        df.sample(stride / rows_per_slice, seed=0)
        .select(_point(keys, order).alias("point"))
        .withColumns(
            {
                "rank": F.row_number().over(window),
                "size": F.count("*").over(_full_frame(window)),
            }
        )
        .where(f"rank % {stride} = 0 AND size >= {stride * SLICES_PER_PARTITION}")
        .select(
            "point._0",
            "rank",
            F.to_json("point", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}),
        )
    )
    return row_count, [
        _SliceBoundary(key_hash, sort_key_json)
        for key_hash, _, sort_key_json in sorted(boundaries_df.collect())
    ]


def _assign_slices(
    df: DataFrame, is_hot: Column, sort_key: Column, boundaries: list[_SliceBoundary]
) -> DataFrame:
    """Assign each row of a hot key its slice ID: the number of boundaries at or before its sort key.

    The binary search is unrolled into one projection per level, which keeps it within Spark's code generation.
    """
    df = df.withColumns({"_point": F.when(is_hot, sort_key), _SLICE: F.when(is_hot, 0)})
    pivots_schema = ArrayType(df.schema["_point"].dataType)
    for bit in reversed(range(len(boundaries).bit_length())):
        pivots_json = ",".join(
            boundary.point for boundary in boundaries[2**bit - 1 :: 2 ** (bit + 1)]
        )
        pivot = F.get(F.from_json(F.lit(f"[{pivots_json}]"), pivots_schema), _SLICE)
        df = df.withColumn(
            _SLICE, F.col(_SLICE) * 2 + F.when(pivot <= F.col("_point"), 1).otherwise(0)
        )
    return df.drop("_point")
