"""Per-key selection and counting. Each operator pre-aggregates, so a hot key never lands in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.operators.joins import profile_hot_keys, lookup_join
from chronomart.operators.sequence import group_size, position, build_sliced_window

# Maximum number of copies that `replicate_sorted` generates from one chunk of an input row.
COPIES_PER_CHUNK = 10_000


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the `order` columns of each key's last row when sorted by them, nulls first."""
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def least_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the `order` columns of each key's first row when sorted by them, nulls first."""
    return (
        rows.groupBy(*keys)
        .agg(F.min(F.struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def get_latest_with_ties(
    rows: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return each key's latest rows by `time_col`, including ties. Rows with a null key or time are excluded."""
    latest_df = rows.groupBy(*keys).agg(F.max(time_col).alias(time_col))
    return lookup_join(
        rows,
        latest_df,
        [*keys, time_col],
        "left_semi",
        *profile_hot_keys(rows, [*keys, time_col]),
    )


def repeated_keys(
    rows: DataFrame, keys: Sequence[str], count_col: str, min_count: int = 2
) -> DataFrame:
    """Return the keys that occur at least `min_count` times, with their row counts in `count_col`."""
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias(count_col))
        .where(F.col(count_col) >= min_count)
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Compute the `median` of each key's non-null values, averaging the middle two for an even count.

    Spark's built-in `median` holds a whole group in memory. This function uses a sliced window instead,
    with `id_cols` breaking ties between equal values.
    """
    sliced_window = build_sliced_window(
        rows.where(F.col(value_col).isNotNull()), keys, [value_col, *id_cols]
    )
    return (
        sliced_window.add(_rank=position(), _size=group_size())
        .rows.where("abs(2 * _rank - _size - 1) <= 1")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )


def replicate_sorted(
    rows: DataFrame, copies_col: str, order: Sequence[str], copy_no_col: str
) -> DataFrame:
    """Replicate each row `copies_col` times, sorted by `order` and numbered from 1 in `copy_no_col`.

    Copies are sorted in chunks and exploded afterwards, so a heavily replicated row is spread over many tasks.
    """
    chunks_df = rows.withColumn(
        "_first", F.expr(f"explode(sequence(1L, {copies_col}, {COPIES_PER_CHUNK}))")
    )
    copy_no_sql = f"explode(sequence(_first, least({copies_col}, _first + {COPIES_PER_CHUNK - 1})))"
    return (
        chunks_df.orderBy(*order, "_first")
        .withColumn(copy_no_col, F.expr(copy_no_sql))
        .drop("_first", copies_col)
    )


def multiset_difference(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the inputs, with `copies_before` and `copies_after`."""
    union_df = before_df.withColumn("_after", F.lit(False)).unionByName(
        after_df.withColumn("_after", F.lit(True))
    )
    return (
        union_df.groupBy(*before_df.columns)
        .agg(
            F.expr("count_if(NOT _after) AS copies_before"),
            F.expr("count_if(_after) AS copies_after"),
        )
        .where("copies_before != copies_after")
    )
