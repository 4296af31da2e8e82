"""Bulk inserts and updates, implemented as transformations that return the table's new state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.codes import is_true
from chronomart.operators.joins import profile_hot_keys, lookup_join
from chronomart.operators.sequence import position, build_sliced_window

WAS_UPDATED = "was_updated"


def get_next_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum key plus one, or 1 if the table has no keys."""
    return (df.agg(F.max(key_col)).first()[0] or 0) + 1


def assign_surrogate_keys(
    df: DataFrame, key_col: str, first_key: int, order: Sequence[str]
) -> DataFrame:
    """Assign consecutive keys starting at `first_key`. The SQL expressions in `order` must sort rows uniquely."""
    numbered_df = build_sliced_window(df, [], order).add(_number=position()).rows
    return numbered_df.withColumn(key_col, F.col("_number") + (first_key - 1)).drop(
        "_number"
    )


def update_from(
    target_df: DataFrame,
    source_df: DataFrame,
    on: Sequence[str],
    condition: Column,
    assignments: Mapping[str, Column],
) -> DataFrame:
    """Update the rows of a stored table that match `source_df` and meet `condition`, flagging them in `was_updated`.

    `source_df` must have one row per key, so the row count never changes. Its non-key column names must not
    collide with the target's. The condition and assignments may reference columns from both sides.
    """
    joined_df = lookup_join(
        target_df,
        source_df.withColumn("_matched", F.lit(True)),
        on,
        "left",
        *profile_hot_keys(target_df, on),
    )
    should_update = is_true(F.col("_matched") & condition)
    updates = {
        name: F.when(should_update, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return joined_df.withColumns({**updates, WAS_UPDATED: should_update}).select(
        *target_df.columns, WAS_UPDATED
    )
