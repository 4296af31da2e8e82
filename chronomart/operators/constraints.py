"""Not-null and primary key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.columns import all_not_null


class ConstraintViolation(ValueError):
    """Raised when an input violates a constraint that a job depends on."""


def require_not_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise `ConstraintViolation` if any row has a null in one of `columns`."""
    if invalid_count := df.where(~all_not_null(columns)).count():
        raise ConstraintViolation(
            f"{invalid_count} rows have a null in {' or '.join(columns)}"
        )


def check_primary_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a single row that counts primary key violations: null keys and duplicate keys."""
    key_counts = (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_filled", all_not_null(key_cols))
    )
    return key_counts.selectExpr(
        "coalesce(sum(_rows), 0) AS row_count",
        "coalesce(sum(_rows) FILTER (WHERE NOT _filled), 0) AS null_key_rows",
        "count_if(_filled AND _rows > 1) AS repeated_keys",
        "coalesce(sum(_rows) FILTER (WHERE _filled AND _rows > 1), 0) AS repeated_key_rows",
    ).withColumn("is_valid", F.expr("null_key_rows = 0 AND repeated_keys = 0"))
