"""General-purpose column helpers and predicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Return a Column given a Column or a column name, as Spark's built-in functions accept."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(columns: Sequence[str]) -> Column:
    """Return true where all the given columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true")


def first_matching_label(
    cases: dict[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default`. Null conditions count as false."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)
