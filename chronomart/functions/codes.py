"""Column expressions that map codes to labels, ranks and flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronomart.functions.columns import ColumnOrName, to_column


def map_codes(code: ColumnOrName, mapping: Mapping, default: object = None) -> Column:
    """Look up the code in `mapping`, returning `default` for unmapped or null codes."""
    code = to_column(code)
    (key, value), *remaining_items = mapping.items()
    case_expr = F.when(code == key, value)
    for key, value in remaining_items:
        case_expr = case_expr.when(code == key, value)
    return case_expr.otherwise(default)


def priority_rank(
    code: ColumnOrName, priority_order: Sequence[str], unlisted_first: bool = False
) -> Column:
    """Return the code's 1-based rank. Unlisted and null codes tie for last, or rank 0 if `unlisted_first` is set."""
    ranks = {value: rank for rank, value in enumerate(priority_order, start=1)}
    return map_codes(code, ranks, 0 if unlisted_first else len(ranks) + 1)


def allowed_code_or_default(
    code: ColumnOrName, allowed_codes: Sequence[str], default: str
) -> Column:
    """Return the code if it is in `allowed_codes`, otherwise `default`."""
    code = to_column(code)
    return F.when(code.isin(*allowed_codes), code).otherwise(default)


def matches_like(
    text: ColumnOrName, pattern: str, case_sensitive: bool = False
) -> Column:
    """Return whether the text matches a LIKE pattern, or null for null input."""
    return (
        to_column(text).like(pattern)
        if case_sensitive
        else to_column(text).ilike(pattern)
    )


def is_true(flag: ColumnOrName) -> Column:
    """Cast a flag to boolean, treating null as false. Accepts booleans, 0/1 and '0'/'1'."""
    return to_column(flag).cast("boolean").eqNullSafe(True)
