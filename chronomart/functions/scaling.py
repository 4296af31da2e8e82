"""Binning and scaling with integer arithmetic, to avoid floating-point error at boundaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_width_bin(offset: Column, span: Column, num_bins: int) -> Column:
    """Return the offset's 1-based equal-width bin within a positive span. The last bin includes the upper bound."""
    bin_index = F.call_function("div", offset * num_bins, span)
    return F.when(offset >= span, num_bins).otherwise(bin_index + 1).cast("int")


def scale_and_round(offset: Column, span: Column, scale: int) -> Column:
    """Return `scale * offset / span` for a positive span, rounded half to even to an integer."""
    quotient = F.call_function("div", offset * scale, span)
    doubled_remainder = offset * scale % span * 2
    return (quotient + (doubled_remainder + quotient % 2 > span).cast("long")).cast(
        "int"
    )
