"""Row fingerprints and deterministic hash-based sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.times import format_epoch_seconds

# Sentinel that represents null values in stored fingerprints.
NULL_MARKER = "#$%^&"


def row_fingerprint(
    df: DataFrame, columns: Sequence[str], separator: str = ""
) -> Column:
    """Return the 32-byte SHA-256 of the columns concatenated as strings, with `timestamp_ntz` as epoch seconds.

    Without a separator, field boundaries are ambiguous and distinct rows can collide, so this is not a unique key.
    """
    dtypes = dict(df.dtypes)
    null_marker = F.lit(NULL_MARKER)
    string_cols = [
        (
            format_epoch_seconds(name)
            if dtypes[name] == "timestamp_ntz"
            else F.col(name).cast("string")
        )
        for name in columns
    ]
    return F.unhex(
        F.sha2(
            F.concat_ws(
                separator, *(F.coalesce(col, null_marker) for col in string_cols)
            ),
            256,
        )
    )


def digest_to_hex(digest: Column | str) -> Column:
    """Format a digest as a lowercase hex string."""
    return F.lower(F.hex(digest))


def is_sampled(keys: Sequence[str], fraction: float, seed: int) -> Column:
    """Return true for about `fraction` of keys. Depends only on key and seed, so it is stable across task retries."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be from 0 to 1, not {fraction}")
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), *keys), 11)
    return key_hash < int(fraction * 2**53)
