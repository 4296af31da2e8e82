"""Skew-tolerant equi-joins, and prefilters that avoid shuffling a large table to match a few keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.columns import all_not_null
from chronomart.operators.tasks import TASK, copartition_by_ranges

# Hash buckets per shuffle partition for counting keys. A bucket over twice the average size is split into
# pieces of that size, so salting grows the other side of the join by at most 50%.
BUCKETS_PER_PARTITION = 4
# Below this bucket size, differences are random noise rather than skew.
_SMALLEST_PIECE = 32

# Maximum number of Bloom filter words that `prefilter_by_keys` broadcasts, each as a row of two numbers.
# The false positive rate is about 0.1% with a million keys and about 6% with 10 million.
SCREEN_WORDS = 2**20

_CHEAP_TYPES = ("int", "bigint", "date", "timestamp_ntz")


@dataclass(frozen=True)
class HotKeys:
    """Skew profile of a table: its row count (`rows`) and the salt count of each oversized key bucket (`ways`)."""

    rows: int
    types: tuple[str, ...]
    buckets: int
    ways: Mapping[int, int]

    def ways_for(self, on: Sequence[str]) -> str:
        """Return a SQL expression for the salt count of the key in the `on` columns."""
        map_entries = ", ".join(
            f"{bucket}L, {num_salts}" for bucket, num_salts in self.ways.items()
        )
        return f"coalesce(try_element_at(map({map_entries}), pmod({_key_hash_sql(on, self.types)}, {self.buckets})), 1)"


def profile_hot_keys(base_df: DataFrame, *keys: Sequence[str]) -> list[HotKeys]:
    """Profile the skew of each join key of a stored table, in one pass over the key columns.

    Pass the table itself rather than a derived join input, whose upstream shuffles would run twice.
    """
    num_partitions = int(base_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_partitions * BUCKETS_PER_PARTITION
    key_types = [_get_key_types(base_df, on) for on in keys]
    bucket_ids = F.array(
        *(
            F.expr(f"pmod({_key_hash_sql(on, dtypes)}, {num_buckets})")
            for on, dtypes in zip(keys, key_types)
        )
    )
    bucket_sizes = (
        base_df.select(F.posexplode(bucket_ids)).groupBy("pos", "col").count().collect()
    )
    row_count = sum(size for _, _, size in bucket_sizes) // len(keys)
    split_size = max(2 * row_count / num_buckets, _SMALLEST_PIECE)
    hot_buckets = [
        (pos, bucket, math.ceil(size / split_size))
        for pos, bucket, size in bucket_sizes
        if size > split_size
    ]
    return [
        HotKeys(
            row_count,
            dtypes,
            num_buckets,
            {
                bucket: num_salts
                for pos, bucket, num_salts in hot_buckets
                if pos == key_index
            },
        )
        for key_index, dtypes in enumerate(key_types)
    ]


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
    ranges: str | None = None,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `table` on same-named columns, keeping the key columns of `rows`. Null keys never match.

    `how` is 'left', 'inner', 'left_semi' or 'left_anti'. Spark broadcasts `table` if it is small enough and
    otherwise splits skewed partitions. However, it detects skew by compressed size, which misses heavily
    duplicated rows. The keys in `hot` are therefore salted regardless of job size.

    With `ranges` (see `copartition_by_ranges`), the result can be written by range without another shuffle.
    Range sizes are computed from `rows`, or from a cheaper `profile` if given.
    """
    table = table.where(all_not_null(on))
    salt_cols = ["_salt"] if hot and hot.ways else []
    if salt_cols:
        rows, table = _add_salt(rows, table, on, hot)
    if not ranges:
        return null_safe_join(rows, table, [*on, *salt_cols], how).drop(*salt_cols)
    rows, table = copartition_by_ranges(
        [rows, table], [*on, *salt_cols], ranges, rows if profile is None else profile
    )
    return rows.join(table, [*on, *salt_cols, TASK], how).drop(*salt_cols, TASK)


def _add_salt(
    rows: DataFrame, table: DataFrame, on: Sequence[str], hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    num_salts = F.expr(hot.ways_for(on))
    # Salt by partition ID and column values. Row order is not used because it may change when a task is retried.
    hash_cols = [name for name, dtype in rows.dtypes if dtype in _CHEAP_TYPES]
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *hash_cols), num_salts)
    )
    return salted_df, table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )


def null_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the key columns of `rows`.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and
    no downstream operator relies on its partitioning. A plain join next to a `groupBy` on the same key meets
    neither condition. Null-safe keys are partitioned differently from the plain columns, so this join meets both.
    """
    key_aliases = {name: f"_lookup_{name}" for name in on}
    join_condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items()
    )
    return rows.join(
        table.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    ).drop(*key_aliases.values())


def semi_join(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose key exists in `keys`, preserving duplicates. Null keys never match."""
    return lookup_join(rows, keys.select(*on).distinct(), on, "left_semi", hot)


def anti_join(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose key does not exist in `keys`, including rows with a null key."""
    return lookup_join(rows, keys.select(*on).distinct(), on, "left_anti", hot)


def flag_matches(
    rows: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    flag_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's key exists in `keys`."""
    flagged_keys_df = keys.select(*on).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(rows, flagged_keys_df, on, hot=hot).fillna({flag_col: False})


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows that `semi_join` would keep, plus a few false positives, without shuffling `rows`.

    Use this before an exact join between a stored table and an incoming batch with too many keys to broadcast.
    A Bloom filter is broadcast instead: each key sets three bits in one of `SCREEN_WORDS` words.
    """
    hash_sql = _key_hash_sql(on, _get_key_types(rows, on))
    word_index = F.expr(f"pmod({hash_sql}, {SCREEN_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {offset}) & 63))"
            for offset in (46, 52, 58)
        )
    )
    bloom_filter_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.where(all_not_null(on)).join(
        F.broadcast(bloom_filter_df), might_contain, "left_semi"
    )


def prefiltered_semi_join(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Run `semi_join` after a Bloom prefilter, to reduce the shuffle when `keys` match little of a stored table."""
    return semi_join(
        prefilter_by_keys(rows, keys, on), keys, on, *profile_hot_keys(rows, on)
    )


def _get_key_types(rows: DataFrame, on: Sequence[str]) -> tuple[str, ...]:
    return tuple(map(dict(rows.dtypes).get, on))


def _key_hash_sql(on: Sequence[str], key_types: Sequence[str]) -> str:
    """Return SQL that hashes the key after casting it to `key_types`, so both sides of a join hash identically."""
    return f"xxhash64({', '.join(f'CAST(`{name}` AS {dtype})' for name, dtype in zip(on, key_types))})"
