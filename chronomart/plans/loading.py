"""Shared helpers for incremental jobs: partitioning expressions and writes that touch only affected partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.operators import cdc
from chronomart.operators.groups import greatest_per_key, least_per_key
from chronomart.operators.joins import null_safe_join
from chronomart.sources.warehouse import Transaction

KEYS_PER_RANGE_SETTING = "spark.chronomart.keysPerRange"
KEYS_PER_RANGE = 2**15
# Range numbers wrap around modulo this value, which caps a table's partition count regardless of its keys.
NUM_RANGES = 1024
# Non-integer keys have no useful ordering, so they are hashed into this many partitions.
HASHED_RANGES_SETTING = "spark.chronomart.hashedRanges"
NUM_HASHED_RANGES = 16


def key_range(df: DataFrame, key: str) -> str:
    """Return the SQL partition expression for `key`: a range for integer keys, otherwise a hash bucket.

    IDs are assigned sequentially, so new rows fall into only a few ranges.
    """
    conf = df.sparkSession.conf
    if dict(df.dtypes)[key] in ("tinyint", "smallint", "int", "bigint"):
        return f"pmod(`{key}` div {int(conf.get(KEYS_PER_RANGE_SETTING, str(KEYS_PER_RANGE)))}, {NUM_RANGES})"
    return hash_bucket_sql(
        key, int(conf.get(HASHED_RANGES_SETTING, str(NUM_HASHED_RANGES)))
    )


def hash_bucket_sql(key: str, num_buckets: int) -> str:
    return f"pmod(xxhash64(`{key}`), {num_buckets})"


def year_month_sql(time_column: str) -> str:
    """Return a SQL expression for the month of `time_column` as a yyyymm integer, or 0 if it is null."""
    return f"coalesce(year({time_column}) * 100 + month({time_column}), 0)"


def append_and_read_back(
    txn: Transaction, table: str, df: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Append `df` to a table and return the appended rows, read back from storage."""
    previous_writes = txn.state.writes
    txn.append(table, df, partition_by)
    return txn.read_since(table, previous_writes)


def append_missing_rows(
    txn: Transaction, table: str, df: DataFrame, partition_by: str
) -> DataFrame:
    """Append and return the distinct rows of `df` not yet in the table. Only matching partitions are scanned."""
    existing_rows = txn.read(table, like=df, partitions=txn.partitions_for(table, df))
    return append_and_read_back(txn, table, cdc.unseen(df, existing_rows), partition_by)


def replace_rows_by_key(
    txn: Transaction, table: str, keys_df: DataFrame, df: DataFrame, partition_by: str
) -> None:
    """Delete the rows that match `keys_df` on all of its columns (null-safe) and insert `df`."""
    if partitions := txn.partitions_for(table, keys_df):
        unmatched_rows = null_safe_join(
            txn.read(table, partitions=partitions),
            keys_df,
            keys_df.columns,
            "left_anti",
        )
        txn.rewrite(table, partitions, unmatched_rows.unionByName(df))
    else:
        txn.append(table, df, partition_by)


def upsert_best_per_key(
    txn: Transaction,
    table: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    greater_wins: bool,
) -> None:
    """Upsert each key's `order_by` columns, keeping the greatest row if `greater_wins`, otherwise the least."""
    df = df.select(*keys, *order_by)
    select_best = greatest_per_key if greater_wins else least_per_key
    if partitions := txn.partitions_for(table, df):
        txn.rewrite(
            table,
            partitions,
            select_best(
                df.union(txn.read(table, partitions=partitions)), keys, order_by
            ),
        )
    else:
        txn.append(table, select_best(df, keys, order_by), key_range(df, keys[0]))


def increment_totals(
    txn: Transaction, table: str, df: DataFrame, key: str, partition_by: str
) -> None:
    """Add the non-key columns of `df` to the table's running totals for each `key`."""
    sum_columns = [F.sum(name).alias(name) for name in df.columns if name != key]
    if partitions := txn.partitions_for(table, df):
        combined = df.unionByName(txn.read(table, partitions=partitions))
        txn.rewrite(table, partitions, combined.groupBy(key).agg(*sum_columns))
    else:
        txn.append(table, df.groupBy(key).agg(*sum_columns), partition_by)
