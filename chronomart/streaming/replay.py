"""Replay an entire stored table, unmodified, as a stream of micro-batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.operators.calendar import get_date_range
from chronomart.plans.orders.model import ORDER_LOG, read_log
from chronomart.sources.scratch import create_scratch_folder
from chronomart.sources.tables import CHANGES, read_file_stream
from chronomart.sources.warehouse import Warehouse
from chronomart.streaming.runner import MergeFunction, start_merge_stream

NUM_BATCHES = 3


def split_by_time(
    df: DataFrame, time_col: str, num_batches: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split all rows into batches of consecutive date ranges. Rows with a null `time_col` go in the first batch."""
    min_date, max_date = get_date_range(df, time_col)
    days_per_batch = max((max_date - min_date).days, 0) // num_batches + 1
    day_offset = F.coalesce(
        F.datediff(F.col(time_col).cast("date"), F.lit(min_date)), F.lit(0)
    )
    return _split_by_batch_index(df, F.floor(day_offset / days_per_batch), num_batches)


def split_by_hash(
    df: DataFrame, *columns: str, num_batches: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split all rows into unordered batches by a hash of `columns`, so rows with equal values share a batch."""
    return _split_by_batch_index(
        df, F.pmod(F.xxhash64(*columns), F.lit(num_batches)), num_batches
    )


def simulate_file_stream(
    spark: SparkSession, batches: Iterable[DataFrame], table: str
) -> Iterator[DataFrame]:
    """Write the batches to a landing directory one at a time, yielding a file stream over it after each write."""
    landing_dir = create_scratch_folder(spark, "inbox")
    for batch_df in batches:
        batch_df.write.mode("append").parquet(landing_dir)
        yield read_file_stream(spark, landing_dir, table)


def replay_merges(
    spark: SparkSession,
    batches: Iterable[DataFrame],
    table: str,
    merge_fn: MergeFunction,
) -> Warehouse:
    """Stream the batches through `merge_fn` into a scratch warehouse and return it. The query restarts per batch."""
    warehouse = Warehouse.scratch(spark)
    for stream_df in simulate_file_stream(spark, batches, table):
        start_merge_stream(warehouse, table, stream_df, merge_fn).awaitTermination()
    return warehouse


def replay_change_log(
    spark: SparkSession, data_dir: str, merge_fn: MergeFunction
) -> Warehouse:
    """Stream the change log in capture order through `merge_fn` and return the resulting scratch warehouse."""
    return replay_merges(
        spark,
        split_by_time(read_log(spark, data_dir), ORDER_LOG.captured),
        CHANGES,
        merge_fn,
    )


def _split_by_batch_index(
    df: DataFrame, batch_index: Column, num_batches: int
) -> list[DataFrame]:
    return [df.where(batch_index == index) for index in range(num_batches)]
