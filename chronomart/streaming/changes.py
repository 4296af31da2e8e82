"""Streaming jobs that deduplicate a change log and count its changes per time window."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chronomart.functions.times import (
    timestamp_literal,
    to_microseconds,
    micros_between,
    time_bucket_index,
    time_bucket_start,
)
from chronomart.operators import cdc
from chronomart.operators.constraints import require_not_null
from chronomart.plans.loading import (
    increment_totals,
    append_missing_rows,
    key_range,
    year_month_sql,
)
from chronomart.plans.orders.ingest import quarantine_rejects
from chronomart.plans.orders.model import ORDER_LOG, RUN_INTERVAL, read_log
from chronomart.sources.exports import parse_lines
from chronomart.sources.scratch import materialize
from chronomart.sources.tables import CHANGES, EXPORT_LINES, read_table
from chronomart.sources.warehouse import Transaction, Warehouse
from chronomart.streaming.replay import (
    simulate_file_stream,
    split_by_hash,
    split_by_time,
    replay_change_log,
    replay_merges,
)
from chronomart.streaming.runner import start_merge_stream

logger = logging.getLogger(__name__)

NEW_CHANGES = "new_changes"
RECENT_CHANGES = "recent_changes"
STREAMED_EXPORTS = "streamed_export_changes"
COUNTED_CHANGES = "counted_changes"
HOURLY_COUNTS = "hourly_change_counts"

WATERMARK_DELAY = timedelta(hours=24)
COUNT_WINDOW = timedelta(hours=1)

_LOG_INTERVAL_SECONDS = 10


def append_unseen(
    tables: Transaction, changes: DataFrame, table: str = NEW_CHANGES
) -> DataFrame:
    """Append and return the distinct changes that are not yet in the table, however late they arrive."""
    require_not_null(changes, ORDER_LOG.required)
    partition_expr = f"concat_ws('-', {year_month_sql(ORDER_LOG.captured)}, {key_range(changes, 'order_id')})"
    return append_missing_rows(tables, table, changes, partition_expr)


def ingest_lines(tables: Transaction, lines: DataFrame) -> None:
    """Parse export lines, append the new valid changes to a typed log and quarantine the rejected lines."""
    parsed_df = materialize(parse_lines(lines))
    append_unseen(
        tables,
        parsed_df.where("reject_reason IS NULL").select(*ORDER_LOG.columns),
        STREAMED_EXPORTS,
    )
    quarantine_rejects(tables, parsed_df)


def count_changes(tables: Transaction, changes: DataFrame) -> None:
    """Add new changes to the running counts of one-hour windows that slide every ten minutes."""
    count_cols = ["change_count", *cdc.COUNT_COLUMNS.values()]
    increments_df = (
        append_unseen(tables, changes, COUNTED_CHANGES)
        .groupBy(time_bucket_index(ORDER_LOG.captured, RUN_INTERVAL).alias("slot"))
        .agg(F.count("*").alias("change_count"), *cdc.operation_counts(ORDER_LOG))
        .withColumn(
            "slot",
            F.expr(
                f"explode(sequence(slot - {COUNT_WINDOW // RUN_INTERVAL - 1}, slot))"
            ),
        )
        .select(
            time_bucket_start("slot", RUN_INTERVAL).alias("window_start_dttm"),
            *count_cols,
        )
    )
    increment_totals(
        tables,
        HOURLY_COUNTS,
        increments_df,
        "window_start_dttm",
        partition_by="year(window_start_dttm)",
    )


def deduplicate_within_watermark(
    changes: DataFrame, watermark_delay: timedelta
) -> DataFrame:
    """Emit each distinct change in the first micro-batch that contains it, keeping state for `watermark_delay`.

    A change whose event time is more than `watermark_delay` behind the latest seen is dropped as late. This
    uses an aggregation because streaming `dropDuplicates` shuffles all duplicates of a row to a single task.
    """
    event_time = F.least(F.expr(ORDER_LOG.start), F.col(ORDER_LOG.captured))
    # A watermark needs a zoned timestamp and starts at 1970. Measuring from year 1 shifts every time past that.
    shifted_event_time = F.timestamp_micros(
        micros_between(timestamp_literal(datetime.min), event_time)
    )
    # In a streaming query, `current_timestamp` is constant within a micro-batch, even when the batch is replayed.
    return (
        changes.withColumns(
            {"_clock": shifted_event_time, "_delivered": F.current_timestamp()}
        )
        .withWatermark("_clock", f"{to_microseconds(watermark_delay)} microseconds")
        .groupBy(*changes.columns, "_clock")
        .agg((F.min("_delivered") == F.max("_delivered")).alias("_is_first"))
        .where("_is_first")
        .select(*changes.columns)
    )


def start_deduplication_stream(
    warehouse: Warehouse,
    changes: DataFrame,
    watermark_delay: timedelta = WATERMARK_DELAY,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a streaming query that appends the output of `deduplicate_within_watermark` to a table."""

    def append_batch(tables: Transaction, batch_df: DataFrame) -> None:
        tables.append(RECENT_CHANGES, batch_df)

    return start_merge_stream(
        warehouse,
        "recent",
        deduplicate_within_watermark(changes, watermark_delay),
        append_batch,
        trigger_interval,
    )


def await_and_count_late_rows(query: StreamingQuery) -> int:
    """Wait for a `start_deduplication_stream` query to end, logging and counting the distinct rows dropped as late."""
    total_dropped = 0
    last_batch_id = -1
    terminated = False
    while not terminated:
        terminated = query.awaitTermination(_LOG_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            if progress.numInputRows and progress.batchId > last_batch_id:
                batch_dropped = progress.stateOperators[0].numRowsDroppedByWatermark
                last_batch_id = progress.batchId
                logger.info(
                    "Delivery %d: %d rows dropped as late", last_batch_id, batch_dropped
                )
                total_dropped += batch_dropped
    return total_dropped


def stream_new_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log and return each distinct change exactly once."""
    return replay_change_log(spark, data_dir, append_unseen).read(NEW_CHANGES)


def stream_new_changes_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log and return it deduplicated with a one-day watermark, dropping late rows."""
    warehouse = Warehouse.scratch(spark)
    for stream_df in simulate_file_stream(
        spark, split_by_time(read_log(spark, data_dir), ORDER_LOG.captured), CHANGES
    ):
        await_and_count_late_rows(start_deduplication_stream(warehouse, stream_df))
    return warehouse.read(RECENT_CHANGES)


def stream_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log and count distinct inserts, updates and deletes per one-hour sliding window."""
    return replay_change_log(spark, data_dir, count_changes).read(HOURLY_COUNTS)


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export files and return the resulting typed, deduplicated change log."""
    batches = split_by_hash(read_table(spark, data_dir, EXPORT_LINES), "file_nm")
    return replay_merges(spark, batches, EXPORT_LINES, ingest_lines).read(
        STREAMED_EXPORTS
    )
