"""Run a streaming query with a warehouse as its sink.

Most streaming jobs here keep their state only in warehouse tables. These can grow as large as any other table
and need no watermark, so no late data is dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chronomart.sources.scratch import short_lived_tables
from chronomart.sources.warehouse import Transaction, Warehouse

MergeFunction = Callable[[Transaction, DataFrame], object]


def start_merge_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    merge_fn: MergeFunction,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to `merge_fn`.

    The query triggers every `trigger_interval` or, if that is not set, processes the available data and stops.
    Each micro-batch is one commit that includes its batch ID, so a batch that Spark replays after a restart is
    not merged twice. The checkpoint is stored in the warehouse under `name`, alongside the tables it describes.
    """
    batch_id_marker = f"stream:{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as tables, short_lived_tables():
            if tables.mark(batch_id_marker) == batch_id:
                # Force evaluation: Spark only saves a stateful query's state while the micro-batch is computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                merge_fn(tables, batch_df)
                tables.set_mark(batch_id_marker, batch_id)

    trigger = (
        {"processingTime": f"{trigger_interval.total_seconds()} seconds"}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )
