"""Streaming commands that process new files in an input directory, every ten minutes or once."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from chronomart.cli.commands import CommandRegistry, CommandContext
from chronomart.plans.orders import history
from chronomart.plans.orders.model import RUN_INTERVAL
from chronomart.sources.exports import to_export_lines
from chronomart.sources.tables import (
    CHANGES,
    CONTACTS,
    EXPORT_LINES,
    LINKS,
    read_file_stream,
)
from chronomart.streaming import changes, contacts, orders
from chronomart.streaming.runner import MergeFunction, start_merge_stream

command = CommandRegistry()

_FOLLOWING = ("--warehouse", "--inbox", "--once")


@command("stream-history", *_FOLLOWING)
def stream_history(run: CommandContext) -> None:
    """Merge incoming change log files into the gapless order history."""
    _run_merge_stream(
        run, "history", _read_input_stream(run, CHANGES), history.merge_changes
    )


@command("stream-replica", *_FOLLOWING)
def stream_replica(run: CommandContext) -> None:
    """Upsert the latest change per order from incoming change log files into the replica."""
    _run_merge_stream(
        run, "replica", _read_input_stream(run, CHANGES), orders.replicate_orders
    )


@command("current-orders", "--warehouse", "--output")
def current_orders(run: CommandContext) -> DataFrame:
    """Read the non-deleted orders from the streaming replica."""
    return orders.current_orders(run.warehouse)


@command("stream-alerts", *_FOLLOWING)
def stream_alerts(run: CommandContext) -> None:
    """Raise and clear alerts for orders with no changes for two weeks."""
    _run_merge_stream(
        run, "alerts", _read_input_stream(run, CHANGES), orders.watch_for_stalls
    )


@command("stream-counts", *_FOLLOWING)
def stream_counts(run: CommandContext) -> None:
    """Count distinct incoming changes in one-hour sliding windows."""
    _run_merge_stream(
        run, "counts", _read_input_stream(run, CHANGES), changes.count_changes
    )


@command("stream-new", *_FOLLOWING)
def stream_new(run: CommandContext) -> None:
    """Append each distinct incoming change to a table exactly once, however late it arrives."""
    _run_merge_stream(
        run, "new", _read_input_stream(run, CHANGES), changes.append_unseen
    )


@command("stream-recent", *_FOLLOWING, "--horizon-hours")
def stream_recent(run: CommandContext) -> str:
    """Deduplicate incoming changes within a watermark and append them to a table, dropping late rows."""
    watermark_delay = timedelta(hours=run.horizon_hours)
    query = changes.start_deduplication_stream(
        run.warehouse,
        _read_input_stream(run, CHANGES),
        watermark_delay,
        _get_trigger_interval(run),
    )
    return f"{changes.await_and_count_late_rows(query)} rows dropped as late"


@command("stream-exports", *_FOLLOWING, "--text")
def stream_exports(run: CommandContext) -> None:
    """Parse incoming exports into a typed, deduplicated change log and quarantine invalid lines."""
    lines_df = (
        to_export_lines(run.spark.readStream.text(run.inbox))
        if run.text
        else _read_input_stream(run, EXPORT_LINES)
    )
    _run_merge_stream(run, "exports", lines_df, changes.ingest_lines)


@command("stream-contacts", *_FOLLOWING, "--links")
def stream_contacts(run: CommandContext) -> None:
    """Update each customer's primary contact from incoming contact files."""
    merge_contacts = partial(
        contacts.elect_main_contacts, links=run.read(run.links, LINKS)
    )
    _run_merge_stream(
        run, "contacts", _read_input_stream(run, CONTACTS), merge_contacts
    )


def _read_input_stream(run: CommandContext, table: str) -> DataFrame:
    return read_file_stream(run.spark, run.inbox, table)


def _get_trigger_interval(run: CommandContext) -> timedelta | None:
    return None if run.once else RUN_INTERVAL


def _run_merge_stream(
    run: CommandContext, name: str, stream_df: DataFrame, merge: MergeFunction
) -> None:
    start_merge_stream(
        run.warehouse, name, stream_df, merge, _get_trigger_interval(run)
    ).awaitTermination()
