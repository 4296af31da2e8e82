"""Commands for the order table, its change log and its SCD2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chronomart.cli.commands import CommandRegistry, CommandContext
from chronomart.functions.times import get_load_timestamp
from chronomart.operators import scd2
from chronomart.operators.classifier import ClassifierMetrics
from chronomart.plans.orders import (
    amendments,
    changes,
    cycle,
    edits,
    estimates,
    feeds,
    history,
    ingest,
    reports,
    states,
)
from chronomart.plans.orders.model import ORDER_LOG
from chronomart.sources.database import Database
from chronomart.sources.exports import to_export_lines
from chronomart.sources.tables import EXPORT_LINES, ORDERS, REQUESTS

command = CommandRegistry()


@command("cycle", "--warehouse", "--requests", "--rules")
def run_cycle(run: CommandContext) -> cycle.CycleReport:
    """Apply new requests, capture the changes, load the history and publish the report."""
    return cycle.run_cycle(run.warehouse, run.read(run.requests, REQUESTS), run.rules)


@command("import-orders", "--warehouse", "--orders")
def import_orders(run: CommandContext) -> None:
    """Overwrite the order table with a Parquet extract."""
    edits.store_orders(run.warehouse, run.read(run.orders, ORDERS))


@command("extract-orders", "table", "--warehouse", "--url", "--properties", "--ranges")
def extract_orders(run: CommandContext) -> None:
    """Overwrite the order table with a database table read over JDBC."""
    property_lines = run.properties.read_text().splitlines() if run.properties else []
    database = Database(
        run.url, dict(line.split("=", 1) for line in property_lines if "=" in line)
    )
    ingest.extract_orders(run.warehouse, database, run.table, run.ranges)


@command("ingest-exports", "--warehouse", "--inbox", "--text")
def ingest_exports(run: CommandContext) -> ingest.IngestReport:
    """Ingest unprocessed change log exports and quarantine invalid lines."""
    return ingest.ingest_exports(run.warehouse, _read_export_lines(run))


@command("load-exports", "--warehouse", "--inbox", "--text")
def load_exports(run: CommandContext) -> ingest.ExportLoadReport:
    """Ingest new change log exports and merge their changes into the gapless order history."""
    return ingest.load_exports(run.warehouse, _read_export_lines(run))


@command("edit-orders", "action", "--warehouse", "--requests", "--at")
def edit_orders(run: CommandContext) -> edits.StepReport:
    """Apply all requests for one action to the order table and record the writes in the change log."""
    _, report = edits.bulk_edit(
        run.warehouse, run.read(run.requests, REQUESTS), run.action, run.at
    )
    return report


@command("diff-extracts", "--warehouse", "--before", "--orders", "--at")
def diff_extracts(run: CommandContext) -> str:
    """Diff two snapshots of the order table and append the changes to the change log."""
    before_df = run.read(run.before, ORDERS)
    after_df = run.read(run.orders, ORDERS)
    return f"{changes.append_snapshot_diff(run.warehouse, before_df, after_df, get_load_timestamp(run.at))} changes logged"


@command("apply-changes", "--warehouse", "--log")
def apply_changes(run: CommandContext) -> str:
    """Merge a change log into the order table."""
    return f"{changes.merge_into_orders(run.warehouse, run.changes)} order rows"


@command("refresh-orders", "--warehouse", "--log")
def refresh_orders(run: CommandContext) -> str:
    """Apply the latest logged update to each existing order, without inserting or deleting rows."""
    return f"{changes.refresh_orders(run.warehouse, run.changes).where('was_updated').count()} rows updated"


@command("net-changes", "--warehouse", "--log", "--days")
def net_changes(run: CommandContext) -> str:
    """Compact a change log to one net change per order and day."""
    return f"{changes.write_net_changes(run.warehouse, run.changes, run.days)} net changes written"


@command("sample-orders", "--warehouse", "--log", "--fraction", "--seed")
def sample_orders(run: CommandContext) -> str:
    """Store all change records for a deterministic sample of orders."""
    return f"{changes.write_sample(run.warehouse, run.changes, run.fraction, run.seed).count()} log rows written"


@command("load-history", "--warehouse", "--log", "--rules", "--rebuild")
def load_history(run: CommandContext) -> str:
    """Stage unprocessed changes from a change log and merge them into the order history."""
    if run.log_is_stored:
        return f"{history.load_stored_log(run.warehouse, run.log, run.rules, run.rebuild)} versions added"
    return f"{history.load_history(run.warehouse, run.changes, run.rules, run.rebuild)} versions added"


@command("stage-changes", "--warehouse", "--log")
def stage_changes(run: CommandContext) -> str:
    """Write changes missing from the history to the staging table, without merging them."""
    return f"{history.stage_changes(run.warehouse, run.changes)} changes staged"


@command("backfill-history", "--warehouse", "--log")
def backfill_history(run: CommandContext) -> str:
    """Backfill the history as if it had been loaded every ten minutes under the literal validity rules."""
    return f"{history.backfill_history(run.warehouse, run.changes)} versions written"


@command("audit-history", "--warehouse", "--output")
def audit_history(run: CommandContext) -> DataFrame:
    """List the orders whose history has overlaps, gaps or invalid validity intervals."""
    return scd2.audit_versions(
        run.warehouse.read(history.HISTORY_TABLE), ORDER_LOG.keys
    ).where("NOT is_sound")


@command("repair-history", "--warehouse")
def repair_history(run: CommandContext) -> str:
    """Migrate the history from literal to gapless validity rules."""
    return f"{history.repair_history(run.warehouse)} versions corrected"


@command("erase-orders", "--warehouse", "--orders")
def erase_orders(run: CommandContext) -> history.ErasureResult:
    """Permanently delete orders from the history. If older copies remain, fail and list the directories to remove."""
    result = history.erase_orders(run.warehouse, run.read(run.orders, ORDERS))
    if not result.is_complete:
        message = f"The erasure of {result.versions} versions is incomplete. Remove these folders and run it again:"
        raise SystemExit("\n".join([message, *result.folders_to_remove]))
    return result


@command("reconcile-history", "--warehouse", "--orders", "--at")
def reconcile_history(run: CommandContext) -> amendments.CorrectionCounts:
    """Add correcting versions where the gapless history differs from a point-in-time snapshot."""
    return amendments.reconcile_history(
        run.warehouse, run.read(run.orders, ORDERS), get_load_timestamp(run.at)
    )


@command("roll-back-history", "--warehouse", "--since", "--until", "--output")
def roll_back_history(run: CommandContext) -> DataFrame:
    """Permanently roll back the changes captured in a time range from the gapless history, and list the effects."""
    return amendments.roll_back(
        run.warehouse, get_load_timestamp(run.since), get_load_timestamp(run.until)
    )


@command("orders-as-of", "--warehouse", "--at", "--output")
def orders_as_of(run: CommandContext) -> DataFrame:
    """Read the non-deleted orders from the history as of a timestamp."""
    return history.orders_as_of(run.warehouse, run.at)


@command("report", "--warehouse", "--output")
def report(run: CommandContext) -> DataFrame:
    """Rebuild the order status report from the history."""
    return cycle.publish_report(run.warehouse)


@command("load-extract", "--warehouse", "--orders", "--at")
def load_extract(run: CommandContext) -> str:
    """Merge a full snapshot of the order table into the snapshot-based history."""
    return f"{feeds.load_extract(run.warehouse, run.read(run.orders, ORDERS), run.at)} versions added"


@command(
    "load-events", "table", "--warehouse", "--events", "--keys", "--time", "--tracked"
)
def load_events(run: CommandContext) -> str:
    """Merge an arbitrary event table into its own gapless SCD2 history."""
    events_df = run.spark.read.parquet(run.events)
    return f"{feeds.load_events(run.warehouse, run.table, events_df, run.keys, run.time, run.tracked)} versions added"


@command("order-facts", "--warehouse", "--log")
def order_facts(run: CommandContext) -> None:
    """Rebuild the status period, order lifecycle and daily backlog tables in one transaction."""
    changes_df = run.changes
    with run.warehouse.transaction() as txn:
        txn.replace(
            states.STATUS_PERIODS_TABLE, states.build_status_periods(changes_df)
        )
        txn.replace(
            states.LIFECYCLE_FACTS_TABLE, states.build_lifecycle_facts(changes_df)
        )
        txn.replace(reports.BACKLOG_TABLE, reports.compute_daily_backlog(changes_df))


@command("sketch-orders", "--warehouse", "--log")
def sketch_orders(run: CommandContext) -> str:
    """Store a cardinality sketch of the changed orders for each day in a change log."""
    return f"{estimates.update_sketches(run.warehouse, run.changes)} days sketched"


@command("active-orders", "--warehouse", "--output")
def active_orders(run: CommandContext) -> DataFrame:
    """Estimate the distinct count of changed orders per day, month and fiscal year from the stored sketches."""
    return estimates.active_orders(run.warehouse.read(estimates.DAILY_SKETCHES_TABLE))


@command("score-orders", "--warehouse", "--log", "--retrain")
def score_orders(run: CommandContext) -> ClassifierMetrics:
    """Store each order's predicted cancellation probability, and report holdout metrics."""
    return estimates.score_cancellations(run.warehouse, run.changes, run.retrain)


@command("forecast", "--warehouse", "--log", "--output")
def forecast(run: CommandContext) -> DataFrame:
    """Forecast daily insert, update and delete counts for the four weeks after the change log ends."""
    return estimates.publish_forecast(run.warehouse, run.changes)


@command("backtest-forecast", "--warehouse", "--log")
def backtest_forecast(run: CommandContext) -> estimates.ForecastErrorMetrics:
    """Backtest the forecast on the last four weeks of a change log and compare its error with a mean baseline."""
    return estimates.backtest_forecast(run.warehouse, run.changes)


def _read_export_lines(run: CommandContext) -> DataFrame:
    if run.text:
        return to_export_lines(run.spark.read.text(run.inbox, recursiveFileLookup=True))
    return run.read(run.inbox, EXPORT_LINES)
