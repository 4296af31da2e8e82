"""Commands that run queries, build the date dimension, and read and maintain warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chronomart.catalog import discover_queries
from chronomart.cli.commands import CommandRegistry, CommandContext
from chronomart.operators.calendar import build_date_dimension
from chronomart.plans.orders.reports import CALENDAR_TABLE
from chronomart.plans.releases import read_latest_release

command = CommandRegistry()


@command("calendar", "--warehouse", "--first", "--last", "--fiscal-start-month")
def build_calendar(run: CommandContext) -> None:
    """Rebuild the date dimension."""
    run.warehouse.publish(
        CALENDAR_TABLE,
        build_date_dimension(run.spark, run.first, run.last, run.fiscal_start_month),
    )


@command("queries")
def list_queries(run: CommandContext) -> str:
    """List the available queries and their descriptions."""
    return "\n".join(
        f"{name}: {query.__doc__.splitlines()[0]}"
        for name, query in sorted(discover_queries().items())
    )


@command("query", "name", "--data", "--output")
def run_query(run: CommandContext) -> DataFrame:
    """Run a named query against a directory of input tables."""
    if (query := discover_queries().get(run.name)) is None:
        raise SystemExit(f"There is no query {run.name}; `queries` lists them")
    return query(run.spark, run.data)


@command("tables", "--warehouse")
def list_tables(run: CommandContext) -> str:
    """List the warehouse tables."""
    return "\n".join(run.warehouse.snapshot().tables())


@command("read", "table", "--warehouse", "--output")
def read_stored(run: CommandContext) -> DataFrame:
    """Show a warehouse table, or export it as plain Parquet."""
    return run.warehouse.read(run.table)


@command("folders", "table", "--warehouse")
def list_folders(run: CommandContext) -> str:
    """List the Parquet data directories of a warehouse table."""
    return "\n".join(run.warehouse.snapshot().folders(run.table))


@command("sql", "statement", "--warehouse", "--output")
def run_sql(run: CommandContext) -> DataFrame:
    """Run a Spark SQL query against the warehouse tables."""
    run.warehouse.snapshot().create_views()
    return run.spark.sql(run.statement)


@command("compact", "table", "--warehouse")
def compact(run: CommandContext) -> str:
    """Compact each multi-directory partition of a table into a single directory to speed up reads."""
    with run.warehouse.transaction() as txn:
        return f"{txn.compact(run.table)} rows rewritten"


@command("superseded", "--warehouse")
def list_superseded(run: CommandContext) -> str:
    """List directories not referenced by any table or the latest release. Delete them only while no job is running."""
    release_folders = {
        folder
        for table in read_latest_release(run.warehouse)["tables"].values()
        for folder in table["folders"]
    }
    superseded_folders = (
        folder
        for table in run.warehouse.snapshot().tables()
        for folder in run.warehouse.superseded(table)
    )
    return "\n".join(
        folder for folder in superseded_folders if folder not in release_folders
    )


@command("unlock", "--warehouse")
def unlock(run: CommandContext) -> None:
    """Release the warehouse lock left by a killed cycle, instead of waiting ten minutes for it to expire."""
    run.warehouse.unlock()
