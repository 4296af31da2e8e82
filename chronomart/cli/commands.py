"""Shared option definitions, execution context and registry for CLI subcommands."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chronomart.functions.dates import FISCAL_START_MONTH
from chronomart.operators import calendar
from chronomart.plans.orders import changes, edits, history, ingest
from chronomart.plans.orders.model import ORDER_LOG
from chronomart.session import build_session
from chronomart.sources import tables
from chronomart.sources.warehouse import Warehouse
from chronomart.streaming.changes import WATERMARK_DELAY

OPTIONS = {
    "name": {"help": "the name of a query, as `queries` lists it"},
    "table": {"help": "the name of a table"},
    "statement": {"help": "a SELECT statement"},
    "action": {"choices": list(edits.STEPS)},
    # Input and output options.
    "--warehouse": {
        "required": True,
        "dest": "root",
        "help": "the folder of the stored tables",
    },
    "--data": {
        "required": True,
        "help": "a folder with one <table>.parquet for each input table",
    },
    "--log": {
        "required": True,
        "help": "the change log: a stored table's name, or a path to Parquet",
    },
    "--orders": {"required": True, "help": "rows of the order table, as Parquet"},
    "--before": {
        "required": True,
        "help": "the previous extract of the order table, as Parquet",
    },
    "--requests": {"required": True, "help": "the queued requests, as Parquet"},
    "--events": {
        "required": True,
        "help": "any events with a zoneless timestamp, as Parquet",
    },
    "--contacts": {"required": True, "help": "contact versions, as Parquet"},
    "--links": {"required": True, "help": "the master links, as Parquet"},
    "--inbox": {"required": True, "help": "the folder in which files arrive"},
    "--text": {
        "action": "store_true",
        "help": "the files are plain text, not Parquet tables of lines",
    },
    "--output": {
        "help": "a new folder to write the rows to, instead of showing the first of them"
    },
    "--url": {"required": True, "help": "a JDBC address"},
    "--properties": {
        "type": Path,
        "help": "a file of name=value connection properties, such as the password",
    },
    "--ranges": {
        "type": int,
        "default": ingest.EXTRACT_RANGES,
        "help": "the number of parallel connections",
    },
    # Date, time and scheduling options.
    "--at": {
        "type": datetime.fromisoformat,
        "help": "an instant in UTC; now by default",
    },
    "--since": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the period's first instant",
    },
    "--until": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "the first instant after the period",
    },
    "--load-date": {"type": date.fromisoformat, "help": "today by default"},
    "--days": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "rewrite only these days",
    },
    "--first": {
        "type": date.fromisoformat,
        "default": calendar.FIRST_DAY,
        "help": "%(default)s by default",
    },
    "--last": {
        "type": date.fromisoformat,
        "default": calendar.LAST_DAY,
        "help": "%(default)s by default",
    },
    "--fiscal-start-month": {
        "type": int,
        "default": FISCAL_START_MONTH,
        "help": "%(default)s by default",
    },
    "--once": {
        "action": "store_true",
        "help": "take in what is waiting and stop, instead of every ten minutes",
    },
    "--horizon-hours": {
        "type": float,
        "default": WATERMARK_DELAY / timedelta(hours=1),
        "help": "how long to remember",
    },
    # Processing options.
    "--rules": {
        "type": history.ValidityRules,
        "choices": list(history.ValidityRules),
        "default": history.ValidityRules.GAPLESS,
    },
    "--rebuild": {"action": "store_true", "help": "start from an empty history"},
    "--retrain": {
        "action": "store_true",
        "help": "learn the model anew, even if one is stored",
    },
    "--literal-codes": {
        "action": "store_true",
        "help": "rank only lower-case codes, and put the others first",
    },
    "--case-sensitive-patterns": {
        "action": "store_true",
        "help": "match NotificPhone, ATM and good in that case only",
    },
    "--cleaned": {
        "action": "store_true",
        "help": "take the contacts that `clean-contacts` stored",
    },
    "--fraction": {
        "type": float,
        "default": changes.SAMPLE_FRACTION,
        "help": "%(default)s by default",
    },
    "--seed": {
        "type": int,
        "default": changes.SAMPLE_SEED,
        "help": "%(default)s by default",
    },
    "--keys": {
        "required": True,
        "nargs": "+",
        "help": "the columns that say whose state an event gives",
    },
    "--time": {"required": True, "help": "the column that says from when"},
    "--tracked": {
        "required": True,
        "nargs": "+",
        "help": "the columns of the state, which also break ties",
    },
}


class CommandContext(Namespace):
    """Parsed arguments for a command, with a lazily created Spark session."""

    @cached_property
    def spark(self) -> SparkSession:
        return build_session()

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.root)

    @property
    def log_is_stored(self) -> bool:
        return self.warehouse.snapshot().has(self.log)

    @property
    def changes(self) -> DataFrame:
        """The change log given by `--log`, read from a warehouse table or a Parquet path."""
        if self.log_is_stored:
            return self.warehouse.read(self.log).select(*ORDER_LOG.columns)
        return self.read(self.log, tables.CHANGES)

    def read(self, path: str, table_name: str) -> DataFrame:
        """Read a Parquet file or directory using the declared schema of an input table."""
        return tables.read_path(self.spark, path, table_name)

    def inputs(self, *table_names: str) -> list[DataFrame]:
        """Read the named input tables from the `--data` directory."""
        return tables.read_tables(self.spark, self.data, *table_names)


Handler = Callable[[CommandContext], object]


class CommandRegistry:
    """Decorator that registers subcommands. A handler's docstring is its help text, and its result is displayed."""

    def __init__(self) -> None:
        self.registered: dict[str, tuple[Handler, Sequence[str]]] = {}

    def __call__(self, name: str, *options: str) -> Callable[[Handler], Handler]:
        def register(handler: Handler) -> Handler:
            self.registered[name] = (handler, options)
            return handler

        return register
