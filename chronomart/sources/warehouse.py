"""A directory of Parquet tables with atomic multi-table commits.

Overwriting a directory that a job is reading loses its data. Every write therefore goes to new directories,
one for each partition it has rows for, and only becomes visible once a commit lists them:

    <root>/<table>/<partition>.<write number>.<id>/*.parquet

A table consists solely of its listed directories, read as plain Parquet. An append adds directories; a job
that updates rows rewrites the partitions that contain them.
"""

from __future__ import annotations

import copy
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chronomart.sources.commits import Claim, Commit, Commits, Table, WarehouseBusy
from chronomart.sources.files import HadoopFileSystem
from chronomart.sources.scratch import NO_SUCCESS_MARKER_OPTIONS, create_scratch_folder

# Optional column that sets each row's partition label (letters, digits and dashes only). It is not stored.
PARTITION = "_partition"
_WHOLE_TABLE_PARTITION = "all"


class Snapshot:
    """A view of the tables as of one commit. Later commits do not affect DataFrames read from it."""

    def __init__(self, spark: SparkSession, root: str, state: Commit):
        self.spark = spark
        self.root = root
        self.state = state

    def has(self, table: str) -> bool:
        return table in self.state.tables

    def tables(self) -> list[str]:
        return sorted(self.state.tables)

    def columns(self, table: str) -> list[str]:
        return list(self._entry(table).columns) if self.has(table) else []

    def mark(self, name: str) -> Any:
        """Return the value of a marker committed with the tables, or None if it is not set."""
        return self.state.marks.get(name)

    def notes(self, table: str) -> dict[str, Any]:
        """Return the metadata recorded for the table since its rows last changed."""
        return dict(self._entry(table).notes) if self.has(table) else {}

    def folders(self, table: str) -> list[str]:
        """Return the directories that contain exactly the table's rows and columns, oldest first."""
        return (
            [f"{self.root}/{table}/{name}" for name in self._entry(table).folders]
            if self.has(table)
            else []
        )

    def last_write(self, table: str) -> int:
        """Return the latest write number among the table's rows. Write numbers increase across all tables."""
        return max(map(_parse_write_number, self.folders(table)), default=0)

    def partitions(self, table: str) -> set[str]:
        return set(map(_partition, self.folders(table)))

    def partitions_for(self, table: str, keys_df: DataFrame) -> set[str]:
        """Return the partitions that may contain rows with the partition column values in `keys_df`."""
        existing_partitions = self.partitions(table)
        if (
            len(existing_partitions) < 2
            or not (table_meta := self._entry(table)).partition_by
        ):
            return existing_partitions
        typed_df = keys_df.select(
            *(
                column
                for name, column in _build_column_casts(table_meta).items()
                if name in keys_df.columns
            )
        )
        return existing_partitions & {
            label
            for (label,) in typed_df.select(_build_partition_label(table_meta))
            .distinct()
            .collect()
        }

    def read(
        self,
        table: str,
        like: DataFrame | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the table or the given partitions. A missing table reads as empty with the schema of `like`, if set."""
        if like is not None and not self.has(table):
            return like.limit(0)
        return self._scan(
            table,
            [
                f
                for f in self.folders(table)
                if partitions is None or _partition(f) in partitions
            ],
        )

    def read_placed(
        self, table: str, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table like `read`, adding each row's partition label as the `PARTITION` column."""
        folder = F.substring_index(
            F.substring_index(F.input_file_name(), "/", -2), "/", 1
        )
        return self.read(table, partitions=partitions).withColumn(
            PARTITION, F.substring_index(folder, ".", 1)
        )

    def read_since(self, table: str, write_number: int) -> DataFrame:
        """Read the rows that were written or rewritten after `write_number`."""
        return self._scan(
            table,
            [
                folder
                for folder in self.folders(table)
                if _parse_write_number(folder) > write_number
            ],
        )

    def create_views(self) -> None:
        """Register every table, as of this commit, as a temporary view with the same name."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table)

    def _entry(self, table: str) -> Table:
        if not self.has(table):
            raise LookupError(f"No table {table} in {self.root}")
        return self.state.tables[table]

    def _scan(self, table: str, folders: Sequence[str]) -> DataFrame:
        columns = self._entry(table).columns.items()
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        return self.spark.read.schema(
            ", ".join(f"`{name}` {dtype}" for name, dtype in columns)
        ).parquet(*folders)


class Transaction(Snapshot):
    """A set of writes visible only to this transaction until it commits. Each write returns its row count."""

    def __init__(self, base: Snapshot, fs: HadoopFileSystem):
        super().__init__(base.spark, base.root, copy.deepcopy(base.state))
        self._files = fs
        self.written: set[str] = set()
        self.discarded: set[str] = set()

    def set_mark(self, name: str, value: object) -> None:
        """Store a small JSON value with the commit, such as a stream's last batch ID."""
        self.state.marks[name] = value

    def note(self, table: str, metadata: dict[str, Any]) -> None:
        """Record small JSON values that describe the table's current rows. Any change to the rows clears them all."""
        self._entry(table).notes.update(metadata)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        order: Sequence[str] = (),
    ) -> int:
        """Create or replace the table with the rows and schema of `df`. `partition_by` is a SQL expression."""
        self.state.tables[table] = Table(dict(df.drop(PARTITION).dtypes), partition_by)
        return self._write(table, df, order)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        by_position: bool = False,
    ) -> int:
        """Append rows, resolving columns by name or by position. Create the table if it does not exist."""
        if not self.has(table):
            return self.replace(table, df, partition_by)
        return self._write(table, df.toDF(*self.columns(table)) if by_position else df)

    def rewrite(
        self,
        table: str,
        partitions: Collection[str],
        df: DataFrame,
        order: Sequence[str] = (),
    ) -> int:
        """Replace the contents of `partitions` with `df`, whose rows may belong to any partition."""
        table_meta = self._entry(table)
        retained_folders = [
            name for name in table_meta.folders if _partition(name) not in partitions
        ]
        if retained_folders != table_meta.folders:
            table_meta.folders, table_meta.notes = retained_folders, {}
        return self._write(table, df, order)

    def reload(self, table: str, df: DataFrame) -> int:
        """Overwrite all rows, preserving the table's schema."""
        self.truncate(table)
        return self.append(table, df)

    def truncate(self, table: str, discard: bool = False) -> None:
        """Remove all rows from the table, if it exists.

        Its files are retained for readers of earlier commits. If the table has no such readers, set `discard`
        to delete the files written by this run once the transaction has committed.
        """
        if discard:
            self.discarded.update(self.folders(table))
        if self.has(table):
            self.state.tables[table] = replace(self._entry(table), folders=[], notes={})

    def drop(self, table: str) -> None:
        """Drop the table, if it exists, without deleting its files."""
        self.state.tables.pop(table, None)

    def compact(self, table: str) -> int:
        """Rewrite each partition that spans several directories into one. Other writes never compact automatically.

        The new directories reuse the latest write number of the old ones, so `read_since` sees no new write.
        """
        table_meta = self._entry(table)
        notes = self.notes(table)
        fragmented_partitions = {
            name
            for name, count in Counter(map(_partition, table_meta.folders)).items()
            if count > 1
        }
        if not fragmented_partitions:
            return 0
        df = self.read_placed(table, fragmented_partitions)
        number = max(
            _parse_write_number(name)
            for name in table_meta.folders
            if _partition(name) in fragmented_partitions
        )
        table_meta.folders = [
            name
            for name in table_meta.folders
            if _partition(name) not in fragmented_partitions
        ]
        row_count = self._write(table, df, number=number)
        self.note(table, notes)
        return row_count

    def _write(
        self,
        table: str,
        df: DataFrame,
        order: Sequence[str] = (),
        number: int | None = None,
    ) -> int:
        """Write `df`, rebalancing by partition to avoid small files unless there is a sort `order` to preserve."""
        table_meta = self._entry(table)
        observation = Observation()
        folder = f"{self.root}/{table}"
        number = number or self.state.writes + 1
        target = f"{_WHOLE_TABLE_PARTITION}.{number}.{uuid4().hex}"
        self.written.add(f"{folder}/{target}")

        df = df.select(
            *_build_column_casts(table_meta).values(), *({PARTITION} & set(df.columns))
        )
        if table_meta.partition_by:
            df = df.withColumn(PARTITION, _build_partition_label(table_meta))
        if partition_cols := [PARTITION] if PARTITION in df.columns else []:
            df = (
                df.sortWithinPartitions(PARTITION, *order)
                if order
                else df.hint("rebalance", PARTITION)
            )
        writer = df.observe(observation, F.count("*").alias("rows")).write.options(
            **NO_SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(
            f"{folder}/{target}", partitionBy=partition_cols, compression="zstd"
        )

        new_folders = [target] if observation.get["rows"] and not partition_cols else []
        if not new_folders:
            self.discarded.add(f"{folder}/{target}")
        # Rename Hive-style `name=value` directories so that readers do not infer a partition column.
        for name in (
            self._files.names_in(f"{folder}/{target}") if partition_cols else ()
        ):
            if name.startswith(PARTITION):
                new_folders.append(f"{name.partition('=')[2]}.{number}.{uuid4().hex}")
                self.written.add(f"{folder}/{new_folders[-1]}")
                self._files.move(
                    f"{folder}/{target}/{name}", f"{folder}/{new_folders[-1]}"
                )
        if new_folders:
            self.state.writes = max(self.state.writes, number)
            table_meta.folders, table_meta.notes = table_meta.folders + new_folders, {}
        return observation.get["rows"]


class Warehouse:
    """The tables stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self._commits = Commits(self.files, self.root)
        self._claim: Claim | None = None
        self._written: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, which lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the tables as of the latest commit."""
        return Snapshot(self.spark, self.root, self._commits.newest())

    def read(self, table: str, like: DataFrame | None = None) -> DataFrame:
        """Read the table as of the latest commit."""
        return self.snapshot().read(table, like)

    def publish(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace one table in its own transaction and return the stored rows."""
        with self.transaction() as txn:
            txn.replace(table, df, partition_by)
        return txn.read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically on exit, or roll them all back if it raises."""
        base = self.snapshot()
        if not self._commits.admits(base.state, self._claim):
            raise WarehouseBusy(f"Another job is working on {self.root}")
        txn = Transaction(base, self.files)
        txn.state.claim = self._claim
        try:
            yield txn
        except BaseException:
            self._remove(txn.written)
            raise
        self._written |= txn.written
        if txn.state != base.state:
            self._commits.add(txn.state)
        self._remove(self._written & txn.discarded)

    @contextmanager
    def exclusive(
        self, lease_timeout: timedelta = timedelta(minutes=10)
    ) -> Iterator[None]:
        """Hold an exclusive write lock across several transactions, however long they take.

        If the job dies, its lock expires after `lease_timeout`.
        """
        if self._claim:
            raise WarehouseBusy(f"This job is already working on {self.root}")
        lease = Claim(uuid4().hex, lease_timeout.total_seconds())
        with self.transaction() as txn:
            txn.state.claim = lease
        self._claim = lease
        try:
            with self._commits.keeping_alive(lease):
                yield
        finally:
            self._claim = None
            if (latest_commit := self._commits.newest()).claim == lease:
                self._commits.add(replace(latest_commit, claim=None))

    def unlock(self) -> None:
        """Release a dead job's lock before it expires. If the job is still running, it can no longer commit."""
        if (latest_commit := self._commits.newest()).claim:
            self._commits.add(replace(latest_commit, claim=None))

    def superseded(self, table: str) -> list[str]:
        """Return the table's directories that the latest commit does not reference: old versions and aborted writes."""
        all_folders = (
            f"{self.root}/{table}/{name}"
            for name in self.files.names_in(f"{self.root}/{table}")
        )
        return sorted(set(all_folders) - set(self.snapshot().folders(table)))

    def purge(self, table: str) -> list[str]:
        """Delete the superseded directories written by this instance and return those written by other runs.

        Files from other runs are never deleted here; that is left to the deployment's retention process.
        """
        superseded = set(self.superseded(table))
        other_run_folders = sorted(superseded - self._written)
        self._remove(self._written & superseded)
        return other_run_folders

    def _remove(self, owned_folders: Iterable[str]) -> None:
        for folder in owned_folders:
            self.files.remove(folder)
            self._written.discard(folder)


def _partition(folder: str) -> str:
    return folder.rpartition("/")[2].partition(".")[0]


def _parse_write_number(folder: str) -> int:
    return int(folder.rsplit(".", 2)[1])


def _build_column_casts(table_meta: Table) -> dict[str, Column]:
    return {
        name: F.expr(f"CAST(`{name}` AS {dtype}) AS `{name}`")
        for name, dtype in table_meta.columns.items()
    }


def _build_partition_label(table_meta: Table) -> Column:
    return F.expr(f"coalesce(string({table_meta.partition_by}), 'none')")
