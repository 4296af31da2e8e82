"""SCD Type 2 tables, partitioned so that an incremental load reads and rewrites only the affected partitions.

Each key range has a `latest` partition with the latest version of each key, and one `past` partition per
month. A change that starts after its key's latest version cannot be a duplicate and affects no older version,
so it needs only `latest`. Only late-arriving and duplicate changes require reading `past` partitions.

The partition layout is recorded in the table metadata. Any other write clears that metadata, and the next
load then compares against the full table and repartitions it.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.functions.columns import all_not_null
from chronomart.functions.times import timestamp_literal
from chronomart.operators import cdc, scd2
from chronomart.operators.constraints import require_not_null
from chronomart.operators.scd2 import IS_LATEST, VALID_FROM, VALID_TO
from chronomart.plans.loading import key_range, year_month_sql
from chronomart.sources.scratch import materialize_with_metrics
from chronomart.sources.warehouse import PARTITION, Snapshot, Transaction

_RANGE_PARTITION_COLUMN = "key_range"


def read_latest_versions(snapshot: Snapshot, table: str) -> DataFrame:
    """Read the history rows that include each key's latest change. The result may also contain older versions."""
    latest_partitions = {
        name for name in snapshot.partitions(table) if name.startswith("latest-")
    }
    return snapshot.read(
        table,
        partitions=(
            latest_partitions
            if _RANGE_PARTITION_COLUMN in snapshot.notes(table)
            else None
        ),
    )


@dataclass(frozen=True)
class _StoredHistory(ABC):
    """Base class for an SCD2 table accessed within a transaction.

    `finish` adds derived columns. It runs after the last shuffle so that those columns are never shuffled.
    `defaults` holds values for feed columns that the table may not have yet; the next merge backfills them.
    """

    tables: Transaction
    table: str
    feed: scd2.VersionSpec
    finish: Callable[[DataFrame], DataFrame] = lambda versions: versions
    defaults: Mapping[str, object] = field(default_factory=dict)

    def unseen(
        self, df: DataFrame, required_columns: Sequence[str] = (), kind: str = "true"
    ) -> tuple[DataFrame, set[str]]:
        """Return the distinct rows not yet in the history, and the partitions they were compared against.

        Raises if any of `required_columns` contains a null. `kind` is a SQL predicate that holds for every input
        row, so stored versions that do not match it can be excluded from the comparison.
        """
        if self._is_laid_out:
            is_valid_by_range = dict(
                df.groupBy(self._range())
                .agg(F.bool_and(all_not_null(required_columns)))
                .collect()
            )
            if not all(is_valid_by_range.values()):
                require_not_null(df, required_columns)
            affected_partitions = self._reach(
                df, self._partitions_of(is_valid_by_range)
            )
        else:
            require_not_null(df, required_columns)
            affected_partitions = self.tables.partitions(self.table)
        return (
            cdc.unseen(df, self._read(df, affected_partitions).where(kind)),
            affected_partitions,
        )

    def store(
        self,
        versions: DataFrame,
        replaced_partitions: Collection[str] | None = None,
        gathered: bool = False,
    ) -> int:
        """Overwrite the given partitions, or the whole table, with `versions`.

        Set `gathered` to skip the shuffle when the input is already partitioned by the `ranges` expression.
        """
        sort_columns = (*self.feed.keys, VALID_FROM)
        if replaced_partitions is None or not self._is_laid_out:
            metadata = {_RANGE_PARTITION_COLUMN: key_range(versions, self.feed.keys[0])}
            written = self.tables.replace(
                self.table,
                self._placed(versions, metadata[_RANGE_PARTITION_COLUMN], gathered),
                order=sort_columns,
            )
        else:
            metadata = self.tables.notes(self.table)
            partitioned_df = self._placed(
                versions, metadata[_RANGE_PARTITION_COLUMN], gathered
            )
            written = self.tables.rewrite(
                self.table, replaced_partitions, partitioned_df, sort_columns
            )
        self.tables.note(self.table, metadata)
        return written

    def ranges(self, df: DataFrame) -> str:
        """Return the SQL expression that assigns a row to its key range."""
        return (
            self.tables.notes(self.table)[_RANGE_PARTITION_COLUMN]
            if self._is_laid_out
            else key_range(df, self.feed.keys[0])
        )

    def partitions_around(self, df: DataFrame) -> set[str]:
        """Return partitions that cover every version of the keys in `df`. They may also contain other keys."""
        if not self._is_laid_out:
            return self.tables.partitions(self.table)
        return self._partitions_of(
            {name for (name,) in df.select(self._range()).distinct().collect()}
        )

    @property
    def _is_laid_out(self) -> bool:
        return _RANGE_PARTITION_COLUMN in self.tables.notes(self.table) and set(
            self.defaults
        ) <= set(self.tables.columns(self.table))

    def _read(
        self, template_df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        existing_df = self.tables.read(self.table, template_df, partitions)
        missing_columns = (
            F.lit(value).alias(name)
            for name, value in self.defaults.items()
            if name not in existing_df.columns
        )
        return existing_df.select("*", *missing_columns)

    @abstractmethod
    def _is_latest(self) -> Column:
        """Return whether a version belongs in the `latest` partition."""

    @abstractmethod
    def _filed_under(self) -> str:
        """Return SQL for the timestamp that determines a past version's monthly partition."""

    @abstractmethod
    def _last_month_needed(self) -> str:
        """Return SQL for the last `past` month to scan, or null if none is needed.

        The expression can use the incoming `_start`, its `_month`, and `_newest`, the key's latest stored start.
        """

    def _placed(self, versions: DataFrame, range_sql: str, gathered: bool) -> DataFrame:
        latest_label = F.concat_ws("-", F.lit("latest"), _format_range_label(range_sql))
        past_label = F.concat_ws(
            "-",
            F.lit("past"),
            _format_range_label(range_sql),
            F.expr(year_month_sql(self._filed_under())),
        )
        partitioned_df = versions.withColumn(
            PARTITION, F.when(self._is_latest(), latest_label).otherwise(past_label)
        ).drop(IS_LATEST)
        return self.finish(
            partitioned_df if gathered else partitioned_df.hint("rebalance", PARTITION)
        )

    def _range(self) -> Column:
        return _format_range_label(
            self.tables.notes(self.table)[_RANGE_PARTITION_COLUMN]
        )

    def _partitions_of(self, range_labels: Collection[str]) -> set[str]:
        return {
            name
            for name in self.tables.partitions(self.table)
            if name.split("-")[1] in range_labels
        }

    def _reach(self, df: DataFrame, candidate_partitions: Collection[str]) -> set[str]:
        """Prune the candidates to partitions that could contain an input row, or a version it would close earlier."""
        keys = self.feed.keys
        latest_partitions = {
            name for name in candidate_partitions if name.startswith("latest-")
        }
        latest_starts = (
            self.tables.read(self.table, partitions=latest_partitions)
            .groupBy(*keys)
            .agg(F.max(VALID_FROM).alias("_newest"))
        )
        last_month = F.when(
            all_not_null(keys), F.expr(self._last_month_needed())
        ).otherwise(F.col("_month"))
        month_spans_by_range = dict(
            df.groupBy(*keys, F.expr(year_month_sql(self.feed.start)).alias("_month"))
            .agg(F.min(F.expr(self.feed.start)).alias("_start"))
            .join(latest_starts.hint("shuffle_hash"), list(keys), "left")
            .groupBy(self._range())
            .agg(
                F.collect_set(
                    F.when(last_month.isNotNull(), F.array("_month", last_month))
                )
            )
            .collect()
        )

        def is_affected(kind: str, range_label: str, month: str = "") -> bool:
            spans = month_spans_by_range.get(range_label, ())
            return (
                range_label in month_spans_by_range
                if kind == "latest"
                else any(first <= int(month) <= last for first, last in spans)
            )

        return {name for name in candidate_partitions if is_affected(*name.split("-"))}


class GaplessHistory(_StoredHistory):
    """An SCD2 table that stores open versions in `latest` and partitions closed versions by their end month."""

    def load(self, df: DataFrame) -> int:
        """Merge the rows not yet in the history and return their count."""
        new_df, affected_partitions = self.unseen(
            df.select(*self.feed.columns), [self.feed.recorded]
        )
        staged_df, metrics = materialize_with_metrics(new_df, new=F.count("*"))
        if metrics["new"] or not self.tables.has(self.table):
            self.merge(staged_df, affected_partitions)
        return metrics["new"]

    def merge(self, staged_df: DataFrame, affected_partitions: Collection[str]) -> None:
        """Merge the result of `unseen` into the table. Partitions matched only by duplicates are not rewritten."""
        if self._is_laid_out:
            affected_partitions = self._reach(
                staged_df.where(all_not_null(self.feed.keys)), affected_partitions
            )
            existing_df = self.tables.read(self.table, partitions=affected_partitions)
            self.store(
                scd2.merge_gapless(
                    existing_df, staged_df, self.feed, self.ranges(staged_df)
                ),
                affected_partitions,
                gathered=True,
            )
        else:
            existing_df = self._read(staged_df).select(*staged_df.columns)
            self.store(
                scd2.build_version_history(
                    staged_df.union(existing_df), self.feed, self.ranges(staged_df)
                ),
                gathered=True,
            )

    def _is_latest(self) -> Column:
        is_open = F.isnull(VALID_TO) | (
            F.col(VALID_TO) >= timestamp_literal(self.feed.open_end)
        )
        return all_not_null(self.feed.keys) & is_open

    def _filed_under(self) -> str:
        # Rows with a null key are never closed, and are only looked up by their start time.
        return f"if({' AND '.join(f'`{key}` IS NOT NULL' for key in self.feed.keys)}, {VALID_TO}, {VALID_FROM})"

    def _last_month_needed(self) -> str:
        return f"if(_start <= _newest, {year_month_sql('_newest')}, NULL)"


@dataclass(frozen=True, kw_only=True)
class LiteralHistory(_StoredHistory):
    """An SCD2 table whose latest versions are flagged by `IS_LATEST`.

    All other versions are immutable and partitioned by their start month.
    """

    log: cdc.ChangeLog

    def merge(self, staged_df: DataFrame, affected_partitions: Collection[str]) -> None:
        """Merge the result of `unseen` into the table."""
        target_partitions = {
            name
            for name in affected_partitions
            if name.startswith("latest-") or not self._is_laid_out
        }
        existing_df = (
            self.tables.read(self.table, partitions=target_partitions)
            if target_partitions
            else None
        )
        self.store(
            scd2.merge_literal(
                existing_df, staged_df, self.log, self.ranges(staged_df)
            ),
            target_partitions,
            gathered=True,
        )

    def _is_latest(self) -> Column:
        return F.col(IS_LATEST)

    def _filed_under(self) -> str:
        return VALID_FROM

    def _last_month_needed(self) -> str:
        return "if(_start IS NULL OR _start < _newest, _month, NULL)"


def _format_range_label(range_sql: str) -> Column:
    return F.expr(f"coalesce(string({range_sql}), 'none')")
