"""SCD Type 2 order history: staging, incremental loads, backfill, repair and erasure.

The history has one version per distinct log row, identified by the log's six columns. Each version also
has their fingerprint `hash` and a validity period from `valid_from_dttm` to `valid_to_dttm`. Deletes set
`deleted_flg` to '1' and populate `deleted_dttm`. Loads only insert versions and update their end times.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.fingerprint import digest_to_hex
from chronomart.functions.times import (
    timestamp_literal,
    get_load_timestamp,
    time_bucket_index,
    format_timestamp,
)
from chronomart.operators import cdc, scd2
from chronomart.operators.constraints import require_not_null
from chronomart.operators.joins import semi_join, profile_hot_keys, anti_join
from chronomart.operators.scd2 import VALID_FROM, VALID_TO
from chronomart.plans.orders.model import (
    ORDER_LOG,
    RUN_INTERVAL,
    filter_captured_before,
    read_log,
)
from chronomart.plans.versions import GaplessHistory, LiteralHistory
from chronomart.sources.scratch import materialize, short_lived_tables
from chronomart.sources.tables import CHANGES, REQUESTS, read_table
from chronomart.sources.warehouse import PARTITION, Snapshot, Transaction, Warehouse

logger = logging.getLogger(__name__)

STAGE_TABLE = "order_stage"
HISTORY_TABLE = "order_history"
CORRECTIONS_TABLE = "order_history_corrections"
WITHDRAWALS_TABLE = "order_history_withdrawals"
ERASED_ORDERS_TABLE = "erased_orders"

# This column is present once the history has been reconciled with an extract; see `amendments`.
IS_CORRECTION = "is_correction"
# Metadata key for the capture periods, as (start, end) pairs, whose changes were withdrawn from the history.
WITHDRAWN_PERIODS = "withdrawn_periods"

ORDER_FEED = scd2.VersionSpec.of_log(ORDER_LOG)
# A correction takes effect at its extract time and sorts before changes with the same start time.
CORRECTED_FEED = replace(
    ORDER_FEED,
    columns=(*ORDER_FEED.columns, IS_CORRECTION),
    start=f"if({IS_CORRECTION}, {ORDER_LOG.captured}, {ORDER_FEED.start})",
    tie_breaks=(f"NOT {IS_CORRECTION}", *ORDER_FEED.tie_breaks),
)
_LITERAL_FEED = replace(ORDER_FEED, start=ORDER_LOG.modified)

# The queries load the log up to each of these cutoffs, and then in full.
LOAD_CUTOFFS = (datetime(2023, 1, 1), datetime(2023, 3, 1))

_RULES_MARK = "history_rules"
_LATEST_CAPTURE = "latest_capture"
_HISTORY_COLUMNS = (
    *ORDER_LOG.columns,
    cdc.HASH,
    VALID_FROM,
    VALID_TO,
    "deleted_flg",
    "deleted_dttm",
)


class ValidityRules(StrEnum):
    """How a load sets validity periods; see `operators.scd2`."""

    GAPLESS = "gapless"
    LITERAL = "literal"


@dataclass(frozen=True)
class ErasureResult:
    """Counts of erased orders and versions, and the folders from earlier runs that still contain erased orders."""

    orders: int
    versions: int
    folders_to_remove: list[str]

    @property
    def is_complete(self) -> bool:
        return not self.folders_to_remove


def get_gapless_history(
    tables: Transaction, for_corrections: bool = False
) -> GaplessHistory:
    """Return the stored order history, raising `ValueError` if it uses the literal rules."""
    _record_rules(tables, ValidityRules.GAPLESS)
    if for_corrections or IS_CORRECTION in tables.columns(HISTORY_TABLE):
        return GaplessHistory(
            tables,
            HISTORY_TABLE,
            CORRECTED_FEED,
            _add_derived_columns,
            {IS_CORRECTION: False},
        )
    return GaplessHistory(tables, HISTORY_TABLE, ORDER_FEED, _add_derived_columns)


def stage_changes(warehouse: Warehouse, changes: DataFrame) -> int:
    """Reload the staging table with the fingerprinted changes not yet in the history, and return their count."""
    with warehouse.transaction() as tables:
        history = _get_history(
            tables, tables.mark(_RULES_MARK) or ValidityRules.GAPLESS
        )
        new_changes, _ = history.unseen(
            _conform_to_feed(changes, history.feed), ORDER_LOG.required
        )
        return _reload_stage(
            tables, _filter_loadable_changes(tables, new_changes, changes)
        )


def merge_changes(
    tables: Transaction,
    changes: DataFrame,
    rules: ValidityRules = ValidityRules.GAPLESS,
) -> int:
    """Stage new changes, merge them into the history, and return the number of new versions.

    Each change is checked for an exact match in the history partitions that could contain it.
    """
    history = _get_history(tables, rules)
    observation = Observation()
    new_changes, affected_partitions = history.unseen(
        _conform_to_feed(changes, history.feed), ORDER_LOG.required
    )
    staged_count = _reload_stage(
        tables,
        _filter_loadable_changes(tables, new_changes, changes).observe(
            observation, _max_capture_time()
        ),
    )
    if staged_count or not tables.has(HISTORY_TABLE):
        capture_times = (
            observation.get[_LATEST_CAPTURE] if staged_count else None,
            latest_capture(tables),
        )
        with short_lived_tables():
            history.merge(
                _conform_to_feed(tables.read(STAGE_TABLE), history.feed),
                affected_partitions,
            )
        tables.note(
            HISTORY_TABLE,
            {_LATEST_CAPTURE: max(filter(None, capture_times), default=None)},
        )
    return staged_count


def load_history(
    warehouse: Warehouse,
    changes: DataFrame,
    rules: ValidityRules = ValidityRules.GAPLESS,
    rebuild: bool = False,
) -> int:
    """Run one history load and return the number of new versions.

    Staging, closing and appending versions commit atomically, so a failed run is safe to retry. With
    `rebuild`, the run starts from an empty history, and readers see the old one until it commits.
    """
    with warehouse.transaction() as tables:
        if rebuild:
            tables.drop(HISTORY_TABLE)
        added_count = merge_changes(tables, changes, rules)
    logger.info("History load added %d versions", added_count)
    return added_count


def load_stored_log(
    warehouse: Warehouse,
    log_table: str = CHANGES,
    rules: ValidityRules = ValidityRules.GAPLESS,
    rebuild: bool = False,
) -> int:
    """Run `load_history` incrementally on a log table in the warehouse, reading only folders not yet loaded.

    The watermark is stored as metadata tied to the history's rows, so any other write to those rows
    makes the next run reread the full log.
    """
    watermark_key = f"loaded:{log_table}"
    with warehouse.transaction() as tables:
        if rebuild:
            tables.drop(HISTORY_TABLE)
        watermark = tables.notes(HISTORY_TABLE).get(watermark_key, -1)
        if watermark < tables.last_write(log_table):
            added_count = merge_changes(
                tables, tables.read_since(log_table, watermark), rules
            )
            tables.note(HISTORY_TABLE, {watermark_key: tables.last_write(log_table)})
        else:
            added_count = 0
            tables.truncate(STAGE_TABLE, discard=True)
    logger.info("History load added %d versions from %s", added_count, log_table)
    return added_count


def latest_capture(tables: Snapshot) -> str | None:
    """Return the history's latest capture time as a string. Loads cache it in metadata, so a scan is rarely needed."""
    if not tables.folders(HISTORY_TABLE):
        return None
    return (
        tables.notes(HISTORY_TABLE).get(_LATEST_CAPTURE)
        or tables.read(HISTORY_TABLE).agg(_max_capture_time()).first()[0]
    )


def reset_latest_capture(tables: Transaction) -> None:
    """Invalidate the cached latest capture time. Call this when adding or removing versions outside a load."""
    tables.note(HISTORY_TABLE, {_LATEST_CAPTURE: None})


def backfill_history(
    warehouse: Warehouse, changes: DataFrame, run: Column | None = None
) -> int:
    """Overwrite the history with the result of replaying one literal load per value of `run`.

    Defaults to one run per ten-minute slot. Later literal loads continue from the result.
    """
    run = time_bucket_index(ORDER_LOG.captured, RUN_INTERVAL) if run is None else run
    require_not_null(changes, ORDER_LOG.required)
    hot_order_keys, hot_start_keys = profile_hot_keys(
        changes, ORDER_LOG.keys, [*ORDER_LOG.keys, ORDER_LOG.modified]
    )
    with warehouse.transaction() as tables:
        tables.drop(HISTORY_TABLE)
        history, changes = _get_history(
            tables, ValidityRules.LITERAL
        ), _filter_loadable_changes(tables, changes.select(*ORDER_LOG.columns))
        versions = scd2.replay_literal(changes, ORDER_LOG, run, hot_start_keys)
        versions = scd2.flag_latest(
            versions, changes, ORDER_LOG, hot_order_keys, history.ranges(changes)
        )
        columns = (*ORDER_LOG.columns, VALID_FROM, VALID_TO, scd2.IS_LATEST)
        return history.store(versions.select(*columns), gathered=True)


def repair_history(warehouse: Warehouse) -> int:
    """Rewrite the history under the gapless rules and return the number of versions whose period changed.

    Those versions are written to the corrections table with their old and new bounds. The log is not needed,
    as the history contains all its columns. Afterwards the history accepts only gapless loads.
    """
    old_column_names = {name: f"old_{name}" for name in (VALID_FROM, VALID_TO)}
    with warehouse.transaction() as tables, short_lived_tables():
        tables.set_mark(_RULES_MARK, ValidityRules.GAPLESS)
        history = get_gapless_history(tables)
        stored = (
            tables.read(HISTORY_TABLE)
            .drop(cdc.HASH, "deleted_flg", "deleted_dttm")
            .withColumnsRenamed(old_column_names)
        )
        repaired = materialize(
            scd2.build_version_history(stored, history.feed, history.ranges(stored))
        )
        corrections = repaired.where(
            " OR ".join(
                f"{old_name} IS DISTINCT FROM {name}"
                for name, old_name in old_column_names.items()
            )
        )
        history.store(repaired.drop(*old_column_names.values()), gathered=True)
        new_column_exprs = (f"{name} AS new_{name}" for name in old_column_names)
        corrected_count = tables.replace(
            CORRECTIONS_TABLE,
            corrections.selectExpr(
                *ORDER_LOG.columns, *old_column_names.values(), *new_column_exprs
            ),
        )
    logger.info("History repair corrected %d versions", corrected_count)
    return corrected_count


def erase_orders(warehouse: Warehouse, orders: DataFrame) -> ErasureResult:
    """Delete every version of the given `order_id` values and exclude them from all later loads.

    The staging table is truncated too, but the log is not modified. Superseded copies written through
    this `warehouse` instance are purged. Copies from earlier runs are instead reported on every call,
    and the erasure is not complete until they are removed.
    """
    orders = orders.select(*ORDER_LOG.keys).dropna()
    with warehouse.transaction() as tables:
        tables.append(
            ERASED_ORDERS_TABLE,
            cdc.unseen(orders, tables.read(ERASED_ORDERS_TABLE, like=orders)),
        )
        order_count, version_count = _erase_from(tables, HISTORY_TABLE)
        if version_count:
            reset_latest_capture(tables)
        for table in filter(tables.has, (CORRECTIONS_TABLE, WITHDRAWALS_TABLE)):
            _erase_from(tables, table)
        tables.truncate(STAGE_TABLE)
    stale_folders = [
        folder
        for table in (HISTORY_TABLE, STAGE_TABLE, CORRECTIONS_TABLE, WITHDRAWALS_TABLE)
        for folder in warehouse.purge(table)
    ]
    result = ErasureResult(
        order_count,
        version_count,
        _find_folders_with_erased_orders(tables, stale_folders),
    )
    logger.log(logging.INFO if result.is_complete else logging.WARNING, "%s", result)
    return result


def orders_as_of(warehouse: Warehouse, as_of: datetime | None = None) -> DataFrame:
    """Return the non-deleted versions valid at `as_of`, which defaults to now."""
    active_versions = scd2.get_versions_as_of(
        warehouse.read(HISTORY_TABLE), get_load_timestamp(as_of)
    ).where("deleted_flg = '0'")
    return active_versions.select(*ORDER_LOG.row_columns, VALID_FROM, VALID_TO)


def format_versions(versions: DataFrame) -> DataFrame:
    """Format the fingerprint and all valid-to columns as strings for query output."""
    formatted_columns = {
        name: format_timestamp(name)
        for name in versions.columns
        if name.endswith(VALID_TO)
    }
    if cdc.HASH in versions.columns:
        formatted_columns[cdc.HASH] = digest_to_hex(cdc.HASH)
    return versions.withColumns(formatted_columns)


def captured_within(start: datetime, end: datetime) -> Column:
    """Return a predicate for changes captured from `start` (inclusive) to `end` (exclusive)."""
    return (F.col(ORDER_LOG.captured) >= timestamp_literal(start)) & (
        F.col(ORDER_LOG.captured) < timestamp_literal(end)
    )


def exclude_erased_orders(
    tables: Snapshot, df: DataFrame, profile_df: DataFrame | None = None
) -> DataFrame:
    """Filter out erased orders. If `df` comes from a shuffle, pass its input as `profile_df` for hot key profiling."""
    if not tables.has(ERASED_ORDERS_TABLE):
        return df
    [hot_keys] = profile_hot_keys(
        df if profile_df is None else profile_df, ORDER_LOG.keys
    )
    return anti_join(df, tables.read(ERASED_ORDERS_TABLE), ORDER_LOG.keys, hot_keys)


def _get_history(
    tables: Transaction, rules: ValidityRules
) -> GaplessHistory | LiteralHistory:
    if rules == ValidityRules.GAPLESS:
        return get_gapless_history(tables)
    _record_rules(tables, rules)
    return LiteralHistory(
        tables, HISTORY_TABLE, _LITERAL_FEED, _add_derived_columns, log=ORDER_LOG
    )


def _add_derived_columns(versions: DataFrame) -> DataFrame:
    """Add tombstones and fingerprints. Fingerprints do not compress, so they are recomputed rather than shuffled."""
    enriched = scd2.mark_deletes(cdc.add_fingerprint(versions, ORDER_LOG), ORDER_LOG)
    return enriched.select(
        *_HISTORY_COLUMNS,
        *(name for name in enriched.columns if name not in _HISTORY_COLUMNS),
    )


def _conform_to_feed(changes: DataFrame, spec: scd2.VersionSpec) -> DataFrame:
    return changes.withColumn(IS_CORRECTION, F.lit(False)).select(*spec.columns)


def _max_capture_time() -> Column:
    return format_timestamp(F.max(ORDER_LOG.captured)).alias(_LATEST_CAPTURE)


def _filter_loadable_changes(
    tables: Snapshot, changes: DataFrame, profile_df: DataFrame | None = None
) -> DataFrame:
    """Filter out changes that were captured in a withdrawn period or belong to an erased order."""
    for period in tables.mark(WITHDRAWN_PERIODS) or ():
        changes = changes.where(~captured_within(*map(datetime.fromisoformat, period)))
    return exclude_erased_orders(tables, changes, profile_df)


def _erase_from(tables: Transaction, table: str) -> tuple[int, int]:
    """Rewrite the partitions that contain erased orders, and return the number of orders and rows deleted."""
    keys = ORDER_LOG.keys
    erased_orders = tables.read(ERASED_ORDERS_TABLE)
    metadata = tables.notes(table)
    [hot_keys] = profile_hot_keys(tables.read(table), keys)
    rows_to_delete = semi_join(tables.read_placed(table), erased_orders, keys, hot_keys)
    order_count, row_count, partitions = rows_to_delete.agg(
        F.count_distinct(*keys), F.count("*"), F.collect_set(PARTITION)
    ).first()
    if row_count:
        retained = anti_join(
            tables.read_placed(table, partitions).drop(cdc.HASH),
            erased_orders,
            keys,
            hot_keys,
        )
        rebalanced = cdc.add_fingerprint(
            retained.hint("rebalance", PARTITION), ORDER_LOG
        )
        tables.rewrite(table, partitions, rebalanced, (*keys, VALID_FROM))
        # Entire orders were deleted permanently, so the partition layout and load watermarks remain valid.
        tables.note(table, metadata)
    return order_count, row_count


def _find_folders_with_erased_orders(tables: Snapshot, folders: list[str]) -> list[str]:
    """Return the folders whose files contain at least one row of an erased order."""
    if not folders:
        return []
    df = (
        tables.spark.read.schema("order_id bigint")
        .option("recursiveFileLookup", "true")
        .parquet(*folders)
    )
    order_paths = df.selectExpr(
        "order_id", "regexp_replace(_metadata.file_path, '[^/]*$', '') AS place"
    ).distinct()
    matched_paths = (
        semi_join(order_paths, tables.read(ERASED_ORDERS_TABLE), ORDER_LOG.keys)
        .select("place")
        .distinct()
        .collect()
    )
    path_segments = {
        segment for (path,) in matched_paths for segment in path.split("/")
    }
    return [folder for folder in folders if folder.rpartition("/")[2] in path_segments]


def _reload_stage(tables: Transaction, new_changes: DataFrame) -> int:
    tables.truncate(STAGE_TABLE, discard=True)
    return tables.append(
        STAGE_TABLE,
        cdc.add_fingerprint(new_changes.select(*ORDER_LOG.columns), ORDER_LOG),
    )


def _record_rules(tables: Transaction, rules: ValidityRules) -> None:
    stored_rules = tables.mark(_RULES_MARK)
    if tables.has(HISTORY_TABLE) and stored_rules not in (None, rules):
        raise ValueError(
            f"The history follows the {stored_rules} rules and cannot take a {rules} load"
        )
    tables.set_mark(_RULES_MARK, ValidityRules(rules))


def _load_number() -> Column:
    """Return the zero-based index of the first of the queries' three loads to include each change."""
    return sum(
        (F.col(ORDER_LOG.captured) >= timestamp_literal(cutoff)).cast("int")
        for cutoff in LOAD_CUTOFFS
    )


def _load_in_three_runs(
    spark: SparkSession, data_dir: str, rules: ValidityRules
) -> DataFrame:
    changes = read_log(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for cutoff in LOAD_CUTOFFS:
        load_history(warehouse, filter_captured_before(changes, cutoff), rules)
    load_history(warehouse, changes, rules)
    return format_versions(warehouse.read(HISTORY_TABLE))


def order_history_gapless_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after three incremental gapless loads: one open version per order and no gaps."""
    return _load_in_three_runs(spark, data_dir, ValidityRules.GAPLESS)


def order_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after three incremental literal loads, which may leave several versions open."""
    return _load_in_three_runs(spark, data_dir, ValidityRules.LITERAL)


def order_change_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table after staging the full log against the history from an earlier load."""
    changes = read_log(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_history(
        warehouse,
        filter_captured_before(changes, LOAD_CUTOFFS[-1]),
        ValidityRules.LITERAL,
    )
    stage_changes(warehouse, changes)
    return format_versions(warehouse.read(STAGE_TABLE))


def order_history_schedule_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history from replaying the full log as one literal load every ten minutes."""
    warehouse = Warehouse.scratch(spark)
    backfill_history(warehouse, read_log(spark, data_dir))
    return format_versions(warehouse.read(HISTORY_TABLE))


def order_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count gaps and open, overlapping and invalid versions per order after three literal loads."""
    history = scd2.replay_literal(read_log(spark, data_dir), ORDER_LOG, _load_number())
    return scd2.audit_versions(history, ORDER_LOG.keys)


def order_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions whose periods change when the history from three literal loads is made gapless."""
    warehouse = Warehouse.scratch(spark)
    backfill_history(warehouse, read_log(spark, data_dir), _load_number())
    repair_history(warehouse)
    return format_versions(warehouse.read(CORRECTIONS_TABLE))


def order_history_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after erasing the orders with a delete request and reloading the full log."""
    changes = read_log(spark, data_dir).where("order_id IS NOT NULL")
    warehouse = Warehouse.scratch(spark)
    load_history(warehouse, changes)
    erase_orders(
        warehouse, read_table(spark, data_dir, REQUESTS).where("action_cd = 'delete'")
    )
    load_history(warehouse, changes)
    return format_versions(
        warehouse.read(HISTORY_TABLE).select(*ORDER_LOG.columns, VALID_FROM, VALID_TO)
    )
