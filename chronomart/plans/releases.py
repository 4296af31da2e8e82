"""Versioned releases of the order history, calendar and phone mart, for consumers that do not use this library.

    <root>/releases/000002/release.json

This manifest lists each table's plain Parquet `folders` and its control `totals`. It is published atomically,
and both the manifest and the folders are immutable, so a reader of the highest release number sees a
consistent snapshot regardless of concurrent jobs.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.operators.calendar import build_date_dimension
from chronomart.operators.scd2 import OPEN_END, VALID_TO
from chronomart.plans.customers.mart import MART, PhoneMart
from chronomart.plans.customers.model import CUSTOMER_KEY, LOAD_DATE, RankingConfig
from chronomart.plans.orders.history import HISTORY_TABLE, LOAD_CUTOFFS, load_history
from chronomart.plans.orders.model import filter_captured_before, read_log
from chronomart.plans.orders.reports import CALENDAR_TABLE
from chronomart.sources.commits import WarehouseBusy
from chronomart.sources.tables import CONTACTS, read_table
from chronomart.sources.warehouse import Warehouse

# Published name -> (warehouse table, key column, named predicates to count for the control totals).
PUBLISHED_TABLES = {
    "order_history": (
        HISTORY_TABLE,
        "order_id",
        {
            "open": f"{VALID_TO} = TIMESTAMP_NTZ '{OPEN_END}'",
            "deleted": "deleted_flg = '1'",
        },
    ),
    "calendar": (CALENDAR_TABLE, "date_key", {}),
    "phone_mart": (
        MART,
        CUSTOMER_KEY,
        {
            "notification": "notification_flg",
            "atm": "atm_flg",
            "shared_main": "main_phone_flg AND duplication_flg",
        },
    ),
}


def publish_release(
    warehouse: Warehouse, changes: DataFrame, mart: PhoneMart, contacts: DataFrame
) -> dict:
    """Load the gapless history, rebuild the standard calendar and the mart, then publish and return the manifest.

    Control totals are computed directly from the listed folders, so they match what a consumer would read.
    """
    with warehouse.exclusive():
        load_history(warehouse, changes)
        warehouse.publish(CALENDAR_TABLE, build_date_dimension(warehouse.spark))
        mart.rebuild(warehouse, contacts)

        snapshot, tables = warehouse.snapshot(), {}
        for name, (table, key, conditions) in PUBLISHED_TABLES.items():
            folders = snapshot.folders(table)
            tables[name] = {
                "folders": folders,
                "totals": _compute_control_totals(
                    warehouse.spark, folders, key, conditions
                ),
            }
        manifest = {
            "release_no": read_latest_release(warehouse)["release_no"] + 1,
            "tables": tables,
        }
        if not warehouse.files.publish_text(
            _path(warehouse, manifest["release_no"]), json.dumps(manifest, indent=2)
        ):
            raise WarehouseBusy(
                f"Another job published release {manifest['release_no']} first; run again"
            )
    return manifest


def read_latest_release(warehouse: Warehouse) -> dict:
    """Return the latest release manifest, or an empty manifest numbered 0 if there are no releases."""
    release_numbers = [
        int(name)
        for name in warehouse.files.names_in(f"{warehouse.root}/releases")
        if name.isdigit()
    ]
    if not release_numbers:
        return {"release_no": 0, "tables": {}}
    return json.loads(warehouse.files.read_text(_path(warehouse, max(release_numbers))))


def _path(warehouse: Warehouse, release_no: int) -> str:
    return f"{warehouse.root}/releases/{release_no:06d}/release.json"


def _compute_control_totals(
    spark: SparkSession, folders: list[str], key: str, conditions: Mapping[str, str]
) -> dict[str, int]:
    measures = {"rows": "count(*)", "keys": f"count(DISTINCT {key})"}
    measures |= {
        name: f"count_if({condition})" for name, condition in conditions.items()
    }
    if not folders:
        return dict.fromkeys(measures, 0)
    return dict(
        zip(
            measures,
            spark.read.parquet(*folders).selectExpr(*measures.values()).first(),
        )
    )


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two releases and return their control totals.

    The first uses the change log up to a cutoff. The second uses the full log and case-sensitive ranking patterns.
    """
    changes = read_log(spark, data_dir)
    contacts = read_table(spark, data_dir, CONTACTS)
    mart = PhoneMart.from_folder(spark, data_dir, LOAD_DATE)
    warehouse = Warehouse.scratch(spark)
    publish_release(
        warehouse, filter_captured_before(changes, LOAD_CUTOFFS[-1]), mart, contacts
    )
    publish_release(
        warehouse,
        changes,
        replace(mart, ranking=RankingConfig(case_sensitive_patterns=True)),
        contacts,
    )

    manifest_schema = (
        "release_no int, tables map<string, struct<totals: map<string, bigint>>>"
    )
    return (
        spark.read.json(
            [_path(warehouse, release_no) for release_no in (1, 2)],
            manifest_schema,
            multiLine=True,
        )
        .select("release_no", F.explode("tables").alias("table_nm", "published"))
        .select(
            "release_no",
            "table_nm",
            F.explode("published.totals").alias("measure_nm", "total"),
        )
    )
