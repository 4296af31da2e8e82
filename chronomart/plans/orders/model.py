"""The order data model: change log schema, statuses, and reference timestamps used by the queries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.functions.codes import allowed_code_or_default
from chronomart.functions.times import timestamp_literal
from chronomart.operators.cdc import ChangeLog
from chronomart.sources.tables import CHANGES, read_table

ORDER_LOG = ChangeLog(
    keys=("order_id",),
    values=("status_nm", "create_dttm", "update_dttm"),
    modified="update_dttm",
    operation="operation_cd",
    captured="updated_dttm",
)

# Order ids can be reused, so an order lifecycle is keyed by id and creation time.
LIFECYCLE_KEY = ("order_id", "create_dttm")

# Order statuses: the initial status, those an update can set by numeric code, and the terminal statuses.
INITIAL_STATUS = "created"
STATUS_BY_NUMBER = {
    1: "formed",
    2: "sent",
    3: "delivered",
    4: "cancellation",
    5: "delay",
}
FINAL_STATUSES = ("delivered", "cancellation")

STATUSES = (INITIAL_STATUS, *STATUS_BY_NUMBER.values())
UNFINISHED_STATUSES = tuple(
    status for status in STATUSES if status not in FINAL_STATUSES
)
OTHER, DELETED = "other", "deleted"

RUN_INTERVAL = timedelta(minutes=10)
# An unfinished order that goes this long without a change counts as stalled.
STALL_THRESHOLD = timedelta(days=14)

# When the two extracts of the order table were taken, and when the queued requests are applied.
INITIAL_EXTRACT_TIME = datetime(2022, 11, 1)
EXTRACT_TIME = datetime(2023, 4, 1)
STEP_TIMES = {
    "create": datetime(2023, 4, 1, 0, 10),
    "update": datetime(2023, 4, 1, 0, 11),
    "delete": datetime(2023, 4, 1, 0, 12),
}


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change log of the order table."""
    return read_table(spark, data_dir, CHANGES)


def filter_captured_before(changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the changes captured strictly before `cutoff`."""
    return changes.where(F.col(ORDER_LOG.captured) < timestamp_literal(cutoff))


def order_state() -> Column:
    """Return the order's state after a change: a known status, 'other' or 'deleted'."""
    return F.when(F.expr(ORDER_LOG.is_delete), DELETED).otherwise(
        allowed_code_or_default("status_nm", STATUSES, OTHER)
    )
