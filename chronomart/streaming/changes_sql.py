"""DuckDB SQL for the final output tables of the streaming jobs in `changes`."""

from chronomart.plans.orders import ingest_sql
from chronomart.plans.orders.model_sql import LOG_COLUMNS
from chronomart.plans.orders.reports_sql import OPERATION_COUNTS

STREAM_NEW_CHANGES_SQL = "SELECT DISTINCT * FROM order_data_changes"

STREAM_CHANGE_COUNTS_SQL = f"""
SELECT window_start_dttm, count(*) AS change_count, {OPERATION_COUNTS}
FROM (
    SELECT operation_cd,
           time_bucket(INTERVAL 10 MINUTE, updated_dttm) - to_minutes(unnest(range(0, 60, 10))) AS window_start_dttm
    FROM (SELECT DISTINCT * FROM order_data_changes))
GROUP BY window_start_dttm
"""

STREAM_EXPORT_INGEST_SQL = f"""
SELECT DISTINCT {LOG_COLUMNS} FROM ({ingest_sql.CHANGE_EXPORT_INGEST_SQL}) WHERE reject_reason IS NULL
"""
