"""DuckDB SQL equivalents of the queries in `feeds`."""

from chronomart.plans.orders import changes_sql
from chronomart.plans.orders.model_sql import (
    OPEN_END,
    TIME_FORMAT,
    deduplicate_extract_sql,
)

ORDER_HISTORY_FROM_SNAPSHOTS_SQL = f"""
SELECT order_id, status_nm, create_dttm, update_dttm, updated_dttm AS valid_from_dttm,
       strftime(lead(updated_dttm, 1, {OPEN_END}) OVER in_order, {TIME_FORMAT}) AS valid_to_dttm,
       if(operation_cd = 'D', '1', '0') AS deleted_flg
FROM (
    FROM ({changes_sql.ORDER_SNAPSHOT_DIFF_SQL})
    UNION ALL
    SELECT *, 'I', TIMESTAMP '2022-11-01' FROM {deduplicate_extract_sql("order_data_initial")})
WINDOW in_order AS (PARTITION BY order_id ORDER BY updated_dttm)
"""

EVENT_STATE_HISTORY_SQL = f"""
SELECT user_id, row_number() OVER in_order AS version_no, event_id, event_type, ts AS valid_from_dttm,
       strftime(lead(ts, 1, {OPEN_END}) OVER in_order, {TIME_FORMAT}) AS valid_to_dttm,
       lead(ts) OVER in_order IS NULL AS is_current
FROM (SELECT DISTINCT user_id, ts, event_id, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, event_id, event_type NULLS FIRST)
"""
