"""DuckDB SQL for the final output tables of the streaming jobs in `orders`."""

from chronomart.plans.orders import history_sql
from chronomart.plans.orders.model_sql import CHANGES_CTES

STREAM_ORDER_HISTORY_SQL = history_sql.ORDER_HISTORY_GAPLESS_LOAD_SQL

STREAM_CURRENT_ORDERS_SQL = f"""
WITH {CHANGES_CTES}
SELECT order_id, status_nm, create_dttm, update_dttm, updated_dttm
FROM changes WHERE next_start IS NULL AND operation_cd <> 'D'
"""

STREAM_STALL_ALERTS_SQL = f"""
WITH {CHANGES_CTES}
SELECT order_id, start + INTERVAL 14 DAY AS due_dttm, status_nm, next_start AS resolved_dttm
FROM changes
WHERE operation_cd <> 'D' AND status_nm IN ('created', 'formed', 'sent', 'delay')
  AND due_dttm < (SELECT max(updated_dttm) FROM order_data_changes)
  AND (next_start IS NULL OR next_start > due_dttm)
"""
