"""DuckDB SQL equivalents of the queries in `cycle`."""

from chronomart.plans.orders import edits_sql
from chronomart.plans.orders.history_sql import (
    VERSION_COLUMNS,
    build_literal_load_ctes,
    log_before_sql,
)
from chronomart.plans.orders.model_sql import CHANGES_CTES, ORDER_STATE

ORDER_WAREHOUSE_CYCLE_SQL = f"""
WITH working_log AS (FROM order_data_changes UNION ALL FROM ({edits_sql.ORDER_CHANGE_CAPTURE_SQL})),
{build_literal_load_ctes([log_before_sql("2023-04-01"), "working_log"])}
SELECT {VERSION_COLUMNS} FROM literal
"""

ORDER_REPORT_SQL = f"""
WITH {CHANGES_CTES},
latest AS (
    SELECT *, (SELECT max(updated_dttm) FROM order_data_changes) AS report_dttm, {ORDER_STATE} AS state
    FROM changes WHERE next_start IS NULL)
SELECT report_dttm, state, count(*) AS order_count,
       count(*) FILTER (updated_dttm > report_dttm - INTERVAL 1 DAY) AS changed_last_day_count,
       count(*) FILTER (state IN ('created', 'formed', 'sent', 'delay')
                        AND start < report_dttm - INTERVAL 14 DAY) AS stalled_count,
       avg(epoch_us(report_dttm) - epoch_us(start)) / 3.6e9 AS mean_hours_unchanged,
       min(create_dttm) AS oldest_create_dttm
FROM latest GROUP BY report_dttm, state
"""
