"""DuckDB SQL equivalents of the queries in `changes`."""

from chronomart.plans.orders.model_sql import CHANGES_CTES, deduplicate_extract_sql

ORDER_SNAPSHOT_DIFF_SQL = f"""
WITH earlier AS {deduplicate_extract_sql("order_data_initial")}, later AS {deduplicate_extract_sql("order_data")}
SELECT *, TIMESTAMP '2023-04-01' AS updated_dttm
FROM (
    SELECT *, if(order_id IN (SELECT order_id FROM earlier), 'U', 'I') AS operation_cd
    FROM (FROM later EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'D' FROM earlier ANTI JOIN later USING (order_id))
"""

ORDER_CHANGES_APPLY_SQL = f"""
WITH {CHANGES_CTES}
SELECT * FROM order_data_initial ANTI JOIN changes USING (order_id)
UNION ALL
SELECT order_id, status_nm, create_dttm, update_dttm FROM changes WHERE next_start IS NULL AND operation_cd <> 'D'
"""

ORDERS_UPDATE_FROM_CHANGES_SQL = """
SELECT o.order_id, if(c.order_id IS NULL, o.status_nm, c.status_nm) AS status_nm, o.create_dttm,
       coalesce(c.update_dttm, o.update_dttm) AS update_dttm, c.order_id IS NOT NULL AS was_updated
FROM (SELECT *, row_number() OVER () AS row_no FROM order_data) o
LEFT JOIN (FROM order_data_changes WHERE operation_cd = 'U') c
       ON c.order_id = o.order_id AND c.create_dttm = o.create_dttm AND c.update_dttm > o.update_dttm
QUALIFY row_number() OVER (
    PARTITION BY row_no ORDER BY c.update_dttm DESC, c.updated_dttm DESC, c.status_nm DESC NULLS LAST) = 1
"""

DAILY_NET_CHANGES_SQL = f"""
WITH {CHANGES_CTES},
days AS (
    SELECT order_id, updated_dttm::DATE AS capture_date, arg_min(operation_cd, n) AS first_operation,
           max(n) AS n, count(*) AS change_count
    FROM changes GROUP BY order_id, capture_date)
SELECT order_id, capture_date,
       CASE WHEN operation_cd = 'D' THEN 'D' WHEN first_operation = 'I' THEN 'I' ELSE 'U' END AS net_operation_cd,
       status_nm, create_dttm, update_dttm, change_count
FROM days JOIN changes USING (order_id, n)
WHERE first_operation <> 'I' OR operation_cd <> 'D'
"""

ORDER_AUDIT_TRAIL_SQL = """
SELECT * FROM order_data_changes
WHERE order_id IN (SELECT order_id FROM order_requests WHERE action_cd IN ('update', 'delete'))
"""

ORDER_LATEST_CHANGES_SQL = """
SELECT * FROM order_data_changes WHERE order_id IS NOT NULL
QUALIFY update_dttm = max(update_dttm) OVER (PARTITION BY order_id)
"""
