"""DuckDB SQL equivalents of the queries in `edits`."""

NEW_ORDERS = """(
    SELECT (SELECT coalesce(max(order_id), 0) FROM order_data)
               + row_number() OVER (ORDER BY requested_dttm NULLS LAST, request_id) AS order_id,
           'created' AS status_nm, TIMESTAMP '2023-04-01 00:10:00' AS create_dttm,
           TIMESTAMP '2023-04-01 00:10:00' AS update_dttm, request_id
    FROM order_requests WHERE action_cd = 'create')"""

DELETE_REQUESTS = "(FROM order_requests WHERE action_cd = 'delete')"


def apply_updates_sql(orders: str) -> str:
    """Build a subquery that applies the update requests to `orders` and adds a `was_updated` column."""
    return f"""(
        SELECT order_id, if(hit, wanted, status_nm) AS status_nm, create_dttm,
               if(hit, TIMESTAMP '2023-04-01 00:11:00', update_dttm) AS update_dttm, hit AS was_updated
        FROM (
            SELECT o.*, s.wanted,
                   (request_id IS NOT NULL AND status_nm NOT IN ('delivered', 'cancellation')) IS TRUE AS hit
            FROM {orders} o
            LEFT JOIN (FROM order_requests WHERE action_cd = 'update'
                       QUALIFY request_id = max(request_id) OVER (PARTITION BY order_id)) r USING (order_id)
            LEFT JOIN (VALUES (1, 'formed'), (2, 'sent'), (3, 'delivered'), (4, 'cancellation'), (5, 'delay'))
                s(status_no, wanted) USING (status_no)))"""


ORDERS_APPEND_WITH_KEYS_SQL = (
    f"SELECT *, NULL::BIGINT AS request_id FROM order_data UNION ALL FROM {NEW_ORDERS}"
)

ORDERS_GUARDED_UPDATE_SQL = f"SELECT * FROM {apply_updates_sql('order_data')}"

ORDERS_DELETE_KEYS_SQL = (
    f"SELECT * FROM order_data ANTI JOIN {DELETE_REQUESTS} USING (order_id)"
)

ORDER_CHANGE_CAPTURE_SQL = f"""
WITH inserted AS (SELECT * EXCLUDE (request_id) FROM {NEW_ORDERS}),
updated AS {apply_updates_sql("(FROM order_data UNION ALL FROM inserted)")}
SELECT *, 'I' AS operation_cd, TIMESTAMP '2023-04-01 00:10:00' AS updated_dttm FROM inserted
UNION ALL
SELECT * EXCLUDE (was_updated), 'U', TIMESTAMP '2023-04-01 00:11:00' FROM updated WHERE was_updated
UNION ALL
SELECT * EXCLUDE (was_updated), 'D', TIMESTAMP '2023-04-01 00:12:00'
FROM updated SEMI JOIN {DELETE_REQUESTS} USING (order_id)
"""

ORDER_REQUEST_OUTCOMES_SQL = f"""
WITH orders AS ({ORDERS_APPEND_WITH_KEYS_SQL}),
judged AS (
    SELECT *, request_id = max(request_id) OVER (PARTITION BY order_id, action_cd) AS is_last,
           (SELECT count(*) FROM orders o WHERE o.order_id = r.order_id) AS named,
           (SELECT count(*) FROM orders o
            WHERE o.order_id = r.order_id AND status_nm NOT IN ('delivered', 'cancellation')) AS unfinished
    FROM order_requests r)
SELECT request_id, action_cd, order_id,
       CASE WHEN action_cd = 'create' THEN 'applied'
            WHEN action_cd IS NULL OR action_cd NOT IN ('update', 'delete') THEN 'unknown_action'
            WHEN named = 0 THEN 'unknown_order' WHEN NOT is_last THEN 'superseded'
            WHEN action_cd = 'update' AND unfinished = 0 THEN 'refused' ELSE 'applied' END AS outcome_cd,
       if(outcome_cd = 'applied', CASE action_cd WHEN 'create' THEN 1 WHEN 'update' THEN unfinished ELSE named END, 0)
           AS row_count
FROM judged
"""
