"""DuckDB reference SQL for the queries in `states`."""

from chronomart.plans.orders.model_sql import CHANGES_CTES, ORDER_STATE

TRANSITIONS_CTES = f"""{CHANGES_CTES},
moves AS (
    SELECT order_id, {ORDER_STATE} AS from_state, lead({ORDER_STATE}) OVER (PARTITION BY order_id ORDER BY n) AS to_state,
           (epoch_us(next_start) - epoch_us(start)) / 1e6 AS seconds
    FROM changes QUALIFY to_state IS NOT NULL)"""

ORDER_STATE_AS_OF_SQL = f"""
WITH {CHANGES_CTES}
SELECT order_id, status_nm, create_dttm, start AS valid_from_dttm, next_start AS next_change_dttm
FROM changes
WHERE operation_cd <> 'D' AND start <= TIMESTAMP '2023-02-15'
  AND (next_start IS NULL OR next_start > TIMESTAMP '2023-02-15')
"""

ORDER_STATE_RESTATEMENTS_SQL = f"""
WITH {CHANGES_CTES},
picks AS (
    SELECT cut, order_id, max(n) AS true_n, max(n) FILTER (updated_dttm <= cut) AS reported_n
    FROM generate_series(TIMESTAMP '2022-12-01', TIMESTAMP '2023-05-01', INTERVAL 1 MONTH) cuts(cut)
    JOIN changes ON start <= cut GROUP BY cut, order_id),
live AS (FROM changes WHERE operation_cd <> 'D')
SELECT cut::DATE AS cut_date, p.order_id, r.n IS NOT NULL AS reported_live,
       r.status_nm AS reported_status_nm, t.status_nm AS true_status_nm
FROM picks p
LEFT JOIN live r ON r.order_id = p.order_id AND r.n = reported_n
LEFT JOIN live t ON t.order_id = p.order_id AND t.n = true_n
WHERE (r.n IS NULL) <> (t.n IS NULL) OR r.status_nm IS DISTINCT FROM t.status_nm
"""

REQUEST_STATUS_LOOKUP_SQL = f"""
WITH {CHANGES_CTES}
SELECT request_id, r.order_id, requested_dttm,
       CASE WHEN n IS NULL THEN 'unknown' WHEN operation_cd = 'D' THEN 'deleted' ELSE 'live' END AS state_cd,
       status_nm, start AS valid_from_dttm
FROM order_requests r
LEFT JOIN changes c ON c.order_id = r.order_id AND start <= requested_dttm
                   AND requested_dttm < coalesce(next_start, TIMESTAMP 'infinity')
"""

ORDER_STATUS_SPELLS_SQL = f"""
WITH {CHANGES_CTES},
islands AS (
    SELECT *, operation_cd = 'D' AS is_deleted,
           n - row_number() OVER (PARTITION BY order_id, status_nm, is_deleted ORDER BY n) AS island
    FROM changes)
SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY min(n)) AS spell_no, status_nm, is_deleted,
       min(start) AS start_dttm, arg_max_null(next_start, n) AS end_dttm, count(*) AS change_count
FROM islands GROUP BY order_id, status_nm, is_deleted, island
"""

ORDER_LIFECYCLE_FACTS_SQL = f"""
WITH {CHANGES_CTES},
lives AS (
    SELECT *, {ORDER_STATE} AS state,
           count(*) FILTER (n = 1 OR operation_cd = 'I') OVER (PARTITION BY order_id ORDER BY n) AS life_no
    FROM changes)
SELECT order_id, life_no, min(start) AS start_dttm,
       min(start) FILTER (state = 'formed') AS formed_dttm, min(start) FILTER (state = 'sent') AS sent_dttm,
       min(start) FILTER (state = 'delivered') AS delivered_dttm,
       min(start) FILTER (state = 'cancellation') AS cancelled_dttm,
       min(start) FILTER (state = 'deleted') AS deleted_dttm,
       count(*) AS change_count, arg_max_null(status_nm, n) AS last_status_nm
FROM lives GROUP BY order_id, life_no
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH {TRANSITIONS_CTES}
SELECT from_state, to_state, count(*) AS move_count, count(DISTINCT order_id) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS share, avg(seconds) AS mean_seconds
FROM moves GROUP BY from_state, to_state
"""
