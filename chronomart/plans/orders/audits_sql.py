"""DuckDB SQL equivalents of the queries in `audits`."""

from chronomart.plans.orders.model_sql import (
    CHANGES_CTES,
    fingerprint,
    deduplicate_extract_sql,
)

CHANGE_SEQUENCE_AUDIT_SQL = f"""
WITH {CHANGES_CTES},
paired AS (
    SELECT c.* EXCLUDE (start, n, next_start), p.status_nm AS previous_status,
           if(p.n IS NULL, EXISTS (FROM order_data_initial i WHERE i.order_id = c.order_id),
              p.operation_cd <> 'D') AS live,
           p.n IS NOT NULL AND (p.status_nm IS DISTINCT FROM c.status_nm
                                OR p.create_dttm IS DISTINCT FROM c.create_dttm
                                OR p.update_dttm IS DISTINCT FROM c.update_dttm) AS differs
    FROM changes c LEFT JOIN changes p ON p.order_id = c.order_id AND p.n = c.n - 1)
SELECT * EXCLUDE (previous_status, live, differs),
       CASE WHEN operation_cd = 'I' AND live THEN 'insert_on_live'
            WHEN operation_cd IN ('U', 'D') AND NOT live THEN 'write_on_missing'
            WHEN operation_cd = 'U' AND previous_status IN ('delivered', 'cancellation') THEN 'update_after_final'
            WHEN operation_cd = 'D' AND differs THEN 'delete_image_differs' END AS fault_cd
FROM paired WHERE fault_cd IS NOT NULL
"""

LATE_CHANGE_REPORT_SQL = f"""
WITH {CHANGES_CTES},
lagged AS (
    SELECT *, epoch_us(updated_dttm) - epoch_us(start) AS lag_micros,
           max(start) OVER (PARTITION BY order_id ORDER BY epoch_us(updated_dttm)
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_earlier_start
    FROM changes)
SELECT updated_dttm::DATE AS capture_date, count(*) AS change_count,
       count(*) FILTER (latest_earlier_start > start) AS out_of_order_count,
       count(*) FILTER (lag_micros > 24 * 3600000000) AS over_day_count,
       count(*) FILTER (lag_micros > 168 * 3600000000) AS over_week_count,
       max(lag_micros) AS max_lag_micros
FROM lagged GROUP BY capture_date
"""

SOURCE_LOG_RECONCILIATION_SQL = f"""
WITH {CHANGES_CTES},
latest AS (
    FROM changes WHERE updated_dttm < TIMESTAMP '2023-04-01' QUALIFY n = max(n) OVER (PARTITION BY order_id)),
replay AS (
    SELECT * FROM {deduplicate_extract_sql("order_data_initial")} ANTI JOIN latest USING (order_id)
    UNION ALL
    SELECT order_id, status_nm, create_dttm, update_dttm FROM latest WHERE operation_cd <> 'D')
SELECT coalesce(r.order_id, s.order_id) AS order_id,
       CASE WHEN s.order_id IS NULL THEN 'only_in_replay' WHEN r.order_id IS NULL THEN 'only_in_source'
            WHEN r.status_nm IS DISTINCT FROM s.status_nm OR r.create_dttm IS DISTINCT FROM s.create_dttm
                 OR r.update_dttm IS DISTINCT FROM s.update_dttm THEN 'different' END AS finding_cd,
       r.status_nm AS replay_status_nm, s.status_nm AS source_status_nm
FROM replay r FULL JOIN {deduplicate_extract_sql("order_data")} s ON s.order_id = r.order_id
WHERE finding_cd IS NOT NULL
"""

ORDER_ID_GAPS_SQL = """
WITH neighbours AS (
    SELECT order_id::HUGEINT AS below, lead(order_id) OVER (ORDER BY order_id)::HUGEINT AS above
    FROM order_data WHERE order_id IS NOT NULL QUALIFY above - below > 1)
SELECT (below + 1)::BIGINT AS gap_start_id, (above - 1)::BIGINT AS gap_end_id,
       try_cast(above - below - 1 AS BIGINT) AS missing_count, count(DISTINCT order_id) AS logged_delete_count
FROM neighbours
LEFT JOIN (FROM order_data_changes WHERE operation_cd = 'D') ON order_id > below AND order_id < above
GROUP BY below, above
"""

FINGERPRINT_COLLISIONS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY hash) AS collision_size
FROM (SELECT DISTINCT *, {fingerprint()} AS hash, {fingerprint("|")} AS separated_hash FROM order_data_changes)
QUALIFY collision_size > 1
"""
