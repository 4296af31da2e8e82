"""DuckDB reference SQL for the queries in `history`."""

from collections.abc import Sequence

from chronomart.plans.orders.model_sql import (
    CHANGES_CTES,
    LOG_COLUMNS,
    OPEN_END,
    TIME_FORMAT,
    fingerprint,
)

VERSION_COLUMNS = f"""{LOG_COLUMNS}, {fingerprint()} AS hash, valid_from AS valid_from_dttm,
    strftime(valid_to, {TIME_FORMAT}) AS valid_to_dttm,
    if(operation_cd = 'D', '1', '0') AS deleted_flg, if(operation_cd = 'D', valid_from, NULL) AS deleted_dttm"""


def build_literal_load_ctes(log_tables: Sequence[str]) -> str:
    """Build CTEs that apply one literal load per log table, in order. The final CTE, `literal`, is the history."""
    ctes = [
        "history_0 AS (SELECT *, update_dttm valid_from, update_dttm valid_to FROM order_data_changes LIMIT 0)"
    ]
    for run, log_table in enumerate(log_tables):
        ctes.append(f"""
stage_{run} AS MATERIALIZED (SELECT * FROM {log_table} EXCEPT SELECT {LOG_COLUMNS} FROM history_{run}),
history_{run + 1} AS MATERIALIZED (
    SELECT h.* REPLACE (
        if(s.order_id IS NOT NULL AND valid_from = max(valid_from) OVER (PARTITION BY h.order_id),
           s.earliest, valid_to) AS valid_to)
    FROM history_{run} h
    LEFT JOIN (SELECT order_id, min(update_dttm) AS earliest FROM stage_{run}
               WHERE operation_cd IN ('U', 'D') GROUP BY order_id) s ON s.order_id = h.order_id
    UNION ALL
    SELECT *, update_dttm, {OPEN_END} FROM stage_{run})""")
    return ", ".join([*ctes, f"literal AS (FROM history_{len(log_tables)})"])


def log_before_sql(cutoff_date: str) -> str:
    """Return a subquery for the changes captured before `cutoff_date`."""
    return f"(FROM order_data_changes WHERE updated_dttm < TIMESTAMP '{cutoff_date}')"


LITERAL = build_literal_load_ctes(
    [log_before_sql("2023-01-01"), log_before_sql("2023-03-01"), "order_data_changes"]
)

GAPLESS = f"""{CHANGES_CTES},
gapless AS (
    SELECT {LOG_COLUMNS}, start AS valid_from, coalesce(next_start, {OPEN_END}) AS valid_to FROM changes
    UNION ALL
    SELECT {LOG_COLUMNS}, start, {OPEN_END} FROM distinct_log WHERE order_id IS NULL)"""


def build_gapless_history_sql(log_table: str) -> str:
    """Build the gapless history query for a change log table or subquery."""
    return f"WITH {GAPLESS.replace('order_data_changes', log_table)} SELECT {VERSION_COLUMNS} FROM gapless"


ORDER_HISTORY_LOAD_SQL = f"WITH {LITERAL} SELECT {VERSION_COLUMNS} FROM literal"

ORDER_HISTORY_GAPLESS_LOAD_SQL = build_gapless_history_sql("order_data_changes")

ORDER_CHANGE_STAGING_SQL = f"""
SELECT DISTINCT *, {fingerprint()} AS hash FROM order_data_changes WHERE updated_dttm >= TIMESTAMP '2023-03-01'
"""

ORDER_HISTORY_SCHEDULE_REPLAY_SQL = f"""
WITH versions AS (SELECT DISTINCT *, time_bucket(INTERVAL 10 MINUTE, updated_dttm) AS slot FROM order_data_changes),
seen AS (
    SELECT *, max(update_dttm) OVER (
        PARTITION BY order_id ORDER BY slot
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 10 MINUTE PRECEDING) AS latest_stored
    FROM versions),
closings AS (
    SELECT order_id AS closed_id, latest_stored, slot AS closing_slot, min(update_dttm) AS closed_at
    FROM seen WHERE operation_cd IN ('U', 'D') GROUP BY ALL),
history AS (
    SELECT *, update_dttm AS valid_from, if(closed_id IS NULL, {OPEN_END}, closed_at) AS valid_to
    FROM versions LEFT JOIN closings ON closed_id = order_id AND latest_stored = update_dttm AND closing_slot > slot
    QUALIFY row_number() OVER (PARTITION BY {LOG_COLUMNS} ORDER BY closing_slot DESC) = 1)
SELECT {VERSION_COLUMNS} FROM history
"""

ORDER_HISTORY_AUDIT_SQL = f"""
WITH {LITERAL},
versions AS (
    SELECT *, valid_from IS NOT NULL AND valid_to IS NOT NULL AS bounded,
           lead(valid_from) OVER (PARTITION BY order_id, bounded ORDER BY valid_from, valid_to) AS next_start
    FROM literal WHERE order_id IS NOT NULL)
SELECT order_id, count(*) AS version_count,
       count(*) FILTER (valid_to = {OPEN_END}) AS open_count,
       count(*) FILTER (NOT bounded) AS null_bound_count,
       count(*) FILTER (valid_to = valid_from) AS zero_length_count,
       count(*) FILTER (valid_to < valid_from) AS reversed_count,
       count(*) FILTER (bounded AND valid_to > next_start) AS overlap_count,
       count(*) FILTER (bounded AND valid_to < next_start) AS gap_count,
       open_count = 1 AND greatest(null_bound_count, reversed_count, overlap_count, gap_count) = 0 AS is_sound
FROM versions GROUP BY order_id
"""

ORDER_HISTORY_REPAIR_SQL = f"""
WITH {LITERAL}, {GAPLESS},
both_histories AS (SELECT *, true AS is_old FROM literal UNION ALL SELECT *, false FROM gapless)
SELECT {LOG_COLUMNS},
       max(valid_from) FILTER (is_old) AS old_valid_from_dttm,
       strftime(max(valid_to) FILTER (is_old), {TIME_FORMAT}) AS old_valid_to_dttm,
       max(valid_from) FILTER (NOT is_old) AS new_valid_from_dttm,
       strftime(max(valid_to) FILTER (NOT is_old), {TIME_FORMAT}) AS new_valid_to_dttm
FROM both_histories GROUP BY {LOG_COLUMNS}
HAVING old_valid_from_dttm IS DISTINCT FROM new_valid_from_dttm
    OR old_valid_to_dttm IS DISTINCT FROM new_valid_to_dttm
"""

ORDER_HISTORY_ERASURE_SQL = f"""
WITH {CHANGES_CTES}
SELECT {LOG_COLUMNS}, start AS valid_from_dttm,
       strftime(coalesce(next_start, {OPEN_END}), {TIME_FORMAT}) AS valid_to_dttm
FROM changes ANTI JOIN (FROM order_requests WHERE action_cd = 'delete') USING (order_id)
"""
