"""DuckDB reference SQL for the queries in `amendments`."""

from chronomart.plans.orders.model_sql import (
    CHANGES_CTES,
    LOG_COLUMNS,
    OPEN_END,
    TIME_FORMAT,
    deduplicate_extract_sql,
)

VERSION_WINDOW_SPEC = """PARTITION BY order_id
    ORDER BY start, NOT is_correction, updated_dttm, operation_cd = 'D', operation_cd,
             status_nm NULLS FIRST, create_dttm NULLS FIRST, update_dttm NULLS FIRST"""

LOGGED_CHANGES_CTES = (
    f"{CHANGES_CTES}, logged AS (SELECT *, false AS is_correction FROM distinct_log)"
)


def reconcile_versions_sql(versions: str, extract: str, extract_date: str) -> str:
    """Return SQL that unions `versions` with the corrections needed to match an extract taken on `extract_date`."""
    value_columns = ("status_nm", "create_dttm", "update_dttm")
    return f"""(
    WITH live AS (
        FROM {versions} WHERE order_id IS NOT NULL AND start < TIMESTAMP '{extract_date}'
        QUALIFY lead(start) OVER ({VERSION_WINDOW_SPEC}) IS NULL AND operation_cd <> 'D')
    FROM {versions}
    UNION ALL
    SELECT coalesce(e.order_id, l.order_id), {", ".join(f"if(e.order_id IS NULL, l.{name}, e.{name})" for name in value_columns)},
           CASE WHEN l.order_id IS NULL THEN 'I' WHEN e.order_id IS NULL THEN 'D' ELSE 'U' END,
           TIMESTAMP '{extract_date}', TIMESTAMP '{extract_date}', true
    FROM live l FULL JOIN {deduplicate_extract_sql(extract)} e ON e.order_id = l.order_id
    WHERE {" OR ".join(f"l.{name} IS DISTINCT FROM e.{name}" for name in ("order_id", *value_columns))})"""


ORDER_HISTORY_RESYNC_SQL = f"""
WITH {LOGGED_CHANGES_CTES},
seeded AS {reconcile_versions_sql("logged", "order_data_initial", "2022-11-01")},
corrected AS {reconcile_versions_sql("seeded", "order_data", "2023-04-01")}
SELECT {LOG_COLUMNS}, start AS valid_from_dttm,
       strftime(if(order_id IS NULL, {OPEN_END}, lead(start, 1, {OPEN_END}) OVER ({VERSION_WINDOW_SPEC})), {TIME_FORMAT})
           AS valid_to_dttm,
       is_correction
FROM corrected
"""

ORDER_HISTORY_ROLLBACK_SQL = f"""
WITH {LOGGED_CHANGES_CTES},
judged AS (
    SELECT *, updated_dttm >= TIMESTAMP '2023-03-01' AND updated_dttm < TIMESTAMP '2023-03-08' AS goes FROM logged),
ends AS (
    SELECT *, if(order_id IS NULL, NULL, lead(start) OVER ({VERSION_WINDOW_SPEC})) AS old_next,
           if(order_id IS NULL, NULL, lead(if(goes, NULL, start) IGNORE NULLS) OVER ({VERSION_WINDOW_SPEC})) AS new_next
    FROM judged)
SELECT {LOG_COLUMNS}, start AS valid_from_dttm,
       CASE WHEN goes THEN 'withdrawn' WHEN new_next IS NULL THEN 'reopened' ELSE 'extended' END AS effect_cd,
       strftime(coalesce(old_next, {OPEN_END}), {TIME_FORMAT}) AS old_valid_to_dttm,
       if(goes, NULL, strftime(coalesce(new_next, {OPEN_END}), {TIME_FORMAT})) AS new_valid_to_dttm
FROM ends
WHERE old_valid_to_dttm IS DISTINCT FROM new_valid_to_dttm
"""
