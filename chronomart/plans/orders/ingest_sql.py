"""DuckDB reference SQL for the queries in `ingest`."""

from chronomart.plans.orders.history_sql import build_gapless_history_sql
from chronomart.plans.orders.model_sql import LOG_COLUMNS

CHANGE_EXPORT_INGEST_SQL = r"""
WITH split AS (
    SELECT line_id, file_nm, [nullif(field, '\N') FOR field IN string_split(line_txt, chr(9))] AS f
    FROM order_change_export),
judged AS (
    SELECT *,
           CASE WHEN f IS NULL OR len(f) <> 6 THEN 'field_count'
                WHEN f[1] IS NOT NULL
                     AND (NOT regexp_full_match(f[1], '-?\d+') OR try_cast(f[1] AS BIGINT) IS NULL) THEN 'bad_id'
                WHEN list_bool_or([
                    NOT regexp_full_match(t, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
                    OR t[1:4] = '0000' OR t[12:13] > '23' OR try_cast(t AS TIMESTAMP) IS NULL
                    FOR t IN [f[3], f[4], f[6]] IF t IS NOT NULL]) THEN 'bad_time'
                WHEN f[5] IS NULL OR f[6] IS NULL THEN 'missing_required'
                WHEN f[5] NOT IN ('I', 'U', 'D') THEN 'bad_operation' END AS reject_reason,
           if(reject_reason IS NULL, f, NULL) AS good
    FROM split)
SELECT line_id, file_nm, reject_reason, good[1]::BIGINT AS order_id, good[2] AS status_nm,
       good[3]::TIMESTAMP AS create_dttm, good[4]::TIMESTAMP AS update_dttm, good[5] AS operation_cd,
       good[6]::TIMESTAMP AS updated_dttm
FROM judged
"""

EXPORT_HISTORY_LOAD_SQL = build_gapless_history_sql(
    f"(SELECT {LOG_COLUMNS} FROM ({CHANGE_EXPORT_INGEST_SQL}) WHERE reject_reason IS NULL)"
)

ORDER_DATABASE_EXTRACT_SQL = "SELECT * FROM order_data"
