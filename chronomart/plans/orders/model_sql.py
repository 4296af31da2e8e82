"""DuckDB SQL fragments shared by the order queries."""

LOG_COLUMNS = (
    "order_id, status_nm, create_dttm, update_dttm, operation_cd, updated_dttm"
)
OPEN_END = "TIMESTAMP '2999-12-31 23:59:59'"
TIME_FORMAT = "'%Y-%m-%d %H:%M:%S.%f'"

ORDER_STATE = """CASE WHEN operation_cd = 'D' THEN 'deleted'
    WHEN status_nm IN ('created', 'formed', 'sent', 'delay', 'delivered', 'cancellation') THEN status_nm
    ELSE 'other' END"""

# `changes` holds the deduplicated changes with a non-null order id; `n` numbers each order's by effective time.
CHANGES_CTES = """
distinct_log AS (
    SELECT DISTINCT *,
           CASE WHEN operation_cd = 'D' OR update_dttm IS NULL THEN updated_dttm ELSE update_dttm END AS start
    FROM order_data_changes),
changes AS (
    SELECT *, row_number() OVER in_order AS n, lead(start) OVER in_order AS next_start
    FROM distinct_log
    WHERE order_id IS NOT NULL
    WINDOW in_order AS (
        PARTITION BY order_id
        ORDER BY start, updated_dttm, operation_cd = 'D', operation_cd,
                 status_nm NULLS FIRST, create_dttm NULLS FIRST, update_dttm NULLS FIRST))"""


def fingerprint(separator: str = "") -> str:
    """Return a SQL expression for the hexadecimal SHA-256 fingerprint of the six log columns."""
    epoch_seconds_template = r"regexp_replace((epoch_us({})::DECIMAL(24, 0) * 0.000001)::VARCHAR, '\.?0+$', '')"
    string_exprs = (
        (
            epoch_seconds_template.format(name)
            if name.endswith("_dttm")
            else f"{name}::VARCHAR"
        )
        for name in LOG_COLUMNS.split(", ")
    )
    fields = ", ".join(f"coalesce({expr}, '#$%^&')" for expr in string_exprs)
    return f"sha256(concat_ws('{separator}', {fields}))"


def deduplicate_extract_sql(extract_table: str) -> str:
    """Return a subquery for the latest row per non-null order id in an extract."""
    return f"""(
        SELECT * FROM {extract_table} WHERE order_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY order_id
            ORDER BY update_dttm DESC NULLS LAST, status_nm DESC NULLS LAST, create_dttm DESC NULLS LAST) = 1)"""
