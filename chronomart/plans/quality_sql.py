"""DuckDB reference SQL for the query in `quality`."""


def build_key_check_sql(table: str, *key_columns: str) -> str:
    """Build a query that summarizes a table's primary key violations in one row."""
    key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in key_columns)
    return f"""
SELECT '{table}' AS table_nm, count(*) AS row_count, count(*) FILTER (NOT filled) AS null_key_rows,
       count(*) FILTER (filled AND copy_no = 2) AS repeated_keys,
       count(*) FILTER (filled AND copies > 1) AS repeated_key_rows,
       null_key_rows + repeated_keys = 0 AS is_valid
FROM (SELECT {key_not_null} AS filled, count(*) OVER same_key AS copies, row_number() OVER same_key AS copy_no
      FROM {table} WINDOW same_key AS (PARTITION BY {", ".join(key_columns)}))
"""


CONSTRAINT_VIOLATIONS_SQL = "UNION ALL".join(
    [
        build_key_check_sql("order_data", "order_id"),
        build_key_check_sql(
            "order_data_changes", "order_id", "operation_cd", "updated_dttm"
        ),
        build_key_check_sql("counterparty", "counterparty_rk", "effective_from_date"),
        build_key_check_sql(
            "dict_counterparty_type_cd", "counterparty_type_cd", "effective_from_date"
        ),
        build_key_check_sql(
            "counterparty_x_uniq_counterparty", "counterparty_rk", "src_cd"
        ),
        build_key_check_sql(
            "counterparty_contact",
            "counterparty_rk",
            "contact_type_cd",
            "contact_desc",
            "effective_from_date",
        ),
    ]
)
