"""DuckDB reference SQL for the query in `releases`."""

from chronomart.plans.customers.mart_sql import build_mart_sql
from chronomart.plans.customers.model_sql import build_ranks_sql
from chronomart.plans.orders.history_sql import (
    build_gapless_history_sql,
    log_before_sql,
)

CALENDAR_DAYS = "DATE '2100-12-31' - DATE '2000-01-01' + 1"


def build_control_totals_sql(
    release_no: int,
    log_sql: str,
    mart_sql: str,
    notification_filter: str,
    atm_filter: str,
) -> str:
    """Build the control totals query for one release, given the predicates for the mart's notification and ATM flags."""
    totals_by_table = {
        "order_history": f"""count(*) AS "rows", count(DISTINCT order_id) AS "keys",
            count(*) FILTER (valid_to_dttm = '2999-12-31 23:59:59.000000') AS "open",
            count(*) FILTER (operation_cd = 'D') AS deleted FROM ({build_gapless_history_sql(log_sql)})""",
        "calendar": f'{CALENDAR_DAYS} AS "rows", {CALENDAR_DAYS} AS "keys"',
        "phone_mart": f"""count(*) AS "rows", count(DISTINCT mdm_customer_rk) AS "keys",
            count(*) FILTER ({notification_filter}) AS notification, count(*) FILTER ({atm_filter}) AS atm,
            count(*) FILTER (main_phone_flg AND duplication_flg) AS shared_main FROM ({mart_sql})""",
    }
    return " UNION ALL ".join(
        f"""SELECT {release_no} AS release_no, '{name}' AS table_nm, measure_nm, total
            FROM (UNPIVOT (SELECT {totals}) ON COLUMNS(*) INTO NAME measure_nm VALUE total)"""
        for name, totals in totals_by_table.items()
    )


WAREHOUSE_PUBLISH_SQL = " UNION ALL ".join(
    [
        build_control_totals_sql(
            1,
            log_before_sql("2023-03-01"),
            build_mart_sql(),
            "notification_flg",
            "atm_flg",
        ),
        build_control_totals_sql(
            2,
            "order_data_changes",
            build_mart_sql(rank_list=build_ranks_sql(quality="")),
            "phone_type_cd = 'NotificPhone'",
            "starts_with(phone_type_cd, 'ATM')",
        ),
    ]
)
