"""DuckDB reference SQL for the queries in `mart`."""

from chronomart.plans.customers.model_sql import (
    LOAD_DATE,
    PHONE_TYPES,
    SOURCE_CODE,
    individuals,
    build_ranks_sql,
    resolve_customers_sql,
)


def build_mart_sql(
    contacts: str = "counterparty_contact", rank_list: str = build_ranks_sql()
) -> str:
    """Return the phone mart query for the given contacts relation and ranking expression."""
    return f"""
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        ORDER BY {rank_list}, contact_desc NULLS LAST, effective_to_date NULLS LAST,
                 contact_type_cd NULLS LAST, trust_system_flg NULLS LAST) AS merit
    FROM {resolve_customers_sql(contacts)}),
ends AS (SELECT contact_desc AS value, effective_to_date AS day, count(*) AS n FROM numbered GROUP BY ALL),
shared AS (
    SELECT merit FROM numbered
    JOIN ends ON value = contact_desc AND day >= effective_from_date AND day <= effective_to_date
    GROUP BY merit HAVING sum(n) >= 2),
flagged AS (SELECT *, merit IN (FROM shared) AS duplication_flg FROM numbered),
winners AS (
    SELECT mdm_customer_rk, min(merit) AS best, min(merit) FILTER (NOT duplication_flg) AS best_unshared
    FROM flagged GROUP BY ALL)
SELECT mdm_customer_rk, contact_type_cd AS phone_type_cd, effective_from_date AS business_start_dt,
       effective_to_date AS business_end_dt, contact_desc AS phone_num,
       lower(contact_type_cd) = 'notificphone' AS notification_flg,
       starts_with(lower(contact_type_cd), 'atm') AS atm_flg, trust_system_flg, duplication_flg,
       merit = coalesce(best_unshared, best) AS main_dup_flg, merit = best AS main_phone_flg
FROM flagged JOIN winners USING (mdm_customer_rk) JOIN {individuals()} USING (mdm_customer_rk)
"""


PHONE_MART_BUILD_SQL = build_mart_sql()

PHONE_MART_LITERAL_BUILD_SQL = build_mart_sql(
    rank_list=build_ranks_sql(code="", unlisted=0)
)

EARLY_CONTACTS = (
    "(FROM counterparty_contact WHERE effective_from_date < DATE '2023-05-01')"
)

PHONE_MART_INCREMENTAL_REFRESH_SQL = f"""
SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS copies_before, count(*) FILTER (is_new) AS copies_after
FROM (SELECT *, false AS is_new FROM ({build_mart_sql(EARLY_CONTACTS)}) UNION ALL SELECT *, true FROM ({build_mart_sql()}))
GROUP BY ALL HAVING copies_before <> copies_after
"""

PHONE_MART_LOAD_DATE_DELTA_SQL = f"""
SELECT mdm_customer_rk, count(*) FILTER (NOT is_later) AS rows_before, count(*) FILTER (is_later) AS rows_after,
       CASE WHEN rows_before = 0 THEN 'entered' WHEN rows_after = 0 THEN 'left' ELSE 'resized' END AS change_cd
FROM {resolve_customers_sql()}
JOIN (SELECT *, false AS is_later FROM {individuals("DATE '2022-05-05'")}
      UNION ALL SELECT *, true FROM {individuals()}) USING (mdm_customer_rk)
GROUP BY mdm_customer_rk HAVING rows_before <> rows_after
"""

PHONE_MART_ROW_BALANCE_SQL = f"""
SELECT {SOURCE_CODE} AS source_cd, count(DISTINCT contact_no) AS contact_rows,
       count(DISTINCT resolved_no) AS resolved_rows, count(*) - count(i.mdm_customer_rk) AS dropped_rows,
       count(i.mdm_customer_rk) AS mart_rows
FROM (SELECT *, row_number() OVER () AS resolved_no
      FROM {resolve_customers_sql("(SELECT *, row_number() OVER () AS contact_no FROM counterparty_contact)")}) r
LEFT JOIN {individuals()} i ON i.mdm_customer_rk = r.mdm_customer_rk
GROUP BY source_cd
"""

PHONE_MART_RANKING_CHANGES_SQL = f"""
SELECT DISTINCT mdm_customer_rk, l.phone_num AS literal_phone_num, i.phone_num AS intended_phone_num
FROM (FROM ({PHONE_MART_LITERAL_BUILD_SQL}) WHERE main_phone_flg) l
JOIN (FROM ({PHONE_MART_BUILD_SQL}) WHERE main_phone_flg) i USING (mdm_customer_rk)
WHERE l.phone_num IS DISTINCT FROM i.phone_num
"""

PHONE_MART_UNCALLABLE_WINNERS_SQL = f"""
SELECT DISTINCT mdm_customer_rk, phone_num, phone_type_cd,
       CASE WHEN phone_num IS NULL OR list_contains({PHONE_TYPES}, lower(phone_type_cd)) IS NOT TRUE THEN 'not_a_phone'
            WHEN (business_start_dt <= business_end_dt) IS NOT TRUE THEN 'broken_period'
            WHEN business_end_dt < {LOAD_DATE} THEN 'expired'
            WHEN business_start_dt > {LOAD_DATE} THEN 'not_yet_valid' END AS reason_cd
FROM ({PHONE_MART_BUILD_SQL}) WHERE main_phone_flg AND reason_cd IS NOT NULL
"""
