"""DuckDB reference SQL for the queries in `links`."""

from chronomart.plans.customers.model_sql import resolve_customers_sql

CONTACT_MASTER_KEYS_SQL = f"SELECT * FROM {resolve_customers_sql()}"

MASTER_LINK_AUDIT_SQL = """
WITH claims AS (
    SELECT *, EXISTS (FROM counterparty p WHERE p.counterparty_rk = l.uniq_counterparty_rk) AS is_known,
           (SELECT count(*) FROM counterparty_contact c WHERE c.counterparty_rk = l.counterparty_rk) AS contact_count
    FROM counterparty_x_uniq_counterparty l WHERE src_cd = 'MDMP' AND counterparty_rk IS NOT NULL)
SELECT counterparty_rk, count(*) AS link_count, count(DISTINCT uniq_counterparty_rk) AS master_count,
       count(DISTINCT uniq_counterparty_rk) FILTER (NOT is_known) AS unknown_master_count, contact_count,
       contact_count * (count(*) - 1) AS surplus_rows
FROM claims GROUP BY counterparty_rk, contact_count HAVING link_count >= 2
"""

MASTER_KEY_CLOSURE_SQL = """
WITH RECURSIVE pointers AS (
    SELECT counterparty_rk AS node, min(uniq_counterparty_rk) AS target
    FROM counterparty_x_uniq_counterparty WHERE src_cd = 'MDMP' AND counterparty_rk <> uniq_counterparty_rk
    GROUP BY node),
walks(origin, place, passed) AS (
    SELECT node, target, [node] FROM pointers
    UNION ALL
    SELECT origin, target, list_append(passed, place)
    FROM walks JOIN pointers ON node = place WHERE NOT list_contains(passed, place))
SELECT node AS counterparty_rk, place AS root_rk, len(passed) AS hop_count, place IS NULL AS is_looping
FROM pointers LEFT JOIN (FROM walks WHERE place NOT IN (SELECT node FROM pointers)) ON origin = node
"""
