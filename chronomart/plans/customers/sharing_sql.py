"""DuckDB reference SQL for the queries in `sharing`."""

from chronomart.plans.customers.model_sql import (
    IS_CURRENT,
    CUSTOMER_CONTACTS,
    resolve_customers_sql,
)

HOLDINGS_CTE = f"""holdings AS (
    SELECT DISTINCT mdm_customer_rk, contact_desc, effective_from_date, effective_to_date
    FROM {CUSTOMER_CONTACTS} WHERE contact_desc IS NOT NULL AND effective_from_date <= effective_to_date)"""

CONTACT_DUPLICATE_COUNTS_SQL = f"""
WITH contacts AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {resolve_customers_sql()}),
ends AS (SELECT contact_desc AS value, effective_to_date AS day, count(*) AS n FROM contacts GROUP BY ALL)
SELECT mdm_customer_rk, contact_desc, effective_from_date, effective_to_date,
       nullif(sum(n), 1)::BIGINT AS duplicate_count
FROM contacts LEFT JOIN ends ON value = contact_desc AND day >= effective_from_date AND day <= effective_to_date
GROUP BY row_no, mdm_customer_rk, contact_desc, effective_from_date, effective_to_date
"""

CONTACT_OVERLAP_COUNTS_SQL = f"""
WITH {HOLDINGS_CTE}
SELECT h.*, count(o.mdm_customer_rk) AS overlap_count
FROM holdings h
LEFT JOIN holdings o ON o.contact_desc = h.contact_desc AND o.mdm_customer_rk <> h.mdm_customer_rk
      AND o.effective_from_date <= h.effective_to_date AND h.effective_from_date <= o.effective_to_date
GROUP BY ALL
"""

CONTACT_PERIOD_MERGE_SQL = f"""
WITH {HOLDINGS_CTE},
run_starts AS (
    SELECT DISTINCT mdm_customer_rk AS customer, contact_desc AS value, effective_from_date AS from_date
    FROM holdings h
    WHERE NOT EXISTS (
        FROM holdings o
        WHERE o.mdm_customer_rk = h.mdm_customer_rk AND o.contact_desc = h.contact_desc
          AND o.effective_from_date < h.effective_from_date AND o.effective_to_date + 1 >= h.effective_from_date))
SELECT mdm_customer_rk, contact_desc, from_date, max(effective_to_date) AS to_date, count(*) AS period_count
FROM holdings
ASOF JOIN run_starts ON customer = mdm_customer_rk AND value = contact_desc AND effective_from_date >= from_date
GROUP BY ALL
"""

SHARED_PHONE_NUMBERS_SQL = rf"""
SELECT '+7' || digits[2:] AS phone_num, count(DISTINCT mdm_customer_rk) AS customer_count,
       min(mdm_customer_rk) AS first_customer_rk, count(DISTINCT contact_desc) AS spelling_count
FROM (SELECT *, regexp_replace(contact_desc, '\D', '', 'g') AS digits FROM {CUSTOMER_CONTACTS} WHERE {IS_CURRENT})
WHERE length(digits) = 11 AND digits[1] IN ('7', '8')
GROUP BY phone_num HAVING customer_count >= 2
"""

PHONE_NUMBER_HANDOVERS_SQL = f"""
WITH {HOLDINGS_CTE},
tenures AS (
    SELECT contact_desc, mdm_customer_rk AS customer, min(effective_from_date) AS began,
           max(effective_to_date) AS ended
    FROM holdings GROUP BY ALL),
takeovers AS (
    SELECT *, max(ended) OVER (PARTITION BY contact_desc ORDER BY began, customer
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS released_date
    FROM tenures QUALIFY released_date < began)
SELECT t.contact_desc, t.customer AS to_customer_rk, t.began AS acquired_date,
       min(f.customer) AS from_customer_rk, released_date
FROM takeovers t JOIN tenures f ON f.contact_desc = t.contact_desc AND f.ended = released_date
GROUP BY ALL
"""

CUSTOMER_PHONE_CLUSTERS_SQL = f"""
WITH RECURSIVE held AS (SELECT DISTINCT mdm_customer_rk AS customer, contact_desc FROM {CUSTOMER_CONTACTS}),
personal AS (FROM held QUALIFY count(*) OVER (PARTITION BY contact_desc) <= 10),
neighbours AS MATERIALIZED (
    SELECT DISTINCT a.customer AS here, b.customer AS there FROM personal a JOIN personal b USING (contact_desc)),
reachable(customer, other) AS (
    SELECT customer, customer FROM held
    UNION
    SELECT customer, there FROM reachable JOIN neighbours ON here = other)
SELECT customer AS mdm_customer_rk, min(other) AS cluster_rk, count(*) AS cluster_size FROM reachable GROUP BY ALL
"""
