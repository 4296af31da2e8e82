"""DuckDB reference SQL for the queries in `phones`."""

from chronomart.plans.customers.model_sql import (
    IS_CURRENT,
    IS_PHONE,
    CUSTOMER_CONTACTS,
    individuals,
    build_ranks_sql,
)

RANKED_PHONES = f"(SELECT *, {build_ranks_sql()} AS ranks, lower(contact_type_cd) AS kind FROM {CUSTOMER_CONTACTS} WHERE {IS_PHONE})"

CURRENT_MAIN_PHONE_SQL = f"""
SELECT mdm_customer_rk, contact_desc AS phone_num, kind AS phone_type_cd
FROM {RANKED_PHONES} WHERE {IS_CURRENT} AND mdm_customer_rk IN {individuals()}
QUALIFY row_number() OVER (PARTITION BY mdm_customer_rk ORDER BY ranks, contact_desc) = 1
"""

MAIN_PHONE_TIMELINE_SQL = f"""
WITH phones AS (FROM {RANKED_PHONES} WHERE effective_from_date <= effective_to_date),
stretches AS (
    SELECT customer, day, lead(day) OVER in_order - 1 AS last_day, row_number() OVER in_order AS n
    FROM (SELECT DISTINCT mdm_customer_rk AS customer, unnest([effective_from_date, effective_to_date + 1]) AS day
          FROM phones)
    WINDOW in_order AS (PARTITION BY customer ORDER BY day)),
merits AS MATERIALIZED (SELECT *, row_number() OVER (ORDER BY ranks, contact_desc) AS merit FROM phones),
winners AS (
    SELECT customer, day, last_day, n, min(merit) AS merit
    FROM stretches
    JOIN merits ON mdm_customer_rk = customer AND day >= effective_from_date AND day <= effective_to_date
    GROUP BY ALL),
islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY customer, contact_desc ORDER BY n) AS island
    FROM winners JOIN merits USING (merit))
SELECT mdm_customer_rk, min(day) AS from_date, max(last_day) AS to_date, contact_desc AS phone_num
FROM islands GROUP BY mdm_customer_rk, contact_desc, island
"""

MAIN_PHONE_DECIDING_RULE_SQL = f"""
WITH ballots AS (SELECT mdm_customer_rk, list_sort(list({build_ranks_sql()})) AS b FROM {CUSTOMER_CONTACTS} GROUP BY ALL)
SELECT mdm_customer_rk, len(b) AS candidate_count,
       CASE WHEN len(b) = 1 THEN 'only' WHEN b[1][1] <> b[2][1] THEN 'trust' WHEN b[1][2] <> b[2][2] THEN 'quality'
            WHEN b[1][3] <> b[2][3] THEN 'source' WHEN b[1][4] <> b[2][4] THEN 'type'
            WHEN b[1][5] <> b[2][5] THEN 'start' ELSE 'tie' END AS rule_cd
FROM ballots
"""

CUSTOMER_PHONE_PROFILE_SQL = f"""
WITH best AS (
    SELECT *, first(contact_desc) OVER (PARTITION BY mdm_customer_rk, kind ORDER BY ranks, contact_desc) AS number
    FROM {RANKED_PHONES} WHERE {IS_CURRENT})
SELECT mdm_customer_rk, max(number) FILTER (kind = 'notificphone') AS notification_num,
       max(number) FILTER (kind = 'atmphone') AS atm_num,
       max(number) FILTER (kind = 'mobilepersonalphone') AS mobile_num,
       max(number) FILTER (kind = 'mobileworknumber') AS work_num,
       max(number) FILTER (kind = 'homephone') AS home_num, count(DISTINCT contact_desc) AS number_count
FROM best GROUP BY mdm_customer_rk
"""

INDIVIDUALS_WITHOUT_PHONE_SQL = f"""
SELECT DISTINCT mdm_customer_rk,
       CASE WHEN mdm_customer_rk IN (SELECT mdm_customer_rk FROM {RANKED_PHONES}) THEN 'none_valid'
            WHEN mdm_customer_rk IN (SELECT mdm_customer_rk FROM {CUSTOMER_CONTACTS}) THEN 'no_phone'
            ELSE 'no_contact' END AS reason_cd
FROM {individuals()} ANTI JOIN (FROM {RANKED_PHONES} WHERE {IS_CURRENT}) USING (mdm_customer_rk)
"""
