"""DuckDB reference SQL for the queries in `parties`."""

from chronomart.plans.customers.model_sql import (
    INDIVIDUAL_PERIODS,
    LOAD_DATE,
    TYPED_PARTIES,
)

ACTIVE_INDIVIDUALS_BUILD_SQL = f"""
SELECT * EXCLUDE (from_date, to_date) FROM {INDIVIDUAL_PERIODS} WHERE {LOAD_DATE} BETWEEN from_date AND to_date
"""

COUNTERPARTY_TYPE_TIMELINE_SQL = f"""
SELECT counterparty_rk, src_cd, counterparty_type_cd, counterparty_type_desc, from_date, to_date
FROM {TYPED_PARTIES}
"""

INDIVIDUALS_MONTH_END_COUNTS_SQL = f"""
WITH months AS (SELECT n, last_day(DATE '2011-12-01' + to_months(n::INT)) AS month_end_date FROM range(139) t(n)),
members AS (
    SELECT DISTINCT n, counterparty_rk
    FROM months JOIN {INDIVIDUAL_PERIODS} ON month_end_date BETWEEN from_date AND to_date
    WHERE counterparty_rk IS NOT NULL),
compared AS (
    SELECT coalesce(now.n, was.n + 1) AS n, now.n IS NOT NULL AS is_in, was.n IS NOT NULL AS was_in
    FROM members now FULL JOIN members was ON was.counterparty_rk = now.counterparty_rk AND was.n + 1 = now.n)
SELECT month_end_date, count(*) FILTER (is_in) AS individual_count,
       count(*) FILTER (NOT was_in) AS entered_count, count(*) FILTER (NOT is_in) AS left_count
FROM months LEFT JOIN compared USING (n) WHERE n > 0 GROUP BY month_end_date
"""

COUNTERPARTY_VERSION_AUDIT_SQL = """
WITH valid AS (FROM counterparty WHERE effective_from_date <= effective_to_date),
stretches AS (
    SELECT party, day, lead(day) OVER (PARTITION BY party ORDER BY day) - day AS days
    FROM (SELECT DISTINCT counterparty_rk AS party, unnest([effective_from_date, effective_to_date + 1]) AS day
          FROM valid)),
depths AS (
    SELECT party, day, days, count(counterparty_rk) AS depth
    FROM stretches
    LEFT JOIN valid ON counterparty_rk = party AND day >= effective_from_date AND day <= effective_to_date
    GROUP BY ALL),
flaws AS (
    SELECT party, sum(days) FILTER (depth > 1) AS doubled, sum(days) FILTER (depth = 0) AS missed
    FROM depths GROUP BY party)
SELECT counterparty_rk, count(*) AS version_count,
       count(*) FILTER ((effective_from_date <= effective_to_date) IS NOT TRUE) AS invalid_count,
       coalesce(max(doubled), 0)::BIGINT AS overlap_days, coalesce(max(missed), 0)::BIGINT AS gap_days
FROM counterparty LEFT JOIN flaws ON party = counterparty_rk
WHERE counterparty_rk IS NOT NULL
GROUP BY counterparty_rk HAVING greatest(invalid_count, overlap_days, gap_days) > 0
"""
