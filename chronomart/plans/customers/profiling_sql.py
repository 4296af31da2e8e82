"""DuckDB reference SQL for the exact (non-approximate) queries in `profiling`."""

from chronomart.plans.customers.model_sql import SOURCE_CODE

CONTACT_QUALITY_BY_SOURCE_SQL = f"""
SELECT {SOURCE_CODE} AS source_cd, count(*) AS row_count, count(DISTINCT c) AS distinct_row_count,
       count(*) FILTER (trust_system_flg) AS trusted_count,
       count(*) FILTER (contains(lower(contact_quality_code), 'good')) AS good_count,
       count(*) FILTER (coalesce(contact_desc, '') = '') AS missing_value_count,
       count(*) FILTER ((effective_from_date <= effective_to_date) IS NOT TRUE) AS bad_period_count,
       count(*) - count(owner) AS orphan_count
FROM counterparty_contact c
LEFT JOIN (SELECT DISTINCT counterparty_rk AS owner FROM counterparty) ON owner = counterparty_rk
GROUP BY source_cd
"""
