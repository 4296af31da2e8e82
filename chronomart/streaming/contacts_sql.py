"""DuckDB SQL for the final output table of the streaming job in `contacts`."""

from chronomart.plans.customers.model_sql import CUSTOMER_CONTACTS, build_ranks_sql

STREAM_MAIN_PHONE_SQL = f"""
SELECT mdm_customer_rk, contact_desc AS phone_num, effective_from_date AS business_start_dt
FROM {CUSTOMER_CONTACTS}
QUALIFY row_number() OVER (PARTITION BY mdm_customer_rk ORDER BY {build_ranks_sql()}, contact_desc NULLS LAST) = 1
"""
