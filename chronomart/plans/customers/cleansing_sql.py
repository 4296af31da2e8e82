"""DuckDB reference SQL for the query in `cleansing`."""

from chronomart.plans.customers.model_sql import PHONE_TYPES

CONTACT_FEED_CLEANSING_SQL = f"""
WITH spelled AS (
    SELECT *, regexp_replace(contact_desc, '[^0-9]', '', 'g') AS digits, lower(trim(contact_type_cd, ' ')) AS kind
    FROM counterparty_contact),
judged AS (
    SELECT *, CASE WHEN (counterparty_rk IN (SELECT counterparty_rk FROM counterparty)) IS NOT TRUE THEN 'unknown_owner'
                   WHEN (effective_from_date <= effective_to_date) IS NOT TRUE THEN 'bad_period'
                   WHEN list_contains({PHONE_TYPES}, kind) IS NOT TRUE THEN 'not_phone'
                   WHEN (length(digits) = 11 AND digits[1] IN ('7', '8')) IS NOT TRUE THEN 'bad_number'
                   WHEN digits[2:] = repeat('0', 10) THEN 'placeholder' END AS reject_reason
    FROM spelled),
cleaned AS (
    SELECT * EXCLUDE (digits, kind) REPLACE (
        if(reject_reason IS NULL, '+7' || digits[2:], contact_desc) AS contact_desc,
        if(reject_reason IS NULL, kind, contact_type_cd) AS contact_type_cd,
        if(reject_reason IS NULL, lower(trim(src_cd, ' ')), src_cd) AS src_cd)
    FROM judged)
SELECT *, count(*) AS copy_count FROM cleaned GROUP BY ALL
"""
