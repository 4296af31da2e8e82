"""DuckDB reference SQL for the queries in `reports`."""

from chronomart.plans.orders.model_sql import CHANGES_CTES, ORDER_STATE

OPERATION_COUNTS = """count(*) FILTER (operation_cd = 'I') AS inserted_count,
    count(*) FILTER (operation_cd = 'U') AS updated_count, count(*) FILTER (operation_cd = 'D') AS deleted_count"""

LOG_DAYS = """(
    SELECT unnest(generate_series(min(updated_dttm)::DATE, max(updated_dttm)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM order_data_changes)"""

CHANGE_COUNTS_PER_RUN_SQL = f"""
WITH slots AS (
    SELECT unnest(range(day, day + INTERVAL 1 DAY, INTERVAL 10 MINUTE)) AS slot_start_dttm
    FROM (SELECT DISTINCT updated_dttm::DATE::TIMESTAMP AS day FROM order_data_changes))
SELECT slot_start_dttm, {OPERATION_COUNTS}, inserted_count + updated_count + deleted_count > 0 AS any_changed
FROM slots LEFT JOIN order_data_changes ON time_bucket(INTERVAL 10 MINUTE, updated_dttm) = slot_start_dttm
GROUP BY slot_start_dttm
"""

ORDER_DAILY_BACKLOG_SQL = f"""
WITH {CHANGES_CTES},
grid AS (
    SELECT day, unnest(['created', 'formed', 'sent', 'delay', 'delivered', 'cancellation', 'other']) AS state
    FROM {LOG_DAYS})
SELECT strftime(day, '%Y%m%d')::INT AS date_key, state, isodow(day) <= 5 AS is_weekday,
       year(day + INTERVAL 9 MONTH)::INT AS fiscal_year, count(order_id) AS order_count
FROM grid
LEFT JOIN changes ON state = {ORDER_STATE} AND start::DATE <= day AND day < coalesce(next_start::DATE, DATE 'infinity')
GROUP BY day, state
"""

ORDER_FISCAL_SUMMARY_SQL = f"""
SELECT coalesce(month_cd, year_cd, 'all') AS period_cd, count(*) AS change_count, {OPERATION_COUNTS},
       count(*) FILTER (isodow(updated_dttm) > 5) AS weekend_count, count(DISTINCT order_id) AS order_count
FROM (
    SELECT DISTINCT *, strftime(updated_dttm, '%Y-%m') AS month_cd,
           'FY' || year(updated_dttm + INTERVAL 9 MONTH) AS year_cd
    FROM order_data_changes)
GROUP BY ROLLUP (year_cd, month_cd)
"""

ORDER_WEEKLY_COHORTS_SQL = """
WITH cases AS (
    SELECT order_id, create_dttm, min(update_dttm) FILTER (status_nm = 'delivered') AS delivered,
           bool_or(status_nm = 'cancellation') AS cancelled
    FROM order_data_changes WHERE order_id IS NOT NULL AND create_dttm IS NOT NULL GROUP BY ALL)
SELECT isoyear(create_dttm)::INT AS iso_year, week(create_dttm)::INT AS iso_week, count(*) AS case_count,
       count(delivered) AS delivered_count, count(*) FILTER (cancelled) AS cancelled_count,
       median((epoch_us(delivered) - epoch_us(create_dttm)) / 3.6e9) AS median_delivery_hours
FROM cases GROUP BY iso_year, iso_week
"""

ORDER_DELIVERY_WORKING_DAYS_SQL = """
WITH deliveries AS (
    SELECT order_id, create_dttm, min(update_dttm) AS delivered_dttm,
           if(delivered_dttm::DATE >= create_dttm::DATE,
              generate_series(create_dttm::DATE + 1, delivered_dttm::DATE, INTERVAL 1 DAY), NULL) AS days
    FROM order_data_changes
    WHERE status_nm = 'delivered' AND order_id IS NOT NULL AND create_dttm IS NOT NULL AND update_dttm IS NOT NULL
    GROUP BY order_id, create_dttm)
SELECT order_id, create_dttm, delivered_dttm, len(days)::INT AS calendar_days,
       len([day FOR day IN days IF isodow(day) <= 5])::INT AS working_days,
       year(delivered_dttm + INTERVAL 9 MONTH)::INT AS fiscal_year
FROM deliveries
"""

ORDER_AGE_BANDS_SQL = """
WITH placed AS (
    SELECT order_id, create_dttm, epoch_us(create_dttm)::HUGEINT - min(epoch_us(create_dttm)) OVER () AS passed,
           greatest(max(epoch_us(create_dttm)) OVER () - min(epoch_us(create_dttm)) OVER (), 1)::HUGEINT AS span
    FROM order_data)
SELECT order_id, create_dttm, if(passed = span, 5, 1 + 5 * passed // span)::INT AS band_no,
       ((20 * passed + span) // (2 * span) - (20 * passed % (4 * span) = span)::INT)::INT AS tenth_no
FROM placed
"""

ORDER_CALENDAR_ACTIVITY_SQL = f"""
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS date_actual, year(day)::INT AS year,
       quarter(day)::INT AS quarter, month(day)::INT AS month, week(day)::INT AS week,
       dayofmonth(day)::INT AS day_of_month, isodow(day)::INT AS day_of_week, isodow(day) <= 5 AS is_weekday,
       isodow(day) > 5 AS is_holiday, year(day + INTERVAL 9 MONTH)::INT AS fiscal_year, {OPERATION_COUNTS}
FROM {LOG_DAYS} LEFT JOIN order_data_changes ON updated_dttm::DATE = day
GROUP BY day
"""
