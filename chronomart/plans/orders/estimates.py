"""Estimated order metrics: sketch-based approximations, cancellation scoring and volume forecasts."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from chronomart.functions import dates
from chronomart.functions.columns import all_not_null
from chronomart.operators import cdc
from chronomart.operators.calendar import build_date_series, get_date_range
from chronomart.operators.classifier import Classifier, ClassifierMetrics, held_out
from chronomart.plans.loading import replace_rows_by_key
from chronomart.plans.orders.model import DELETED, LIFECYCLE_KEY, ORDER_LOG, read_log
from chronomart.plans.orders.states import get_state_transitions
from chronomart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    short_lived_tables,
)
from chronomart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DAILY_SKETCHES_TABLE = "daily_order_sketches"
CANCELLATION_SCORES_TABLE = "order_cancellation_scores"
FORECAST_TABLE = "daily_change_forecast"
BACKTEST_TABLE = "daily_change_backtest"

# 2**14 registers: at most 16 kB per daily sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
TRAILING_DAYS = 30

FORECAST_DAYS = 28
# All past days are used, with exponentially decaying weights that halve every eight weeks.
HALF_LIFE_DAYS = 56
# Shrink the slope towards zero as if this many extra days showed no trend, which stabilizes short histories.
FLAT_DAYS = 28

_HOURS_TO_FIRST_STEP = "bigint(first_step.update_dttm - create_dttm) / 3600"
CANCELLATION_CLASSIFIER = Classifier(
    weights="order_cancellation_weights",
    features={
        "first_status": "first_step.status_nm",
        "hour_created": "hour(create_dttm)",
        "weekday_created": "weekday(create_dttm)",
        "wait_band": f"least(floor(2 * log2(1 + greatest({_HOURS_TO_FIRST_STEP}, 0))), 14)",
    },
    probability="p_cancel",
)


@dataclass(frozen=True)
class ForecastErrorMetrics:
    """Total absolute error of a forecast and of a baseline that predicts each operation's historical mean."""

    forecast: float | None
    baseline: float | None


def build_daily_sketches(changes: DataFrame) -> DataFrame:
    """Compute the change log row count and a HyperLogLog sketch of order IDs for each capture date."""
    return (
        changes.where("order_id IS NOT NULL")
        .groupBy(F.col(ORDER_LOG.captured).cast("date").alias("capture_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("order_id", HLL_LG_CONFIG_K).alias("orders"),
        )
    )


def update_sketches(warehouse: Warehouse, changes: DataFrame) -> int:
    """Upsert one sketch per day in `changes`, which must contain complete days. Return the number written."""
    with warehouse.transaction() as txn, short_lived_tables():
        sketches, metrics = materialize_with_metrics(
            build_daily_sketches(changes), days=F.count("*")
        )
        replace_rows_by_key(
            txn,
            DAILY_SKETCHES_TABLE,
            sketches.select("capture_date"),
            sketches,
            "year(capture_date)",
        )
    return metrics["days"]


def active_orders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders per day, trailing 30 days and fiscal year to date, using only the daily sketches."""
    trailing_counts = (
        sketches.selectExpr(
            f"explode(sequence(0, {TRAILING_DAYS - 1})) AS later",
            "capture_date",
            "orders",
        )
        .groupBy(F.date_add("capture_date", "later").alias("capture_date"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("trailing_orders"))
    )
    ytd_window = Window.partitionBy(dates.fiscal_year("capture_date")).orderBy(
        "capture_date"
    )
    return sketches.join(trailing_counts, "capture_date").select(
        "capture_date",
        "row_count",
        F.hll_sketch_estimate("orders").alias("day_orders"),
        "trailing_orders",
        F.hll_sketch_estimate(F.hll_union_agg("orders").over(ytd_window)).alias(
            "fiscal_orders"
        ),
    )


def estimate_dwell_quantiles(changes: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 dwell time in each state, with a rank error of at most 0.05%."""
    quantiles = F.percentile_approx(
        F.col("seconds").cast("double"), [0.5, 0.9, 0.99], 2000
    )
    return (
        get_state_transitions(changes)
        .where(F.col("from_state") != DELETED)
        .groupBy(F.col("from_state").alias("state"))
        .agg(F.count("*").alias("wait_count"), quantiles.alias("at"))
        .selectExpr(
            "state",
            "wait_count",
            "at[0] AS p50_seconds",
            "at[1] AS p90_seconds",
            "at[2] AS p99_seconds",
        )
    )


def build_cancellation_dataset(changes: DataFrame) -> DataFrame:
    """Build one example per order lifecycle that reached an in-progress status, with `first_step` and `label`.

    The label is true for cancelled orders, false for delivered orders and null otherwise. To avoid data
    leakage, the features use nothing after `first_step`, the first update to an in-progress status.
    """
    is_progress_update = "operation_cd = 'U' AND update_dttm IS NOT NULL AND status_nm IN ('formed', 'sent', 'delay')"
    return (
        changes.where(all_not_null(LIFECYCLE_KEY))
        .groupBy(*LIFECYCLE_KEY)
        .agg(
            F.expr(
                f"min(struct(update_dttm, status_nm)) FILTER (WHERE {is_progress_update}) AS first_step"
            ),
            F.expr(
                "max(CASE status_nm WHEN 'cancellation' THEN true WHEN 'delivered' THEN false END) AS label"
            ),
        )
        .where("first_step IS NOT NULL")
        .select("*", held_out("order_id"))
    )


def score_cancellations(
    warehouse: Warehouse, changes: DataFrame, retrain: bool = False
) -> ClassifierMetrics:
    """Write each example's cancellation probability, training first if no model is stored or `retrain` is set."""
    with short_lived_tables():
        dataset = materialize(build_cancellation_dataset(changes))
        if retrain or not CANCELLATION_CLASSIFIER.is_trained(warehouse):
            CANCELLATION_CLASSIFIER.train(warehouse, dataset)
        scored = warehouse.publish(
            CANCELLATION_SCORES_TABLE,
            CANCELLATION_CLASSIFIER.score(warehouse, dataset).drop("first_step"),
        )
    return CANCELLATION_CLASSIFIER.held_out_quality(scored)


def count_daily_changes(changes: DataFrame) -> DataFrame:
    """Count distinct changes per capture date and operation."""
    capture_date = F.col(ORDER_LOG.captured).cast("date").alias("capture_date")
    return (
        changes.distinct()
        .groupBy(capture_date, "operation_cd")
        .agg(F.count("*").alias("actual_count"))
    )


def forecast_volumes(
    volumes: DataFrame, history_start: date, forecast_start: date
) -> DataFrame:
    """Forecast four weeks of daily volumes from `forecast_start`, fitting only on earlier days.

    The model is an exponentially weighted linear trend multiplied by a day-of-week seasonality factor. Each row
    also includes `actual_count` (0 if unknown) and `baseline_count` (the historical mean).
    """
    daily_series = (
        build_date_series(
            volumes.sparkSession,
            min(history_start, forecast_start),
            forecast_start + timedelta(FORECAST_DAYS - 1),
        )
        .toDF("capture_date")
        .withColumn("operation_cd", F.explode(F.lit(list(cdc.OPERATIONS))))
        .join(volumes, ["capture_date", "operation_cd"], "left")
        .fillna(0)
        .withColumn("day", F.datediff("capture_date", F.lit(forecast_start)))
    )
    day_offset = F.col("day")
    actual_count = F.col("actual_count")
    operation_window = Window.partitionBy("operation_cd")
    weekday_window = Window.partitionBy("operation_cd", F.weekday("capture_date"))

    def weighted_sum(value: Column, window: WindowSpec = operation_window) -> Column:
        return F.sum(
            F.when(day_offset < 0, value * 0.5 ** (-day_offset / HALF_LIFE_DAYS))
        ).over(window)

    def weighted_mean(value: Column, window: WindowSpec = operation_window) -> Column:
        return weighted_sum(value, window) / weighted_sum(F.lit(1), window)

    daily_series = daily_series.withColumns(
        {
            "level": weighted_mean(actual_count),
            "factor": F.try_divide(
                weighted_mean(actual_count, weekday_window), weighted_mean(actual_count)
            ),
            "ahead": day_offset - weighted_mean(day_offset),
        }
    )
    centered_day = F.col("ahead")
    residual = F.try_divide(actual_count, "factor") - F.col("level")
    slope = weighted_sum(centered_day * residual) / (
        weighted_sum(centered_day * centered_day) + FLAT_DAYS**3 / 12
    )
    trend = F.col("level") + slope * centered_day
    return (
        daily_series.withColumns(
            {
                "forecast_count": F.greatest(trend * F.col("factor"), F.lit(0.0)),
                "baseline_count": F.avg(F.when(day_offset < 0, actual_count)).over(
                    operation_window
                ),
            }
        )
        .where(day_offset >= 0)
        .select(
            "capture_date",
            "operation_cd",
            "actual_count",
            "forecast_count",
            "baseline_count",
        )
    )


def publish_forecast(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Write and return a forecast for the four weeks after the last day in the change log."""
    volumes = materialize(count_daily_changes(changes))
    first_day, last_day = get_date_range(volumes, "capture_date")
    forecast = forecast_volumes(volumes, first_day, last_day + timedelta(1)).where(
        F.lit(first_day <= last_day)
    )
    return warehouse.publish(
        FORECAST_TABLE, forecast.drop("actual_count", "baseline_count")
    )


def backtest_forecast(warehouse: Warehouse, changes: DataFrame) -> ForecastErrorMetrics:
    """Forecast the change log's last four weeks from earlier days, write the result and return its error metrics."""
    volumes = materialize(count_daily_changes(changes))
    first_day, last_day = get_date_range(volumes, "capture_date")
    forecast = forecast_volumes(
        volumes, first_day, last_day - timedelta(FORECAST_DAYS - 1)
    )
    backtest = warehouse.publish(
        BACKTEST_TABLE, forecast.where(F.lit(first_day <= last_day))
    )
    error_exprs = (
        f"sum(abs({model}_count - actual_count))" for model in ("forecast", "baseline")
    )
    metrics = ForecastErrorMetrics(*backtest.selectExpr(*error_exprs).first())
    logger.info("%s", metrics)
    return metrics


def approx_active_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct changed orders over three time windows from the stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    update_sketches(warehouse, read_log(spark, data_dir))
    return active_orders(warehouse.read(DAILY_SKETCHES_TABLE))


def approx_status_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail time that orders spend in each state before their next change."""
    return estimate_dwell_quantiles(read_log(spark, data_dir))


def order_cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's cancellation probability as of its first status change."""
    warehouse = Warehouse.scratch(spark)
    score_cancellations(warehouse, read_log(spark, data_dir))
    return warehouse.read(CANCELLATION_SCORES_TABLE)


def daily_change_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily volumes per operation for the last four weeks of the change log."""
    warehouse = Warehouse.scratch(spark)
    backtest_forecast(warehouse, read_log(spark, data_dir))
    return warehouse.read(BACKTEST_TABLE).drop("baseline_count")
