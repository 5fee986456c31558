"""Forecasting the daily number of completed payments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    percentile,
    regr_intercept,
    regr_slope,
    sqrt,
    try_divide,
    weekday,
    zeroifnull,
)

from ledgerflow.days import DayRange
from ledgerflow.functions.times import explode_days
from ledgerflow.operators.conversion import CURRENCY_DAY_KEY
from ledgerflow.operators.payments import done_rows
from ledgerflow.scratch import materialize

# Days this many times above or below their weekday's median are outliers (sales, outages), excluded from the fit.
_ANOMALY_FACTOR = 2.0


def forecast_daily_volume(
    operations: DataFrame, history: DayRange, horizon_days: int = 14
) -> DataFrame:
    """Return the ``forecast`` and ``actual`` volume per currency for the ``horizon_days`` days after ``history``.

    The forecast is the product of the currency's share of all payments, the weekday's baseline volume
    and a linear trend. Weekly seasonality and trend are fitted across all currencies, since a low-volume
    currency has too few payments to estimate them separately.
    """
    future = DayRange(
        history.last + timedelta(days=1), history.last + timedelta(days=horizon_days)
    )
    completed = done_rows(
        operations.filter(DayRange(history.first, future.last).covers("transaction_dt"))
    )
    volumes = materialize(
        completed.groupBy(*CURRENCY_DAY_KEY).agg(count("*").alias("actual"))
    )
    past_volumes = volumes.filter(col("day") <= history.last)

    currency_totals = past_volumes.groupBy("currency_code").agg(
        F.sum("actual").alias("volume")
    )
    grid = currency_totals.select(
        "currency_code",
        (col("volume") / past_volumes.agg(F.sum("actual")).scalar()).alias("share"),
        explode_days(lit(future.first), lit(future.last)).alias("day"),
    )
    return (
        grid.join(_forecast_total_volume(past_volumes, history, future), "day", "left")
        .join(volumes, CURRENCY_DAY_KEY, "left")
        .select(
            "currency_code",
            "day",
            greatest(col("share") * col("total"), lit(0.0)).alias("forecast"),
            zeroifnull("actual").alias("actual"),
        )
    )


def _forecast_total_volume(
    past_volumes: DataFrame, history: DayRange, future: DayRange
) -> DataFrame:
    """Forecast the ``total`` volume across all currencies for each ``day`` in ``future``."""
    date_spine = past_volumes.sparkSession.range(1, numPartitions=1).select(
        explode_days(lit(history.first), lit(history.last)).alias("day"),
        lit(0).alias("actual"),
    )
    daily_totals = (
        past_volumes.select("day", "actual")
        .union(date_spine)
        .groupBy("day")
        .agg(F.sum("actual").alias("volume"))
    )
    weekday_window = Window.partitionBy("weekday")
    volume, median = col("volume"), col("median")
    # Small counts are noisy in relative terms, so an outlier must also have a large absolute deviation.
    is_outlier = ~volume.between(median / _ANOMALY_FACTOR, median * _ANOMALY_FACTOR) & (
        F.abs(volume - median) > 4 * sqrt(median + 1)
    )
    inliers = materialize(
        daily_totals.withColumn("weekday", weekday("day"))
        .withColumn("median", percentile(volume, 0.5).over(weekday_window))
        .filter(~is_outlier)
        .withColumn("weekday_volume", avg(volume).over(weekday_window))
    )

    level = try_divide(volume, col("weekday_volume"))
    day_offset = datediff("day", lit(history.last))
    trend = inliers.agg(
        regr_intercept(level, day_offset).alias("level"),
        regr_slope(level, day_offset).alias("slope"),
    )
    forecast_days = trend.select(
        "*", explode_days(lit(future.first), lit(future.last)).alias("day")
    )
    trend_factor = coalesce(col("level") + col("slope") * day_offset, lit(1.0))
    return (
        forecast_days.withColumn("weekday", weekday("day"))
        .join(inliers.select("weekday", "weekday_volume").distinct(), "weekday")
        .select("day", (col("weekday_volume") * trend_factor).alias("total"))
    )
