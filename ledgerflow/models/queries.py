"""Model queries over a data directory or warehouse. Predictions are returned alongside actual outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.days import DayRange
from ledgerflow.domain import FIRST_BUSINESS_DAY
from ledgerflow.models import anomalies, churn, forecast, risk, segments, settlement
from ledgerflow.schema import DDS_OPERATIONS
from ledgerflow.scratch import create_scratch_folder
from ledgerflow.sources.warehouse import load

CUTOFF = date(2022, 12, 1)


def blocked_payment_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train and save the blocked-payment risk model, then score operations starting on or after ``cutoff``."""
    operations = load(spark, data_dir, DDS_OPERATIONS)
    model_path = f"{create_scratch_folder(spark, 'model')}/risk"
    risk.train_risk_model(operations, cutoff, model_path)
    return risk.score_risk(operations, cutoff, model_path)


def settlement_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train and save the settlement time model, then score operations queued on or after ``cutoff``."""
    operations = load(spark, data_dir, DDS_OPERATIONS)
    model_path = f"{create_scratch_folder(spark, 'model')}/settlement"
    settlement.train_settlement_model(operations, cutoff, model_path)
    return settlement.predict_settlement(operations, cutoff, model_path)


def sender_churn_model(
    spark: SparkSession, data_dir: str, month: date = date(2022, 11, 1)
) -> DataFrame:
    """Predict which of a month's active senders will make no payments in the next month."""
    operations = load(spark, data_dir, DDS_OPERATIONS)
    model_path = f"{create_scratch_folder(spark, 'model')}/churn"
    churn.train_churn_model(operations, month, model_path)
    return churn.score_churn(operations, month, model_path)


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into four segments by their mix of payment types."""
    return segments.segment_senders(load(spark, data_dir, DDS_OPERATIONS))


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, last_known_day: date = date(2022, 12, 17)
) -> DataFrame:
    """Forecast the completed payments per currency for the two weeks after ``last_known_day``."""
    history = DayRange(FIRST_BUSINESS_DAY, last_known_day)
    return forecast.forecast_daily_volume(
        load(spark, data_dir, DDS_OPERATIONS), history
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each payment is for its sender by amount, hour, country and recipient."""
    return anomalies.score_anomalies(load(spark, data_dir, DDS_OPERATIONS))
