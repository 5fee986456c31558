"""Estimate an operation's settlement time, using features known when it is queued."""

from __future__ import annotations

import math
import sys
from datetime import date

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expm1, greatest, least, lit, log1p

from ledgerflow.analytics.lifecycle import settlement_waits
from ledgerflow.days import DayRange
from ledgerflow.models.features import (
    history_before,
    with_features,
    with_prior_examples,
)
from ledgerflow.scratch import materialize

# The exponential function overflows above this value.
_MAX_LOG_VALUE = math.floor(math.log(sys.float_info.max))


def train_settlement_model(
    operations: DataFrame, cutoff: date, model_path: str
) -> None:
    """Fit a ridge regression on log wait times of operations settled before ``cutoff`` and save it to a new path."""
    settled = settlement_waits(history_before(operations, cutoff)).filter(
        col("wait_seconds").isNotNull()
    )
    training_df = materialize(
        settled.withColumn("label", log1p("wait_seconds")).drop("operation_id")
    )
    estimator = LinearRegression(
        weightCol="weight", regParam=0.02, solver="l-bfgs", tol=1e-4
    )
    estimator.fit(with_features(with_prior_examples(training_df))).save(model_path)


def predict_settlement(
    operations: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Return predicted and actual settlement times for operations first queued on or after ``cutoff``."""
    queued = settlement_waits(operations).filter(
        DayRange(first=cutoff).covers("transaction_dt")
    )
    predictions = LinearRegressionModel.load(model_path).transform(
        with_features(queued)
    )
    log_wait = least(greatest("prediction", lit(0.0)), lit(_MAX_LOG_VALUE))
    return predictions.select(
        "operation_id",
        F.round(expm1(log_wait), 3).alias("predicted_seconds"),
        col("wait_seconds").alias("actual_seconds"),
    )
