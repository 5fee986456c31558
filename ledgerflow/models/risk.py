"""Estimate the probability that an operation will be blocked, using features known when it starts."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ledgerflow.days import DayRange
from ledgerflow.domain import BLOCKED, DONE
from ledgerflow.functions.predicates import has_status
from ledgerflow.models.features import (
    history_before,
    with_features,
    with_prior_examples,
)
from ledgerflow.scratch import materialize


def train_risk_model(operations: DataFrame, cutoff: date, model_path: str) -> None:
    """Fit a logistic regression on operations blocked or completed before ``cutoff`` and save it to a new path."""
    labeled = _label_operations(history_before(operations, cutoff)).filter(
        col("outcome").isNotNull()
    )
    training_df = materialize(
        labeled.withColumn("label", col("outcome").cast("double")).drop("operation_id")
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.003, tol=1e-4)
    estimator.fit(with_features(with_prior_examples(training_df))).save(model_path)


def score_risk(operations: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Return the saved model's ``risk`` and the actual ``outcome`` for operations starting on or after ``cutoff``."""
    scoring_df = _label_operations(operations).filter(
        DayRange(first=cutoff).covers("transaction_dt")
    )
    scored = LogisticRegressionModel.load(model_path).transform(
        with_features(scoring_df)
    )
    return scored.select(
        "operation_id",
        F.round(vector_to_array("probability")[1], 6).alias("risk"),
        "outcome",
    )


def _label_operations(operations: DataFrame) -> DataFrame:
    """Return each operation's initial attributes and ``outcome``: 1 if ever blocked, else 0 if done, else null."""
    attributes = struct(
        "transaction_dt", "transaction_type", "country", "currency_code", "amount"
    )
    outcome = F.max(when(has_status(BLOCKED), 1).when(has_status(DONE), 0))
    earliest_records = operations.groupBy("operation_id").agg(
        F.min(attributes).alias("start"), outcome.alias("outcome")
    )
    return earliest_records.select("operation_id", "start.*", "outcome")
