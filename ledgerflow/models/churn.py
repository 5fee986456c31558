"""Churn prediction: which of a month's active senders will be inactive the following month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    datediff,
    dayofmonth,
    last_day,
    lead,
    lit,
    log,
    log1p,
)

from ledgerflow.days import DayRange
from ledgerflow.domain import BLOCKED, SENDER
from ledgerflow.functions.predicates import has_status
from ledgerflow.functions.times import to_day, truncate_to_period
from ledgerflow.models.features import with_prior_examples
from ledgerflow.scratch import materialize


def train_churn_model(operations: DataFrame, month: date, model_path: str) -> None:
    """Fit a logistic regression on all months before ``month`` and save it to ``model_path``, which must not exist.

    Each month's labels come from the following month, so no data after ``month`` is used.
    """
    monthly_features = _build_monthly_features(
        operations, date.min, _add_months(month, -1)
    )
    examples = materialize(
        monthly_features.withColumn("label", col("churned").cast("double"))
    )
    estimator = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4)
    estimator.fit(_assemble_features(with_prior_examples(examples).fillna(0.0))).save(
        model_path
    )


def score_churn(operations: DataFrame, month: date, model_path: str) -> DataFrame:
    """Return the saved model's ``churn_score`` and the actual ``churned`` label for senders active in ``month``."""
    active_senders = _build_monthly_features(
        operations, _add_months(month, 0), _add_months(month, 0)
    )
    scored = LogisticRegressionModel.load(model_path).transform(
        _assemble_features(active_senders)
    )
    return scored.select(
        SENDER,
        F.round(vector_to_array("probability")[1], 6).alias("churn_score"),
        "churned",
    )


def _assemble_features(monthly_features: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(_feature_expressions()), outputCol="features"
    ).transform(monthly_features)


def _feature_expressions() -> dict[str, Column]:
    """Return aggregate expressions for a sender's monthly volume, frequency, recency and blocked rate."""
    day = to_day("transaction_dt")
    days_to_month_end = datediff(last_day(day), day)
    day_bit = call_function("shiftleft", lit(1).cast("bigint"), dayofmonth(day))
    return {
        "log_rows": log(count("*")),
        "log_active_days": log(bit_count(bit_or(day_bit))),
        "log_recent_rows": log1p(count_if(days_to_month_end < 10)),
        "days_silent": F.min(days_to_month_end).cast("double"),
        "days_since_first": F.max(days_to_month_end).cast("double"),
        "blocked_share": avg(has_status(BLOCKED).cast("double")),
    }


def _build_monthly_features(
    operations: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Build features per sender and active month, labelled ``churned`` if the next month has no activity."""
    days = DayRange(first_month, _add_months(last_month, 2) - timedelta(days=1))
    operations_in_range = operations.filter(days.covers("transaction_dt"))
    monthly_features = operations_in_range.groupBy(
        SENDER, truncate_to_period("transaction_dt", "month").alias("month")
    ).agg(*(feature.alias(name) for name, feature in _feature_expressions().items()))
    next_active_month = lead("month").over(Window.partitionBy(SENDER).orderBy("month"))
    labelled = monthly_features.withColumn(
        "churned", ~next_active_month.eqNullSafe(add_months("month", 1))
    )
    return labelled.filter(col("month") <= last_month)


def _add_months(month: date, n_months: int) -> date:
    """Return the first day of the month ``n_months`` after ``month``."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + n_months, 12)
    return date(year, month_index + 1, 1)
