"""Feature engineering using only the data available when an operation starts."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, hour, lit, log1p

from ledgerflow.days import DayRange

_NUM_HASHED_FEATURES = 1024


def history_before(operations: DataFrame, cutoff: date) -> DataFrame:
    """Return the operations before ``cutoff``, for use as training data."""
    return operations.filter(DayRange.before(cutoff).covers("transaction_dt"))


def with_features(df: DataFrame) -> DataFrame:
    """Add a ``features`` vector from each row's type, country, currency, hour and amount, excluding its status.

    Feature hashing needs no vocabulary, so it handles free text and values unseen during training.
    The amount is log-transformed so that the currency's coefficient can absorb its scale.
    """
    feature_columns = {
        "_type": col("transaction_type"),
        "_country": col("country"),
        "_currency": col("currency_code").cast("string"),
        "_time_of_day": floor(hour("transaction_dt") / 3).cast("string"),
        "_log_amount": log1p(F.abs(col("amount").cast("double"))),
    }
    hasher = FeatureHasher(
        inputCols=list(feature_columns),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    return hasher.transform(df.withColumns(feature_columns)).drop(*feature_columns)


def with_prior_examples(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` column and two low-weight pseudo-examples with null features, labelled 0 and 1.

    This allows a model to be fitted even when the training set is empty or has a single class.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(0.01).alias("weight")
    )
    return examples.withColumn("weight", lit(1.0)).unionByName(
        prior, allowMissingColumns=True
    )
