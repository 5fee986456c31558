"""Unsupervised anomaly scoring of payments against each sender's usual behaviour.

Each feature is scored by its surprisal: the negative log probability of a deviation at least this large
for the sender. Scores share one scale across features and senders, so they can be summed. A sender
is not flagged for always paying new recipients or for having only two payments.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    greatest,
    hour,
    lit,
    log,
    log1p,
    lower,
    struct,
    trim,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from ledgerflow.domain import RECIPIENT, SENDER
from ledgerflow.operators.payments import payments
from ledgerflow.operators.skew import HotKeys, find_hot_keys, join_lookup
from ledgerflow.scratch import materialize
from ledgerflow.session import run_concurrently

CATEGORICAL_FEATURES = ("hour", "country", "recipient")
ANOMALY_FEATURES = ("amount", *CATEGORICAL_FEATURES)
_HOURS_PER_BAND = 4
# Prior variance of a sender's log amounts, and its weight as a pseudo-count of payments.
_PRIOR_VARIANCE = 1.5
_PRIOR_PAYMENTS = 4


def score_anomalies(operations: DataFrame) -> DataFrame:
    """Return each payment with its per-feature scores, their sum as ``anomaly_score``, and the ``main_reason``."""
    paid = materialize(_extract_features(payments(operations)))
    profile_builders = {
        "currency_code": _build_amount_profiles,
        **{
            feature: partial(_build_categorical_profiles, habit=feature)
            for feature in CATEGORICAL_FEATURES
        },
    }

    def build_profiles(column: str) -> tuple[DataFrame, list[str], HotKeys]:
        join_keys = [SENDER, column]
        return profile_builders[column](paid), join_keys, find_hot_keys(paid, join_keys)

    enriched = paid
    for profiles, join_keys, hot_keys in run_concurrently(
        paid.sparkSession,
        *(partial(build_profiles, column) for column in profile_builders),
    ):
        enriched = join_lookup(enriched, profiles, join_keys, hot=hot_keys)

    scores = {feature: col(f"{feature}_score") for feature in ANOMALY_FEATURES}
    top_feature = greatest(
        *(
            struct(score.alias("score"), lit(feature).alias("trait"))
            for feature, score in scores.items()
        )
    )
    return enriched.withColumn("amount_score", _amount_anomaly_score()).select(
        "operation_id",
        SENDER,
        "transaction_dt",
        *scores.values(),
        sum(scores.values()).alias("anomaly_score"),
        when(top_feature["score"] > 0, top_feature["trait"]).alias("main_reason"),
    )


def _extract_features(paid: DataFrame) -> DataFrame:
    return paid.select(
        "operation_id",
        SENDER,
        "transaction_dt",
        "currency_code",
        log1p(F.abs(col("amount").cast("double"))).alias("size"),
        floor(hour("transaction_dt") / _HOURS_PER_BAND).alias("hour"),
        lower(trim("country")).alias("country"),
        col(RECIPIENT).alias("recipient"),
    )


def _build_categorical_profiles(paid: DataFrame, habit: str) -> DataFrame:
    """Score each (sender, value) pair by the share of the sender's payments with a value at least as rare."""
    value_counts = materialize(
        paid.groupBy(SENDER, habit).agg(count("*").alias("uses"))
    )
    # n payments have at most sqrt(2n) distinct frequencies, so the window partition stays small for any sender.
    sender_window = Window.partitionBy(SENDER)
    surprisal = log(
        F.sum("payments").over(sender_window)
        / F.sum("payments").over(sender_window.orderBy("uses"))
    )
    payments_by_frequency = value_counts.groupBy(SENDER, "uses").agg(
        F.sum("uses").alias("payments")
    )
    rarity_scores = payments_by_frequency.select(
        SENDER, "uses", surprisal.alias(f"{habit}_score")
    )
    return join_lookup(value_counts, rarity_scores, [SENDER, "uses"]).drop("uses")


def _build_amount_profiles(paid: DataFrame) -> DataFrame:
    return paid.groupBy(SENDER, "currency_code").agg(
        count("*").alias("n"),
        avg("size").alias("mean"),
        var_pop("size").alias("variance"),
    )


def _amount_anomaly_score() -> Column:
    """Score the log amount against the sender's other payments in the same currency, using Student-t tails."""
    n = col("n")
    # Leave the payment out of the sum of squares so an outlier cannot mask itself by inflating the variance.
    own_sum_squares = zeroifnull(
        try_divide(n * (col("size") - col("mean")) ** 2, n - 1)
    )
    other_sum_squares = (
        n * col("variance") - own_sum_squares + _PRIOR_PAYMENTS * _PRIOR_VARIANCE
    )
    return (n - 1 + _PRIOR_PAYMENTS) / 2 * log1p(own_sum_squares / other_sum_squares)
