"""Sender segmentation by mix of payment types."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, lit

from ledgerflow.domain import BILL, CASH_OUT, PURCHASE, SENDER, TRANSFER
from ledgerflow.functions.predicates import has_type
from ledgerflow.operators.payments import done_rows
from ledgerflow.scratch import materialize
from ledgerflow.session import run_concurrently

_SHARE_COLUMNS = {
    f"{payment_type}_share": payment_type
    for payment_type in (PURCHASE, TRANSFER, BILL, CASH_OUT)
}


def segment_senders(
    operations: DataFrame, num_segments: int = 4, num_restarts: int = 4
) -> DataFrame:
    """Return each sender's shares of four payment types and its k-means ``segment``.

    Senders with identical shares are clustered as one weighted point. A single run may converge to a
    poor local optimum, so the lowest-cost model from ``num_restarts`` seeded runs is used.
    """
    shares = (
        count_if(has_type(payment_type)) / count("*")
        for payment_type in _SHARE_COLUMNS.values()
    )
    sender_shares = materialize(
        done_rows(operations).groupBy(SENDER).agg(*shares).toDF(SENDER, *_SHARE_COLUMNS)
    )
    weighted_points = materialize(
        sender_shares.groupBy(*_SHARE_COLUMNS)
        .count()
        .sortWithinPartitions(*_SHARE_COLUMNS)
    )
    if weighted_points.count() < 2:
        return sender_shares.withColumn("segment", lit(0))

    assembler = VectorAssembler(inputCols=list(_SHARE_COLUMNS), outputCol="features")
    estimators = (
        KMeans(
            k=num_segments,
            seed=seed,
            weightCol="count",
            predictionCol="segment",
            maxIter=100,
            tol=1e-4,
        )
        for seed in range(num_restarts)
    )
    training_df = assembler.transform(weighted_points)
    models = run_concurrently(
        operations.sparkSession,
        *(partial(estimator.fit, training_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(sender_shares)).drop("features")
