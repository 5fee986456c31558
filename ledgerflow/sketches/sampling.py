"""Reproducible stratified samples for auditing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64

from ledgerflow.functions.times import truncate_to_period
from ledgerflow.operators.payments import done_rows
from ledgerflow.schema import PAYMENT_KEY

_STRATUM_KEY = ["month", "currency_code"]


def draw_audit_sample(
    operations: DataFrame, sample_size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample completed payments per month and currency without replacement, adding a sampling ``weight``.

    The rows with the lowest key hashes are selected, so the result is independent of input order and
    each input partition shuffles at most ``sample_size`` rows per stratum.
    """
    completed_df = done_rows(operations).withColumn(
        "month", truncate_to_period("day", "month")
    )
    window = Window.partitionBy(*_STRATUM_KEY).orderBy(
        xxhash64(lit(seed), *PAYMENT_KEY), *PAYMENT_KEY
    )
    sample_df = completed_df.withColumn("draw", row_number().over(window)).filter(
        col("draw") <= sample_size
    )
    stratum_sizes = completed_df.groupBy(*_STRATUM_KEY).agg(
        count("*").alias("stratum_rows")
    )
    weight = col("stratum_rows") / least("stratum_rows", lit(sample_size))
    return sample_df.join(stratum_sizes, _STRATUM_KEY).select(
        *_STRATUM_KEY,
        "draw",
        "stratum_rows",
        weight.alias("weight"),
        *PAYMENT_KEY,
        "amount",
    )
