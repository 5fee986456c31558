"""Entry points for running approximate queries and sampling against a folder of tables or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.domain import RECIPIENT
from ledgerflow.schema import DDS_OPERATIONS, SRC_TRANSACTIONS, STG_TRANSACTIONS
from ledgerflow.sketches import distributions, key_filter, sampling, senders
from ledgerflow.sources.table import collect_partition_days
from ledgerflow.sources.warehouse import load, load_detail_layer, create_sandbox


def approx_sender_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sender sketches per day and currency, and roll them up into daily, weekly and monthly estimates."""
    sketch_table = create_sandbox(spark, data_dir)[senders.SENDER_SKETCHES]
    sketch_table.reset(
        senders.daily_sender_sketches(load(spark, data_dir, DDS_OPERATIONS))
    )
    return senders.roll_up_senders(sketch_table.read())


def approx_sender_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of senders shared by each pair of currencies."""
    return senders.estimate_sender_overlap(load(spark, data_dir, DDS_OPERATIONS))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of each day's converted payment amounts."""
    return distributions.daily_amount_quantiles(*load_detail_layer(spark, data_dir))


def approx_heavy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recipients that account for at least 0.5% of source payments."""
    return distributions.heavy_values(
        load(spark, data_dir, SRC_TRANSACTIONS), RECIPIENT
    )


def screen_known_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the detail table's keys, and flag staged keys that may already be loaded."""
    filter_table = create_sandbox(spark, data_dir)[key_filter.KEY_FILTER]
    filter_table.reset(
        key_filter.build_key_filter(load(spark, data_dir, DDS_OPERATIONS))
    )
    staged = load(spark, data_dir, STG_TRANSACTIONS)
    return key_filter.probe_key_filter(
        staged, filter_table.read(collect_partition_days(staged, STG_TRANSACTIONS))
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 25 completed payments per month and currency for audit, with weights for estimating totals."""
    return sampling.draw_audit_sample(load(spark, data_dir, DDS_OPERATIONS))
