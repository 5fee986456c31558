"""Graph queries over a warehouse or a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.graph import communities, components, cycles, rank, rate_chains, tracing
from ledgerflow.schema import DDS_OPERATIONS
from ledgerflow.sources.warehouse import load, load_detail_layer


def convert_by_rate_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert daily turnover using the shortest chain of that day's exchange rates."""
    return rate_chains.convert_by_rate_chains(*load_detail_layer(spark, data_dir))


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by completed transfers."""
    return components.transfer_components(load(spark, data_dir, DDS_OPERATIONS))


def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the transfer graph into communities of accounts that mostly pay one another."""
    return communities.transfer_communities(load(spark, data_dir, DDS_OPERATIONS))


def account_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's centrality in the graph of completed payments."""
    return rank.account_rank(load(spark, data_dir, DDS_OPERATIONS))


def trace_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace transfers forward in time from accounts with a blocked cash withdrawal."""
    operations = load(spark, data_dir, DDS_OPERATIONS)
    return tracing.trace_funds(operations, tracing.blocked_withdrawals(operations))


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds that return to the sender through two other accounts within a week."""
    return cycles.find_round_trips(load(spark, data_dir, DDS_OPERATIONS))
