"""Connected components of accounts linked directly or indirectly by transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerflow.domain import RECIPIENT, SENDER
from ledgerflow.graph.connectivity import connected_components
from ledgerflow.graph.contraction import label_groups
from ledgerflow.operators.payments import filter_completed_transfers


def transfer_components(operations: DataFrame) -> DataFrame:
    """Return each account in the transfer graph with its component's ID (smallest account number) and size."""
    components = connected_components(
        filter_completed_transfers(operations).select(SENDER, RECIPIENT)
    )
    return label_groups(components.toDF("node", "target")).toDF(
        "account_number", "component", "component_size"
    )
