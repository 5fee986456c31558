"""Route staged payments by lateness, retaining late-arriving rows for reprocessing instead of dropping them."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.operators.ordered import previous_max, add_window_aggregates
from ledgerflow.schema import STG_TRANSACTIONS, TableSpec, optional
from ledgerflow.scratch import materialize
from ledgerflow.session import run_concurrently
from ledgerflow.sources.manifest import CommitMarker
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.streaming.runtime import start_job

ROUTES = {
    route: replace(STG_TRANSACTIONS, name=f"routed_{route}")
    for route in ("on_time", "late", "undated")
}
SEEN_LOADS = TableSpec(
    "routed_loads", optional(loaded_at="timestamp_ntz", latest_dt="timestamp_ntz")
)


def route_late_rows(
    warehouse: Warehouse,
    staged: DataFrame,
    tolerance: timedelta = timedelta(hours=48),
    every: str | None = None,
) -> StreamingQuery:
    """Append each row to the on-time, late or undated table.

    A row is late if it is more than ``tolerance`` behind the maximum event time of all earlier loads.
    Unlike Spark's watermark, this threshold advances per load rather than per micro-batch, so the result
    does not depend on how loads are batched.
    """

    def write_batch(batch_df: DataFrame, marker: CommitMarker) -> None:
        seen_loads_table = warehouse[SEEN_LOADS]
        event_time = col("transaction_dt")
        is_late = col("high_water") - event_time > lit(tolerance)
        route = (
            when(event_time.isNull(), "undated")
            .when(is_late, "late")
            .otherwise("on_time")
        )
        loads_df = materialize(_with_high_watermark(batch_df, seen_loads_table.read()))
        joined_df = batch_df.join(loads_df, "loaded_at")
        run_concurrently(
            warehouse.spark,
            partial(seen_loads_table.replace_days, seen_loads_table.days(), loads_df),
            *(
                partial(warehouse[spec].append, joined_df.filter(route == name), marker)
                for name, spec in ROUTES.items()
            ),
        )

    return start_job("route_late_rows", staged, warehouse, write_batch, every)


def _with_high_watermark(batch_df: DataFrame, seen_loads_df: DataFrame) -> DataFrame:
    """Return each load so far with its max event time (``latest_dt``) and that of earlier loads (``high_water``)."""
    event_times_df = batch_df.select(
        "loaded_at", col("transaction_dt").alias("latest_dt")
    ).unionByName(seen_loads_df)
    loads_df = event_times_df.groupBy("loaded_at").agg(
        F.max("latest_dt").alias("latest_dt")
    )
    return add_window_aggregates(
        loads_df, [], ["loaded_at"], high_water=previous_max(col("latest_dt"))
    )
