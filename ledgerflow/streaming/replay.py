"""Replay historical data through a streaming job for backfills and trial runs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.times import time_literal
from ledgerflow.schema import TableSpec
from ledgerflow.session import run_concurrently
from ledgerflow.sources.folder import Folder
from ledgerflow.sources.warehouse import Warehouse
from ledgerflow.streaming.runtime import deliver, read_inbox


def split_into_waves(
    df: DataFrame, time_column: str, num_waves: int
) -> list[DataFrame]:
    """Split ``df`` chronologically into ``num_waves`` chunks of similar size, some of which may be empty.

    Rows with the same timestamp go into the same wave, and rows with a null timestamp go into the first.
    """
    timestamp = col(time_column)
    percentiles = [wave / num_waves for wave in range(1, num_waves + 1)]
    (upper_bounds,) = df.agg(
        percentile_approx(timestamp, percentiles, accuracy=100)
    ).first()
    if upper_bounds is None:
        upper_bounds = [datetime.max] * num_waves
    cutoffs = [time_literal(bound) for bound in (*upper_bounds[:-1], datetime.max)]
    first_wave_df = df.filter(timestamp.isNull() | (timestamp <= cutoffs[0]))
    return [
        first_wave_df,
        *(
            df.filter((timestamp > start) & (timestamp <= end))
            for start, end in pairwise(cutoffs)
        ),
    ]


def replay(
    job: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    waves_by_table: Mapping[TableSpec, Sequence[DataFrame]],
) -> None:
    """Deliver the inputs one wave at a time, restarting ``job(warehouse, *streams)`` after each wave."""
    spark = warehouse.spark
    inboxes = {
        spec: f"{warehouse.streams_folder}/inbox/{spec.name}" for spec in waves_by_table
    }
    for wave_dfs in zip(*waves_by_table.values()):
        run_concurrently(
            spark,
            *(
                partial(deliver, df, inbox)
                for df, inbox in zip(wave_dfs, inboxes.values())
            ),
        )
        job(
            warehouse,
            *(read_inbox(spark, inbox, spec) for spec, inbox in inboxes.items()),
        ).awaitTermination()


def process_backlog(
    job: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    inboxes: Mapping[TableSpec, str],
    max_loads: int,
) -> None:
    """Run ``job`` over a backlog in name order, with at most ``max_loads`` complete loads per inbox per batch.

    Spark's per-trigger limits are file-based and would split a load across batches. Instead, the stream is
    restarted for each group of load directories, and its checkpoint skips those already processed.
    """
    spark = warehouse.spark
    entries = {
        spec: sorted(Folder(spark, inbox).names()) for spec, inbox in inboxes.items()
    }
    load_dirs = {
        spec: [name for name in names if name[0] not in "_."]
        for spec, names in entries.items()
    }
    for start in range(0, max(map(len, load_dirs.values())), max_loads):
        # Fall back to the last load once an inbox is exhausted.
        groups = {
            spec: names[start : start + max_loads] or names[-1:] or ["*"]
            for spec, names in load_dirs.items()
        }
        streams = (
            read_inbox(spark, f"{inboxes[spec]}/{{{','.join(group)}}}", spec)
            for spec, group in groups.items()
        )
        job(warehouse, *streams).awaitTermination()
