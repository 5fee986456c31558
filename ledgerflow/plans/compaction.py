"""Small-file compaction: merge each day's batches and repartition older days by age tier."""

from __future__ import annotations

import hashlib
import json
from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import when

from ledgerflow.functions.times import truncate_to_period
from ledgerflow.schema import STORED_TABLES, FileLayout, TableSpec, optional
from ledgerflow.session import run_concurrently
from ledgerflow.sources.manifest import CommitMarker
from ledgerflow.sources.table import DayTable
from ledgerflow.sources.warehouse import Warehouse

_WRITER = "compaction"


def compact_days(table: DayTable, max_loads: int = 1) -> set[date | None]:
    """Compact days that span more than ``max_loads`` batch folders and return those days.

    Every append adds files, so streaming or frequent late loads produce many small files.
    Compaction does not change any rows.
    """
    loads_per_day = Counter(
        day
        for batch in table.manifest().batches
        if not batch.unit
        for day in batch.days
    )
    fragmented_days = {day for day, count in loads_per_day.items() if count > max_loads}
    if fragmented_days:
        table.replace_days(fragmented_days, table.read(fragmented_days))
        table.reclaim()
    return fragmented_days


@dataclass(frozen=True)
class AgeTiers:
    """Partition granularity by age: daily for ``months`` calendar months, monthly for ``years`` calendar years, then yearly."""

    as_of: date
    months: int = 3
    years: int = 2

    @property
    def years_end(self) -> date:
        """Exclusive upper bound of the yearly tier."""
        return date(self.as_of.year - self.years + 1, 1, 1)

    @property
    def months_end(self) -> date:
        """Exclusive upper bound of the monthly tier, where daily partitions begin."""
        year, month = divmod(self.as_of.year * 12 + self.as_of.month - self.months, 12)
        return date(year, month + 1, 1)

    def unit(self, day: date | None) -> tuple[str, date | None]:
        """Return the tier and period start date for ``day``."""
        if day and day < self.years_end:
            return "year", day.replace(month=1, day=1)
        if day and day < self.months_end:
            return "month", day.replace(day=1)
        return "day", day

    def labels(self, time_column: str) -> dict[str, Column]:
        """Return the ``tier`` and ``period`` column expressions derived from ``time_column``."""
        day = truncate_to_period(time_column, "day")
        tier = (
            when(day < self.years_end, "year")
            .when(day < self.months_end, "month")
            .otherwise("day")
        )
        period = when(tier == "year", truncate_to_period(day, "year")).when(
            tier == "month", truncate_to_period(day, "month")
        )
        return {"tier": tier, "period": period.otherwise(day)}


def compact_by_age_in_place(warehouse: Warehouse, tiers: AgeTiers) -> None:
    """Repartition the five live tables by age tier, atomically per table and without keeping a second copy.

    Jobs still read and write by day. Late rows and overwritten days are stored separately until the next run.
    """

    def compact_table(spec: TableSpec) -> None:
        warehouse[spec].group_days(
            lambda day: tiers.unit(day)[1], tiers.labels(spec.time_column)["period"]
        )

    run_concurrently(
        warehouse.spark, *(partial(compact_table, spec) for spec in STORED_TABLES)
    )


def get_archive_spec(spec: TableSpec) -> TableSpec:
    """Return the spec of a table's compacted archive, partitioned by period start date."""
    fields = spec.fields + optional(tier="string", period="date")
    return TableSpec(
        f"{spec.name}_by_age",
        fields,
        "period",
        sort_by=(spec.time_column,),
        layout=FileLayout.RANGED,
    )


def compact_by_age(warehouse: Warehouse, spec: TableSpec, tiers: AgeTiers) -> DayTable:
    """Incrementally refresh the table's archive and return it. The source table is not modified.

    A period is rewritten only if its tier or source batch folders have changed since the last run.
    """
    table = warehouse[spec]
    archive = warehouse[get_archive_spec(spec)]
    period_hashes = defaultdict(hashlib.sha256)
    for batch in table.manifest().batches:
        for day in batch.days:
            tier, period = tiers.unit(day)
            period_hashes[period].update(f"{tier} {batch.folder} {day}".encode())
    digests = {
        str(period): hasher.hexdigest() for period, hasher in period_hashes.items()
    }
    last_digests = json.loads(archive.last_token(_WRITER) or "{}")

    stale_periods = {
        p
        for p in period_hashes.keys() | archive.days()
        if digests.get(str(p)) != last_digests.get(str(p))
    }
    source_df = table.read(
        {day for day in table.days() if tiers.unit(day)[1] in stale_periods}
    )
    archive.replace_days(
        stale_periods,
        source_df.withColumns(tiers.labels(spec.time_column)),
        CommitMarker(_WRITER, json.dumps(digests)),
    )
    archive.reclaim()
    return archive
