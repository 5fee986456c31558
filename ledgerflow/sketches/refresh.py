"""Incremental refresh of a warehouse's summary tables from its detail table."""

from __future__ import annotations

from ledgerflow.schema import DDS_OPERATIONS
from ledgerflow.sketches.key_filter import KEY_FILTER, build_key_filter
from ledgerflow.sketches.senders import SENDER_SKETCHES, daily_sender_sketches
from ledgerflow.sources.manifest import CommitMarker
from ledgerflow.sources.warehouse import Warehouse

_SUMMARIES = {SENDER_SKETCHES: daily_sender_sketches, KEY_FILTER: build_key_filter}
_WRITER = "detail_version"


def refresh_summaries(warehouse: Warehouse) -> None:
    """Rebuild the sender sketches and the key filter for detail partitions that changed since the last run."""
    detail_table = warehouse[DDS_OPERATIONS]
    marker = CommitMarker(_WRITER, str(detail_table.version()))
    for spec, build_summary in _SUMMARIES.items():
        summary_table = warehouse[spec]
        changed_days = detail_table.days(
            since=int(summary_table.last_token(_WRITER) or 0)
        )
        deleted_days = summary_table.days() - detail_table.days()
        summary_table.replace_days(
            changed_days | deleted_days,
            build_summary(detail_table.read(changed_days)),
            marker,
        )
