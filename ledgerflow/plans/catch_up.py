"""Incrementally load the detail and mart layers from staging, with checkpoints to resume after a restart."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from typing import NamedTuple

from ledgerflow.days import BUSINESS_DAYS
from ledgerflow.plans.detail import load_operations, load_rates
from ledgerflow.plans.mart import refresh_mart
from ledgerflow.schema import (
    DDS_CURRENCIES,
    DDS_OPERATIONS,
    STG_CURRENCIES,
    STG_TRANSACTIONS,
    TableSpec,
)
from ledgerflow.sources.warehouse import Versions, Warehouse

log = logging.getLogger(__name__)


class Step(NamedTuple):
    """The load step for one table. ``run`` receives the last processed versions of its ``inputs``."""

    name: str
    inputs: tuple[TableSpec, ...]
    run: Callable[[Warehouse, Versions], None]


def _load_new_operations(warehouse: Warehouse, done: Versions) -> None:
    load_operations(
        warehouse, warehouse[STG_TRANSACTIONS].read(since=done[STG_TRANSACTIONS.name])
    )


def _load_new_rates(warehouse: Warehouse, done: Versions) -> None:
    load_rates(
        warehouse, warehouse[STG_CURRENCIES].read(since=done[STG_CURRENCIES.name])
    )


def _refresh_changed_days(warehouse: Warehouse, done: Versions) -> None:
    changed_days = (
        day
        for spec in (DDS_OPERATIONS, DDS_CURRENCIES)
        for day in warehouse[spec].days(since=done[spec.name])
    )
    refresh_mart(warehouse, {day for day in changed_days if day in BUSINESS_DAYS})


STEPS = (
    Step("operations", (STG_TRANSACTIONS,), _load_new_operations),
    Step("rates", (STG_CURRENCIES,), _load_new_rates),
    Step("mart", (DDS_OPERATIONS, DDS_CURRENCIES), _refresh_changed_days),
)


def catch_up(warehouse: Warehouse, stop_after: str | None = None) -> list[str]:
    """Process each step's new input since its last checkpoint and return the completed milestones.

    Each step has the milestones ``"<name> written"`` and ``"<name> recorded"``; ``stop_after`` ends
    the run at one of them. Steps are idempotent, so one that was written but not checkpointed is safely rerun.
    """
    completed_milestones = []
    for milestone in _run_pending_steps(warehouse):
        log.info("catch-up: %s", milestone)
        completed_milestones.append(milestone)
        if milestone == stop_after:
            break
    return completed_milestones


def _run_pending_steps(warehouse: Warehouse) -> Iterator[str]:
    for step in STEPS:
        job_name = f"catch_up_{step.name}"
        current_versions = warehouse.versions(*step.inputs)
        processed_versions = warehouse.recorded(job_name) or dict.fromkeys(
            current_versions, 0
        )
        if processed_versions != current_versions:
            step.run(warehouse, processed_versions)
            yield f"{step.name} written"
            warehouse.record(job_name, current_versions)
            yield f"{step.name} recorded"
