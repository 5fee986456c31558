"""End-to-end pipeline from source through staging and detail to the mart, for one or more days.

Every key belongs to exactly one day, so a date range is processed in a single pass per layer and
gives the same result as running each day in sequence.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import partial

from ledgerflow.days import DayRange
from ledgerflow.plans.detail import load_detail
from ledgerflow.plans.mart import refresh_mart
from ledgerflow.plans.staging import Load, stage_source
from ledgerflow.schema import FEEDS
from ledgerflow.scratch import scratch_scope
from ledgerflow.session import run_concurrently
from ledgerflow.sources.extract import Source
from ledgerflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 60


class LayerFailed(Exception):
    """Raised when a layer fails again on retry. Downstream layers are not started."""


def stage_sources(
    warehouse: Warehouse,
    source: Source,
    days: DayRange,
    load: Load | None = None,
    via_files: bool = False,
) -> None:
    """Load payments and rates for ``days`` into staging concurrently."""
    jobs = (
        partial(stage_source, warehouse, feed, source, days, load, via_files)
        for feed in FEEDS
    )
    run_concurrently(warehouse.spark, *jobs)


def run_days(
    warehouse: Warehouse,
    source: Source,
    days: DayRange,
    via_files: bool = False,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> None:
    """Run all three layers for ``days``. Each layer starts only after the previous one succeeds."""
    warehouse.create_missing()
    layers = {
        "staging": partial(stage_sources, warehouse, source, days, Load(), via_files),
        "detail": partial(load_detail, warehouse, days),
        "mart": partial(refresh_mart, warehouse, days),
    }
    for name, run_layer in layers.items():
        with scratch_scope():
            _run_with_one_retry(name, run_layer, retry_delay)


def _run_with_one_retry(name: str, run_layer: Callable[[], None], delay: float) -> None:
    try:
        run_layer()
    except Exception:
        log.warning(
            "the %s layer failed; trying again in %s seconds",
            name,
            delay,
            exc_info=True,
        )
        time.sleep(delay)
        try:
            run_layer()
        except Exception as exc:
            raise LayerFailed(f"the {name} layer failed twice: {exc}") from exc
    log.info("the %s layer is loaded", name)
