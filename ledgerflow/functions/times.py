"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``unix_micros`` use the session time zone and shift timestamps
that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    extract,
    floor,
    inline,
    lit,
    make_dt_interval,
    overlay,
    sequence,
    struct,
    trunc,
    when,
)


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def time_literal(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal. Plain ``F.lit`` would apply the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_day(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def truncate_to_period(timestamp: Column | str, grain: str) -> Column:
    """Truncate ``timestamp`` to the start date of its day, week (Monday), month, quarter or year."""
    return to_day(timestamp) if grain == "day" else trunc(to_day(timestamp), grain)


def explode_periods(timestamp: Column | str, grains: tuple[str, ...]) -> Column:
    """Generate one ``(grain, period_start)`` row per grain."""
    periods = [
        struct(
            lit(g).alias("grain"),
            truncate_to_period(timestamp, g).alias("period_start"),
        )
        for g in grains
    ]
    return inline(array(*periods))


def explode_days(first_day: Column, last_day: Column) -> Column:
    """Generate one row per day from ``first_day`` through ``last_day``, or none if ``last_day`` is earlier or null."""
    return explode(when(first_day <= last_day, sequence(first_day, last_day)))


def round_time(timestamp: Column, precision: int) -> Column:
    """Round half up to ``precision`` fractional-second digits. The result may roll over into the next day."""
    second = extract(lit("second"), timestamp)
    return timestamp + make_dt_interval(secs=F.round(second, precision) - second)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double, including fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(19,6)").cast("double")


def time_slot_index(timestamp: Column | str, slot_duration: timedelta) -> Column:
    """Return the index of the fixed-width slot containing ``timestamp``. Slot duration uses whole seconds."""
    seconds = (_to_column(timestamp) - time_literal(datetime.min)).cast("bigint")
    return floor(seconds / int(slot_duration.total_seconds()))


def format_time(timestamp: Column) -> Column:
    """Format ``timestamp`` as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    return overlay(lit("0000-00-00 00:00:00.000000"), timestamp.cast("string"), 1)
