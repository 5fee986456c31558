"""Business day ranges and filters. All data is extracted, stored and reloaded by business day."""

from __future__ import annotations

import re
from collections.abc import Container, Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ledgerflow.domain import FIRST_BUSINESS_DAY
from ledgerflow.functions.times import to_day, time_literal

# A ``DayRange`` or a set of days. ``None`` represents rows with a null timestamp.
Days = Container[date | None]


def parse_day(text: str) -> date:
    """Parse a ``yyyy-MM-dd`` date, raising ``ValueError`` for any other input."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"a day is written as yyyy-MM-dd, not {text!r}")
    return date.fromisoformat(text)


def count_rows_per_day(df: DataFrame, time_column: str) -> dict[date | None, int]:
    """Return the row count for each day. The result has one row per day, so it is safe to collect."""
    return dict(df.groupBy(to_day(time_column)).count().collect())


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``. Null timestamps never match a range."""

    first: date = date.min
    last: date = date.max

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def only(cls, day: date) -> DayRange:
        return cls(day, day)

    @classmethod
    def before(cls, day: date) -> DayRange:
        return cls(last=day - timedelta(days=1))

    @property
    def start(self) -> datetime | None:
        """The inclusive lower bound (midnight at the start of ``first``), or ``None`` if unbounded."""
        return (
            datetime.fromordinal(self.first.toordinal())
            if self.first > date.min
            else None
        )

    @property
    def end(self) -> datetime | None:
        """The exclusive upper bound (midnight after ``last``), or ``None`` if unbounded."""
        return (
            datetime.fromordinal(self.last.toordinal() + 1)
            if self.last < date.max
            else None
        )

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.first <= day <= self.last

    def covers(self, time_column: str) -> Column:
        """Build a range filter on ``time_column``, using plain comparisons to allow predicate pushdown."""
        timestamp = col(time_column)
        condition = timestamp.isNotNull()
        if self.start:
            condition &= timestamp >= time_literal(self.start)
        if self.end:
            condition &= timestamp < time_literal(self.end)
        return condition


def is_on_days(time_column: str, days: Iterable[date | None]) -> Column:
    """Match timestamps that fall on any of ``days``. Includes a min/max range filter to allow data skipping."""
    non_null_days = set(days) - {None}
    if not non_null_days:
        return lit(False)
    return DayRange(min(non_null_days), max(non_null_days)).covers(
        time_column
    ) & to_day(time_column).isin(non_null_days)


EVERY_DAY = DayRange()
BUSINESS_DAYS = DayRange(first=FIRST_BUSINESS_DAY)
