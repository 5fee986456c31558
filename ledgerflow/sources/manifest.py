"""Versioned manifests listing the data folders that make up a table."""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass, field, replace
from datetime import date
from typing import NamedTuple

from ledgerflow.days import Days
from ledgerflow.sources.folder import Folder


class CommitMarker(NamedTuple):
    """An idempotency key. A commit is skipped if the writer's previous commit had the same token."""

    writer: str
    token: str


@dataclass(frozen=True)
class Batch:
    """The output folder of one Spark write, the version that added it, and its active days.

    Each day has its own partition folder, unless all are compacted into the partition for the date ``unit``.
    """

    folder: str
    version: int
    days: tuple[date | None, ...]
    unit: date | None = None


@dataclass(frozen=True)
class Manifest:
    """One version of a table. ``marks`` maps each writer to its last committed token."""

    version: int = 0
    batches: tuple[Batch, ...] = ()
    marks: dict[str, str] = field(default_factory=dict)

    @classmethod
    def latest(cls, folder: Folder) -> Manifest:
        """Load the latest manifest. Versions are contiguous, so a binary search avoids listing them all."""
        upper_bound = 1
        while folder.exists(_file_name(upper_bound)):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not folder.exists(_file_name(number)),
        )
        if version == 0:
            return cls()
        payload = json.loads(folder.read_text(_file_name(version)))
        batches = tuple(
            Batch(
                batch["folder"],
                batch["version"],
                tuple(map(_day, batch["days"])),
                _day(batch.get("unit")),
            )
            for batch in payload["batches"]
        )
        return cls(payload["version"], batches, payload["marks"])

    def publish(self, folder: Folder) -> None:
        """Commit this manifest as the current version. Fail if another writer already committed that version."""
        payload = {
            "version": self.version,
            "batches": [vars(batch) for batch in self.batches],
            "marks": self.marks,
        }
        folder.publish_text(
            _file_name(self.version), json.dumps(payload, default=date.isoformat)
        )

    def has(self, marker: CommitMarker | None) -> bool:
        """Return whether ``marker`` matches its writer's last commit."""
        return marker is not None and self.marks.get(marker.writer) == marker.token

    def batches_without(self, days: Days) -> tuple[Batch, ...]:
        trimmed = (
            replace(b, days=tuple(day for day in b.days if day not in days))
            for b in self.batches
        )
        return tuple(batch for batch in trimmed if batch.days)


def _day(text: str | None) -> date | None:
    return text and date.fromisoformat(text)


def _file_name(version: int) -> str:
    return f"{version:012d}.json"
