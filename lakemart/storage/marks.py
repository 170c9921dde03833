"""The control table, which tracks the high watermark of each feed's last load."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from lakemart.session import create_local_dataframe
from lakemart.storage.table import ConcurrentWriteError, StoredTable, TableVersion

Watermark = datetime | int | str
WatermarkParser = Callable[[str], Watermark | None]


def parse_time_mark(text: str) -> datetime | None:
    """Parse an ISO timestamp to UTC, or return None if invalid. A value without an offset is assumed to be UTC."""
    if not re.match(r"\s*[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        timestamp = datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def parse_id_mark(text: str) -> int | None:
    """Parse a 64-bit integer, or return None if invalid."""
    is_valid = re.fullmatch(r"\s*[+-]?[0-9]{1,19}\s*", text) and abs(int(text)) < 2**63
    return int(text) if is_valid else None


def parse_file_date_mark(text: str) -> str | None:
    """Return ``text`` if it is eight digits (yyyyMMdd, which sorts chronologically as a string), otherwise None."""
    return text if re.fullmatch("[0-9]{8}", text) else None


def format_watermark(watermark: Watermark) -> str:
    """Digits, or a UTC time such as ``2026-12-01 09:41:07+00:00`` with microseconds if it has any."""
    return (
        watermark.astimezone(UTC).isoformat(sep=" ")
        if isinstance(watermark, datetime)
        else str(watermark)
    )


@dataclass(frozen=True)
class WatermarkEntry:
    """A feed's serialized watermark and the completion time of the load that set it."""

    text: str
    completed_at: datetime


def collect_watermark_entries(watermarks_df: DataFrame) -> dict[str, WatermarkEntry]:
    """Collect the control table's entries, keyed by table name. Safe to collect, as there is only one row per feed."""
    return {
        row.table_name: WatermarkEntry(
            row.watermark_value, row.completed_at.astimezone(UTC)
        )
        for row in watermarks_df.collect()
    }


class ControlTable:
    """Watermark store with one row per feed: ``table_name``, ``watermark_value`` as a string, and ``completed_at``."""

    def __init__(self, table: StoredTable):
        self.table = table
        self._lock = threading.RLock()
        self._seen: tuple[int, dict[str, WatermarkEntry]] = (0, {})

    def read(self) -> DataFrame:
        return self.table.read()

    def entry(self, name: str) -> WatermarkEntry | None:
        return self._entries(self.table.current()).get(name)

    def get(self, name: str, parse: WatermarkParser) -> Watermark | None:
        """Return a feed's watermark, or None if it is missing or can't be parsed."""
        entry = self.entry(name)
        return parse(entry.text) if entry else None

    def advance(
        self,
        name: str,
        parse: WatermarkParser,
        watermark: Watermark,
        completed_at: datetime,
    ) -> bool:
        """Store ``watermark`` if it is the feed's first or exceeds the current one. Returns whether it was stored.

        On a write conflict, the update is retried against the latest version, so no feed's watermark is lost.
        """
        with self._lock:
            while True:
                base = self.table.current()
                entries = self._entries(base)
                current_watermark = (
                    parse(entries[name].text) if name in entries else None
                )
                if current_watermark is not None and watermark <= current_watermark:
                    return False
                try:
                    self._replace(
                        base,
                        {
                            **entries,
                            name: WatermarkEntry(
                                format_watermark(watermark), completed_at
                            ),
                        },
                    )
                except ConcurrentWriteError:
                    continue
                return True

    def _entries(self, version: TableVersion) -> dict[str, WatermarkEntry]:
        with self._lock:
            if self._seen[0] != version.number:
                self._seen = (
                    version.number,
                    collect_watermark_entries(self.table.read(version)),
                )
            return self._seen[1]

    def _replace(self, base: TableVersion, entries: dict[str, WatermarkEntry]) -> None:
        rows = (
            (name, entry.text, entry.completed_at) for name, entry in entries.items()
        )
        new_version = self.table.replace(
            base,
            create_local_dataframe(self.table.spark, rows, base.schema).coalesce(1),
        )
        self._seen = (new_version.number, entries)
