"""Load timestamps. Every job takes its timestamp as an argument so that loads are reproducible."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

# Simulated run timestamp that keeps the results of the predefined queries deterministic.
REPLAY_START = datetime(2025, 2, 1)
REPLAY_STEP = timedelta(hours=1)


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime, as stored in the warehouse."""
    return datetime.now(UTC).replace(tzinfo=None)


def as_date(value: date | str | None) -> date:
    """Coerce a date or YYYY-MM-DD string to a date, defaulting to today in UTC."""
    if value is None:
        return utc_now().date()
    return date.fromisoformat(value) if isinstance(value, str) else value


def schedule_loads(
    days: Iterable[date], start: datetime = REPLAY_START
) -> dict[date, datetime]:
    """Assign load timestamps one hour apart, in ascending date order."""
    return {
        day: start + offset * REPLAY_STEP
        for offset, day in enumerate(sorted(days), start=1)
    }


def schedule_loads_ending_now(days: Iterable[date]) -> dict[date, datetime]:
    """Assign distinct load timestamps to a batch of dates, none later than the current time."""
    days_desc = sorted(days, reverse=True)
    now = utc_now()
    return {
        day: now - timedelta(microseconds=offset)
        for offset, day in enumerate(days_desc)
    }
