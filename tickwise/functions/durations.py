"""Duration strings ("5 seconds", "30 minutes", "4 hours") as whole microseconds."""

from __future__ import annotations

import re

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def micros(duration: str | int) -> int:
    """Microseconds in a duration such as "10 seconds" or "1 hour 30 minutes".

    An int is taken as microseconds already.
    """
    if isinstance(duration, int):
        return duration
    total = 0
    parts = re.findall(r"(\d+)\s*([a-z]+?)s?\b", duration.strip().lower())
    if not parts:
        raise ValueError(f"not a duration: {duration!r}")
    for amount, unit in parts:
        if unit not in _UNITS:
            raise ValueError(f"unknown unit {unit!r} in {duration!r}")
        total += int(amount) * _UNITS[unit]
    if total <= 0:
        raise ValueError(f"duration must be positive: {duration!r}")
    return total
