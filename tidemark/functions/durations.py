"""Durations written as text, such as ``"10 seconds"``."""

from __future__ import annotations

# Microseconds per unit name accepted in duration strings.
_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def to_micros(duration: str | int | float) -> int:
    """Microseconds in a duration such as ``"10 seconds"`` or ``"1 hour 30 minutes"``.

    A number is taken as seconds.
    """
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    words = duration.replace(",", " ").split()
    if len(words) % 2:
        raise ValueError(f"not a duration: {duration!r}")
    total = 0
    for amount, unit in zip(words[::2], words[1::2]):
        unit = unit.lower().rstrip("s") if unit.lower() != "ms" else "millisecond"
        if unit not in _UNIT_MICROS:
            raise ValueError(f"unknown unit {unit!r} in {duration!r}")
        total += int(round(float(amount) * _UNIT_MICROS[unit]))
    return total
