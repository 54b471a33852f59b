"""SQL expressions for capture timestamps in Unix epoch nanoseconds (UTC), independent of the session time zone."""

from __future__ import annotations

SECOND_NS = 10**9
DAY_SECONDS = 86_400


def floor_div(value: str, divisor: int) -> str:
    """Divide and round toward negative infinity, unlike ``div``, which truncates toward zero."""
    return f"(({value} - pmod({value}, {divisor})) div {divisor})"


def period_start(window_seconds: int) -> str:
    """Return the start of the tumbling window containing the packet's timestamp, in epoch seconds."""
    return f"({floor_div('ts_ns', window_seconds * SECOND_NS)} * {window_seconds})"


CAPTURE_DAY = f"int({floor_div('ts_ns', DAY_SECONDS * SECOND_NS)})"
