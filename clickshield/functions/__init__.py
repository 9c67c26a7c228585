"""Column expressions: calendar parts, event-time conversion, bit narrowing."""

from clickshield.functions.calendar import (
    calendar_parts,
    clock_parts,
    event_time,
    parse_click_time,
    wall_clock,
)
from clickshield.functions.numeric import round_half_even, wrap_unsigned

__all__ = [
    "calendar_parts",
    "clock_parts",
    "event_time",
    "parse_click_time",
    "round_half_even",
    "wall_clock",
    "wrap_unsigned",
]
