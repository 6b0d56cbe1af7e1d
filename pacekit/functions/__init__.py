"""Column expressions: tolerant parsing of dirty text and derived result values."""

from pacekit.functions.parse import (
    age_at_event,
    distance_km,
    int_from_double,
    is_decimal_text,
    iso_date_year,
    speed_from_text,
)
from pacekit.functions.bands import performance_band

__all__ = [
    "age_at_event",
    "distance_km",
    "int_from_double",
    "is_decimal_text",
    "iso_date_year",
    "performance_band",
    "speed_from_text",
]
