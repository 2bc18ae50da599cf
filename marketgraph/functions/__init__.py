"""Column expressions shared by the operators."""

from marketgraph.functions.calendar import epoch_seconds_floor, hms_utc, utc_day, utc_hour_start

__all__ = [
    "epoch_seconds_floor",
    "hms_utc",
    "utc_day",
    "utc_hour_start",
]
