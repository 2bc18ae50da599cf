"""UTC calendar helpers that do not depend on the session time zone.

Reports group by UTC day and hour. ``to_date`` and ``date_trunc`` follow
``spark.sql.session.timeZone``; these expressions work on epoch microseconds
instead, so the same job gives the same days on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_US_PER_SECOND = 1_000_000
_US_PER_HOUR = 3_600 * _US_PER_SECOND
_US_PER_DAY = 86_400 * _US_PER_SECOND


def _floor_div(value: Column, step: int) -> Column:
    return F.floor(value / F.lit(step)).cast("long")


def utc_day(ts: Column) -> Column:
    """Calendar day (UTC) of a timestamp, as a DATE."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), _US_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.timestamp_micros(_floor_div(F.unix_micros(ts), _US_PER_HOUR) * F.lit(_US_PER_HOUR))


def epoch_seconds_floor(ts: Column, step_seconds: int) -> Column:
    """Start (epoch-aligned) of the ``step_seconds`` bucket holding ``ts``, as a timestamp."""
    step = step_seconds * _US_PER_SECOND
    return F.timestamp_micros(_floor_div(F.unix_micros(ts), step) * F.lit(step))


def hms_utc(ts: Column) -> Column:
    """``HH:mm:ss`` (24-hour, UTC) of a timestamp; null stays null."""
    secs = F.pmod(_floor_div(F.unix_micros(ts), _US_PER_SECOND), F.lit(86_400))
    return F.when(
        ts.isNotNull(),
        F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                        ((secs % 3600) / 60).cast("int"), (secs % 60).cast("int")),
    )
