"""Data quality reports over the parsed event table: repeats and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph import config
from marketgraph.functions.calendar import utc_day
from marketgraph.sources.events import EVENT_FIELDS


def duplicate_event_rows(events: DataFrame) -> DataFrame:
    """Identical event records seen more than once, with copies, files and arrival span.

    Grouping treats nulls as equal, so garbage rows (all fields null) form a
    group too.
    """
    return (
        events.groupBy(*EVENT_FIELDS)
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("source_file").alias("files"),
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
        )
        .where(F.col("occurrences") > 1)
    )


def lateness_seconds() -> F.Column:
    """Arrival minus event time, in seconds with microsecond precision."""
    return (F.unix_micros(F.col("arrival_time")) - F.unix_micros(F.col("event_time"))) / F.lit(1_000_000.0)


def late_arrival_report(events: DataFrame, delay_seconds: int = config.WATERMARK_DELAY_SECONDS,
                        very_late_seconds: int = 3_600) -> DataFrame:
    """Per UTC day of event time: rows, rows later than the watermark delay, very late rows, max lateness."""
    late = lateness_seconds()
    return (
        events.withColumn("_lateness", late)
        .groupBy(utc_day(F.col("event_time")).alias("event_day"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("_lateness") > delay_seconds).cast("long").alias("late_rows"),
            F.count_if(F.col("_lateness") > very_late_seconds).cast("long").alias("very_late_rows"),
            F.max("_lateness").alias("max_lateness_seconds"),
        )
    )
