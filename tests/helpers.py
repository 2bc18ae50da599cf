"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketgraph.sources.events import LISTING_EVENTS_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC timestamp from ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def events_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Events from tuples of the eight event fields, plus optional source_file and arrival_time."""
    full = []
    for i, row in enumerate(rows):
        row = tuple(row)
        if len(row) == 8:
            row = row + (f"landing/f{i:05d}.json", row[0] or ts("2024-01-01 00:00:00"))
        full.append(row)
    return spark.createDataFrame(full, LISTING_EVENTS_SCHEMA)


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Rows as tuples, sorted with nulls first, for order-insensitive comparison."""
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, str(v)) for v in r))


# The six-event golden fixture: a repeated action, window-boundary times, null prices,
# a null city, conflicting labels and two components (all values made up for the tests).
GOLDEN = [
    (ts("2024-01-01 12:00:05"), "usr_0001", "Paris", "prod_0001", "Maison", "sel_0001", "AIME", 200000.00),
    (ts("2024-01-01 12:00:20"), "usr_0001", "Paris", "prod_0001", "Maison", "sel_0001", "AIME", 300000.00),
    (ts("2024-01-01 12:00:30"), "usr_0002", "Lyon", "prod_0001", "Maison", "sel_0002", "AIME", None),
    (ts("2024-01-01 12:00:45"), "usr_0001", "Nice", "prod_0002", "Studio", "sel_0001", "VOUT", 90000.50),
    (ts("2024-01-01 12:01:00"), "usr_0003", "Paris", "prod_0003", "Parking", "sel_0003", "ACHAT", 12000.00),
    (ts("2024-01-01 12:01:10"), "usr_0004", None, "prod_0003", "Loft", "sel_0003", "VOUT", None),
]
