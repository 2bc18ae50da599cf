"""Window metrics, exact money rounding and time helpers."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from pyspark.sql import functions as F

from marketgraph.functions.calendar import hms_utc, utc_day, utc_hour_start
from tests.helpers import  ts

# Expected sliding-window metrics of the golden fixture:
# (window_start, category, action, count, avg, total, users, sellers).
EXPECTED = {
    ("11:59:30", "Maison", "AIME"): (2, 250000.00, 500000.00, 1, 1),
    ("12:00:00", "Maison", "AIME"): (3, 250000.00, 500000.00, 2, 2),
    ("12:00:00", "Studio", "VOUT"): (1, 90000.50, 90000.50, 1, 1),
    ("12:00:30", "Loft", "VOUT"): (1, None, None, 1, 1),
    ("12:00:30", "Maison", "AIME"): (1, None, None, 1, 1),
    ("12:00:30", "Parking", "ACHAT"): (1, 12000.00, 12000.00, 1, 1),
    ("12:00:30", "Studio", "VOUT"): (1, 90000.50, 90000.50, 1, 1),
    ("12:01:00", "Loft", "VOUT"): (1, None, None, 1, 1),
    ("12:01:00", "Parking", "ACHAT"): (1, 12000.00, 12000.00, 1, 1),
}


def _half_away(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def test_calendar_helpers_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(ts("2024-03-31 23:59:59.5"),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_day(F.col("t")).alias("d"), hms_utc(F.col("t")).alias("h"),
                        F.unix_micros(utc_hour_start(F.col("t"))).alias("hour_us")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["d"] == dt.date(2024, 3, 31)
    assert row["h"] == "23:59:59"
    assert row["hour_us"] == int(ts("2024-03-31 23:00:00").timestamp()) * 1_000_000
