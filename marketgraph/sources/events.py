"""The parsed event table and its validation.

An event is one user action on one listing. A permissive JSON reader never
rejects a row, so a parsed table can hold rows without an actor, a listing,
a seller, an action or a time. Those rows cannot be placed in a window or on
the graph: :func:`valid_events` keeps the rows that can, and
:func:`invalid_event_rows` reports the others with what they lack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from marketgraph.sources.tables import read_table

# The eight fields of an event, in their table order.
EVENT_FIELDS = (
    "event_time", "user_id", "user_city", "product_id",
    "product_cat", "seller_id", "action_type", "price",
)

# Fields without which an event is unusable.
REQUIRED_FIELDS = ("event_time", "user_id", "product_id", "seller_id", "action_type")

# Fixed schema of an event as it lands in JSON; ``timestamp`` becomes ``event_time``.
EVENT_SCHEMA = StructType([
    StructField("timestamp", TimestampType(), True),
    StructField("user_id", StringType(), True),
    StructField("user_city", StringType(), True),
    StructField("product_id", StringType(), True),
    StructField("product_cat", StringType(), True),
    StructField("seller_id", StringType(), True),
    StructField("action_type", StringType(), True),
    StructField("price", DoubleType(), True),
])

# Schema of the parsed event table, with the landing file and its arrival time.
LISTING_EVENTS_SCHEMA = StructType([
    StructField("event_time", TimestampType(), True),
    StructField("user_id", StringType(), True),
    StructField("user_city", StringType(), True),
    StructField("product_id", StringType(), True),
    StructField("product_cat", StringType(), True),
    StructField("seller_id", StringType(), True),
    StructField("action_type", StringType(), True),
    StructField("price", DoubleType(), True),
    StructField("source_file", StringType(), True),
    StructField("arrival_time", TimestampType(), True),
])


def read_listing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed event table ``listing_events`` of a dataset folder."""
    return read_table(spark, tables_dir, "listing_events")


def is_valid(prefix: str = "") -> Column:
    """True when every required field is present."""
    cond = None
    for name in REQUIRED_FIELDS:
        c = F.col(f"{prefix}{name}").isNotNull()
        cond = c if cond is None else cond & c
    return cond


def valid_events(events: DataFrame) -> DataFrame:
    """Rows that have every required field. The filter is pushed to the Parquet scan."""
    return events.where(is_valid())


def invalid_event_rows(events: DataFrame) -> DataFrame:
    """Rows missing at least one required field, with the names of the missing fields."""
    missing = F.array_compact(F.array(*[
        F.when(F.col(name).isNull(), F.lit(name)) for name in REQUIRED_FIELDS
    ]))
    return events.where(~is_valid()).withColumn("missing_fields", missing)
