"""Shared inputs and outputs of the named jobs.

Every job takes the folder of the dataset's Parquet tables. Jobs whose
purpose is to leave a table behind write it (Parquet) to ``output_dir`` when
given, else to a new folder under the session's checkpoint folder, and
return the written table read back, which also ends the lineage there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators.graph import Graph, build_graph
from marketgraph.session import scratch_dir
from marketgraph.sources.events import read_listing_events, valid_events

# DuckDB reference SQL: valid events and the graph they define, shared by the graph queries.
VALID_EVENTS_SQL = """
valid AS (
  SELECT * FROM listing_events
  WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
    AND seller_id IS NOT NULL AND action_type IS NOT NULL)"""

GRAPH_TABLES_SQL = """
vertices AS (
  SELECT user_id AS id, 'USER' AS type, user_city AS label FROM valid
  UNION SELECT seller_id, 'SELLER', seller_id FROM valid
  UNION SELECT product_id, 'PRODUCT', product_cat FROM valid),
edges AS (
  SELECT user_id AS src, product_id AS dst, action_type AS relationship FROM valid
  UNION ALL
  SELECT src, dst, 'PROPOSE' FROM (SELECT DISTINCT seller_id AS src, product_id AS dst FROM valid))"""

GRAPH_SQL = f"{VALID_EVENTS_SQL},{GRAPH_TABLES_SQL}"


def events_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events of a dataset folder."""
    return valid_events(read_listing_events(spark, tables_dir))


def graph_of(spark: SparkSession, tables_dir: str) -> Graph:
    """The interaction graph of a dataset folder's valid events."""
    return build_graph(events_of(spark, tables_dir))


def write_table(df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet table ``name`` and return it read back.

    An existing table at the target is never replaced: the write fails
    instead, so a job cannot destroy data it did not create.
    """
    spark = df.sparkSession
    base = output_dir or scratch_dir(spark, name)
    path = f"{base.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
