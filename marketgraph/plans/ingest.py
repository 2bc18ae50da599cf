"""Named ingestion jobs: landed JSON Lines -> typed events and a quarantine.

The backfill job reads the raw lines table (one row per line of a landed
file), keeps only considered files, parses every line once and writes one
Parquet dataset partitioned by outcome, in a single pass: its
``outcome=valid`` partition is the events table and its
``outcome=rejected`` partition the quarantine (lines with their reason).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgraph.session import scratch_dir
from marketgraph.sources import json_lines as jl
from marketgraph.sources.tables import read_table


def read_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines of landed files: ``file_name, line_no, line, file_time``."""
    return read_table(spark, tables_dir, "event_lines")


def ingest_lines(lines: DataFrame, output_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse lines once and write them partitioned by outcome; returns the events and quarantine read back.

    One scan and one write, nothing cached: each line lands in exactly one
    of the two partitions, and each partition is read back with partition
    pruning.
    """
    spark = lines.sparkSession
    base = output_dir or scratch_dir(spark, "ingest")
    path = f"{base.rstrip('/')}/lines"
    split = jl.split_lines(lines)
    split.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    written = spark.read.schema(split.schema).parquet(path)
    return jl.valid_rows(written), jl.rejected_rows(written)


def json_batch_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Backfill: valid events parsed from the landed lines of considered files."""
    events, _ = ingest_lines(read_event_lines(spark, tables_dir), output_dir)
    return events


def json_rejected_lines(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Backfill quarantine: every line of a considered file that cannot become an event, with its reason."""
    _, quarantine = ingest_lines(read_event_lines(spark, tables_dir), output_dir)
    return quarantine


def ingest_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: whether it is read, and its valid and rejected line counts."""
    return jl.file_report(read_event_lines(spark, tables_dir))


# DuckDB reference SQL: the same parse with DuckDB's JSON functions.
PARSED_LINES_SQL = r"""
f AS (SELECT *, regexp_extract(file_name, '[^/]*$') AS base,
             (regexp_extract(file_name, '[^/]*$') LIKE '%.json'
              AND NOT starts_with(regexp_extract(file_name, '[^/]*$'), '.')) AS considered
      FROM event_lines),
j AS (SELECT *, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS doc FROM f),
t AS (SELECT *, CASE WHEN json_type(doc, '$.timestamp') = 'VARCHAR' THEN json_extract_string(doc, '$.timestamp') END AS ts
      FROM j),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?')
              AND CAST(substr(ts, 12, 2) AS INTEGER) < 24 AND CAST(substr(ts, 18, 2) AS INTEGER) < 60
         THEN TRY_CAST(CASE WHEN regexp_matches(ts, '(Z|[+-]\d{2}:\d{2})$') THEN ts ELSE ts || 'Z' END AS TIMESTAMPTZ)
    END AS event_time,
    CASE WHEN json_type(doc, '$.user_id') = 'VARCHAR' THEN json_extract_string(doc, '$.user_id') END AS user_id,
    CASE WHEN json_type(doc, '$.user_city') = 'VARCHAR' THEN json_extract_string(doc, '$.user_city') END AS user_city,
    CASE WHEN json_type(doc, '$.product_id') = 'VARCHAR' THEN json_extract_string(doc, '$.product_id') END AS product_id,
    CASE WHEN json_type(doc, '$.product_cat') = 'VARCHAR' THEN json_extract_string(doc, '$.product_cat') END AS product_cat,
    CASE WHEN json_type(doc, '$.seller_id') = 'VARCHAR' THEN json_extract_string(doc, '$.seller_id') END AS seller_id,
    CASE WHEN json_type(doc, '$.action_type') = 'VARCHAR' THEN json_extract_string(doc, '$.action_type') END AS action_type,
    CASE WHEN json_type(doc, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(doc, '$.price') AS DOUBLE) END AS price
  FROM t),
r AS (
  SELECT *, CASE WHEN doc IS NULL THEN 'not_json'
                 WHEN event_time IS NULL THEN 'bad_timestamp'
                 WHEN user_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR action_type IS NULL
                   THEN 'missing_required' END AS reason
  FROM p)"""

JSON_BATCH_INGEST_SQL = f"""WITH {PARSED_LINES_SQL}
SELECT file_name, line_no, event_time, user_id, user_city, product_id, product_cat, seller_id, action_type, price
FROM r WHERE considered AND reason IS NULL"""

JSON_REJECTED_LINES_SQL = f"""WITH {PARSED_LINES_SQL}
SELECT file_name, line_no, line, reason FROM r WHERE considered AND reason IS NOT NULL"""

INGEST_FILE_REPORT_SQL = f"""WITH {PARSED_LINES_SQL}
SELECT file_name, bool_or(considered) AS considered, count(*) AS line_count,
       count(*) FILTER (WHERE considered AND reason IS NULL) AS valid_count,
       count(*) FILTER (WHERE considered AND reason IS NOT NULL) AS rejected_count,
       max(file_time) AS file_time
FROM r GROUP BY file_name"""
