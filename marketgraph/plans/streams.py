"""Named jobs giving the streaming jobs' results over the landed-event table.

They follow the micro-batch boundaries (20 files per batch in arrival order)
and the two-minute watermark of the streaming jobs, computed in one batch job
by :mod:`marketgraph.streaming.backfill`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators import graph as g
from marketgraph.plans.common import GRAPH_SQL, VALID_EVENTS_SQL
from marketgraph.plans.components import CONNECTED_COMPONENTS_SQL
from marketgraph.plans.ingest import JSON_BATCH_INGEST_SQL, ingest_lines, read_event_lines
from marketgraph.sources.events import read_listing_events
from marketgraph.streaming import backfill as bf


def stream_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current window metrics after the whole stream, with sketched distinct users and sellers."""
    return bf.stream_window_metrics(read_listing_events(spark, tables_dir), exact=False)


def stream_window_metrics_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current window metrics after the whole stream, with exact distinct users and sellers."""
    return bf.stream_window_metrics(read_listing_events(spark, tables_dir), exact=True)


def stream_metrics_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every micro-batch's running values of the window groups it changed."""
    return bf.stream_metrics_changelog(read_listing_events(spark, tables_dir))


def stream_late_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid row and window that a metrics query in Spark's default mode drops by the watermark."""
    return bf.stream_late_drops(read_listing_events(spark, tables_dir), batches_behind=2)


def stream_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch of the metrics stream: input read, watermark, window rows accepted and dropped."""
    return bf.batch_report(read_listing_events(spark, tables_dir))


def stream_graph_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges written for the last micro-batch's graph (batch scope)."""
    return bf.last_batch_graph(read_listing_events(spark, tables_dir)).edges


def stream_graph_vertices_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex rows written for the last micro-batch's graph (batch scope)."""
    return bf.last_batch_graph(read_listing_events(spark, tables_dir)).vertices


def stream_graph_degrees_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degrees written for the last micro-batch's graph (batch scope)."""
    edges = bf.last_batch_graph(read_listing_events(spark, tables_dir)).edges
    return g.degrees(edges).select("id", "in_degree", "out_degree", "degree")


def stream_graph_components_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components written for the last micro-batch's graph (batch scope)."""
    return bf.last_batch_components(read_listing_events(spark, tables_dir))


def stream_json_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Events appended by the streaming ingestion after every landed file: each valid line exactly once.

    The stream is stateless per line, so its final events table is the batch
    ingestion of the same lines; this job writes and returns it.
    """
    events, _ = ingest_lines(read_event_lines(spark, tables_dir), output_dir)
    return events


STREAM_JSON_INGEST_SQL = JSON_BATCH_INGEST_SQL


def stream_graph_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the cumulative graph after the whole stream, offers deduplicated across batches."""
    return bf.cumulative_edges(read_listing_events(spark, tables_dir))


# DuckDB reference SQL: micro-batches of 20 files in arrival order, watermark per batch, window acceptance.
def watermark_delay_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shortest watermark delays that keep 90% to 100% of all events in their windows."""
    return bf.delay_targets(bf.needed_delays(read_listing_events(spark, tables_dir)))


_STREAM_SQL = """
files AS (SELECT source_file, min(arrival_time) AS arrival_time FROM listing_events GROUP BY source_file),
fb AS (SELECT source_file, (row_number() OVER (ORDER BY arrival_time, source_file) - 1) // 20 AS batch_id
       FROM files),
valid AS (
  SELECT e.*, fb.batch_id FROM listing_events e JOIN fb USING (source_file)
  WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
    AND seller_id IS NOT NULL AND action_type IS NOT NULL),
pb AS (SELECT batch_id, max(event_time) AS mx FROM valid GROUP BY batch_id),
wm AS (SELECT batch_id, max(mx) OVER (ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND <behind> PRECEDING)
                        - INTERVAL 120 SECOND AS watermark FROM pb),
w AS (SELECT v.*, wm.watermark,
             TIMESTAMPTZ '1970-01-01 00:00:00+00'
               + to_microseconds((epoch_us(v.event_time) // 30000000 - i) * 30000000) AS window_start
      FROM valid v JOIN wm USING (batch_id), range(2) r(i)),
a AS (SELECT *, window_start + INTERVAL 60 SECOND AS window_end,
             (watermark IS NULL OR window_start + INTERVAL 60 SECOND > watermark) AS accepted FROM w),
acc AS (SELECT * FROM a WHERE accepted)"""
STREAM_SQL = _STREAM_SQL.replace("<behind>", "1")

_MEAN = ("CASE WHEN {n} > 0 THEN sign({s}) * ((2 * abs(CAST({s} * 1000000 AS HUGEINT)) + {n} * 10000)"
         " // (2 * {n} * 10000)) / 100.0 END")

STREAM_WINDOW_METRICS_EXACT_SQL = f"""WITH {STREAM_SQL},
g AS (SELECT window_start, max(window_end) AS window_end, product_cat, action_type, count(*) AS action_count,
             sum(CAST(price AS DECIMAL(38, 6))) AS s, count(price) AS n,
             count(DISTINCT user_id) AS unique_users, count(DISTINCT seller_id) AS active_sellers
      FROM acc GROUP BY window_start, product_cat, action_type)
SELECT window_start, window_end, product_cat, action_type, action_count,
       {_MEAN.format(s="s", n="n")} AS avg_price, CAST(round(s, 2) AS DOUBLE) AS total_price,
       unique_users, active_sellers
FROM g"""

STREAM_METRICS_CHANGELOG_SQL = f"""WITH {STREAM_SQL},
gb AS (SELECT DISTINCT window_start, window_end, product_cat, action_type, batch_id FROM acc),
g AS (SELECT gb.batch_id, gb.window_start, gb.window_end, gb.product_cat, gb.action_type,
             count(*) AS action_count, sum(CAST(x.price AS DECIMAL(38, 6))) AS s, count(x.price) AS n,
             count(DISTINCT x.user_id) AS unique_users, count(DISTINCT x.seller_id) AS active_sellers
      FROM gb JOIN acc x ON x.window_start = gb.window_start AND x.action_type = gb.action_type
                        AND x.product_cat IS NOT DISTINCT FROM gb.product_cat AND x.batch_id <= gb.batch_id
      GROUP BY gb.batch_id, gb.window_start, gb.window_end, gb.product_cat, gb.action_type)
SELECT batch_id, window_start, window_end, product_cat, action_type, action_count,
       {_MEAN.format(s="s", n="n")} AS avg_price, CAST(round(s, 2) AS DOUBLE) AS total_price,
       unique_users, active_sellers
FROM g"""

STREAM_BATCH_REPORT_SQL = f"""WITH {STREAM_SQL},
pf AS (SELECT fb.batch_id, count(*) AS rows,
              count(*) FILTER (WHERE e.event_time IS NOT NULL AND e.user_id IS NOT NULL AND e.product_id IS NOT NULL
                                 AND e.seller_id IS NOT NULL AND e.action_type IS NOT NULL) AS valid_rows,
              count(DISTINCT e.source_file) AS files
       FROM listing_events e JOIN fb USING (source_file) GROUP BY fb.batch_id),
pw AS (SELECT batch_id, max(event_time) AS max_event_time, max(watermark) AS watermark,
              count(*) FILTER (WHERE accepted) AS accepted_window_rows,
              count(*) FILTER (WHERE NOT accepted) AS dropped_window_rows
       FROM a GROUP BY batch_id)
SELECT pf.batch_id, pf.files, pf.rows, pf.valid_rows, pw.max_event_time, pw.watermark,
       coalesce(pw.accepted_window_rows, 0) AS accepted_window_rows,
       coalesce(pw.dropped_window_rows, 0) AS dropped_window_rows
FROM pf LEFT JOIN pw USING (batch_id)"""

STREAM_LATE_DROPS_SQL = f"""WITH {_STREAM_SQL.replace("<behind>", "2")}
SELECT batch_id, source_file, event_time, user_id, product_id, product_cat, action_type, window_start, watermark
FROM a WHERE NOT accepted"""

_LAST_BATCH_SQL = f"""{STREAM_SQL},
lb AS (SELECT * FROM valid WHERE batch_id = (SELECT max(batch_id) FROM valid)),
vertices AS (
  SELECT user_id AS id, 'USER' AS type, user_city AS label FROM lb
  UNION SELECT seller_id, 'SELLER', seller_id FROM lb
  UNION SELECT product_id, 'PRODUCT', product_cat FROM lb),
edges AS (
  SELECT user_id AS src, product_id AS dst, action_type AS relationship FROM lb
  UNION ALL
  SELECT src, dst, 'PROPOSE' FROM (SELECT DISTINCT seller_id AS src, product_id AS dst FROM lb))"""

STREAM_GRAPH_LATEST_SQL = f"WITH {_LAST_BATCH_SQL} SELECT src, dst, relationship FROM edges"

STREAM_GRAPH_VERTICES_LATEST_SQL = f"WITH {_LAST_BATCH_SQL} SELECT id, type, label FROM vertices"

STREAM_GRAPH_DEGREES_LATEST_SQL = f"""WITH {_LAST_BATCH_SQL},
ends AS (SELECT src AS id, 0 AS i, 1 AS o FROM edges UNION ALL SELECT dst, 1, 0 FROM edges)
SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree,
       CAST(sum(i) + sum(o) AS BIGINT) AS degree
FROM ends GROUP BY id"""

STREAM_GRAPH_COMPONENTS_LATEST_SQL = f"""WITH RECURSIVE {_LAST_BATCH_SQL},
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(id, root) AS (
  SELECT DISTINCT id, id FROM vertices
  UNION
  SELECT u.b, r.root FROM reach r JOIN und u ON u.a = r.id WHERE r.root < u.b)
SELECT id, min(root) AS component FROM reach GROUP BY id"""

STREAM_GRAPH_CUMULATIVE_SQL = f"WITH {GRAPH_SQL} SELECT src, dst, relationship FROM edges"


def stream_graph_cumulative_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the cumulative graph after the whole stream."""
    return bf.cumulative_components(read_listing_events(spark, tables_dir))


STREAM_GRAPH_CUMULATIVE_COMPONENTS_SQL = CONNECTED_COMPONENTS_SQL


def stream_unique_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event once, although files are listed twice and events are sent again, with its first delivery."""
    return bf.unique_events(read_listing_events(spark, tables_dir))


STREAM_UNIQUE_EVENTS_SQL = f"""WITH {VALID_EVENTS_SQL},
n AS (SELECT *, row_number() OVER (
        PARTITION BY event_time, user_id, user_city, product_id, product_cat, seller_id, action_type, price
        ORDER BY arrival_time, source_file) AS copy FROM valid)
SELECT * EXCLUDE (copy) FROM n WHERE copy = 1"""

WATERMARK_DELAY_TARGETS_SQL = f"""WITH {_STREAM_SQL.replace("<behind>", "2")},
need AS (SELECT coalesce(greatest(0, (epoch_us(watermark) + 120000000 - epoch_us(window_end)) // 1000000 + 1), 0) AS d FROM a),
h AS (SELECT d, sum(count(*)) OVER (ORDER BY d) AS kept, sum(count(*)) OVER () AS total FROM need GROUP BY d)
SELECT CAST(t AS INTEGER) AS kept_per_10000, CAST(min(d) AS BIGINT) AS delay_seconds,
       CAST(min(total) - min(kept) AS BIGINT) AS dropped_pairs
FROM h, (SELECT unnest([9000, 9900, 9990, 9999, 10000]) AS t) WHERE kept * 10000 >= t * total GROUP BY t"""
