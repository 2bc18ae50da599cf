"""Named jobs over the streaming job's per-batch snapshots: what the reporting page reads.

Only committed batches are read. Vertices and edges come from the newest
batch committed for both, metrics from the newest committed row per window
group.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketgraph import config
from marketgraph.operators import reporting as r
from marketgraph.sources.snapshots import SnapshotTables


def _tables(spark: SparkSession, tables_dir: str) -> SnapshotTables:
    return SnapshotTables.from_folder(spark, tables_dir)


# DuckDB reference SQL: committed batches and the newest complete graph batch.
COMMITTED_SQL = """
latest AS (
  SELECT max(batch_id) AS batch_id FROM (
    SELECT batch_id FROM snapshot_commits WHERE table_name IN ('vertices', 'edges')
    GROUP BY batch_id HAVING count(DISTINCT table_name) = 2)),
lv AS (SELECT * FROM vertex_snapshots WHERE batch_id = (SELECT batch_id FROM latest)),
le AS (SELECT * FROM edge_snapshots WHERE batch_id = (SELECT batch_id FROM latest)),
cm AS (SELECT * FROM metric_snapshots WHERE batch_id IN
         (SELECT batch_id FROM snapshot_commits WHERE table_name = 'metrics')),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (
          PARTITION BY window_start, product_cat, action_type ORDER BY batch_id DESC) AS rn FROM cm)
        WHERE rn = 1)"""


def snapshot_vertices_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of the newest batch whose vertex and edge writes both completed."""
    return r.vertices_latest(_tables(spark, tables_dir))


SNAPSHOT_VERTICES_LATEST_SQL = f"WITH {COMMITTED_SQL} SELECT id, type, label FROM lv"


def snapshot_edges_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the same newest complete graph batch."""
    return r.edges_latest(_tables(spark, tables_dir))


SNAPSHOT_EDGES_LATEST_SQL = f"WITH {COMMITTED_SQL} SELECT src, dst, relationship FROM le"


def snapshot_degree_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degrees as the graph job wrote them, from the newest batch whose four graph tables are complete."""
    return r.degree_table(_tables(spark, tables_dir))


_MEASURED_SQL = """
WITH c AS (SELECT batch_id, table_name FROM snapshot_commits WHERE table_name IN ('vertices', 'edges')
           UNION SELECT batch_id, table_name FROM measure_commits WHERE table_name IN ('degrees', 'components')),
measured AS (SELECT max(batch_id) AS batch_id FROM (SELECT batch_id FROM c GROUP BY batch_id HAVING count(*) = 4))"""

SNAPSHOT_DEGREE_TABLE_SQL = f"""{_MEASURED_SQL}
SELECT batch_id, id, in_degree, out_degree, degree FROM degree_snapshots JOIN measured USING (batch_id)"""


def snapshot_component_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components as the graph job wrote them, from the same batch as the degrees."""
    return r.component_table(_tables(spark, tables_dir))


SNAPSHOT_COMPONENT_TABLE_SQL = f"""{_MEASURED_SQL}
SELECT batch_id, id, component FROM component_snapshots JOIN measured USING (batch_id)"""


def snapshot_graph_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts of the newest complete graph snapshot, with its batch id (null if none)."""
    return r.graph_counts_latest(_tables(spark, tables_dir))


SNAPSHOT_GRAPH_COUNTS_SQL = f"""WITH {COMMITTED_SQL}
SELECT (SELECT batch_id FROM latest) AS batch_id,
  (SELECT count(*) FROM lv WHERE type = 'USER') AS users,
  (SELECT count(*) FROM lv WHERE type = 'SELLER') AS sellers,
  (SELECT count(*) FROM lv WHERE type = 'PRODUCT') AS products,
  (SELECT count(DISTINCT id) FROM lv WHERE type = 'USER') AS distinct_users,
  (SELECT count(DISTINCT id) FROM lv WHERE type = 'SELLER') AS distinct_sellers,
  (SELECT count(DISTINCT id) FROM lv WHERE type = 'PRODUCT') AS distinct_products,
  (SELECT count(*) FROM le) AS edge_count,
  (SELECT count(*) FROM le WHERE relationship IN ('AIME', 'VOUT', 'ACHAT')) AS action_edge_count"""


def snapshot_action_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action mix of the newest complete graph snapshot."""
    return r.action_mix_latest(_tables(spark, tables_dir))


SNAPSHOT_ACTION_DISTRIBUTION_SQL = f"""WITH {COMMITTED_SQL}
SELECT relationship AS action, count(*) AS edge_count, count(*) / sum(count(*)) OVER () AS share
FROM le WHERE relationship IN ('AIME', 'VOUT', 'ACHAT')
GROUP BY relationship ORDER BY edge_count DESC, action"""


def snapshot_top_cities(spark: SparkSession, tables_dir: str, k: int = config.TOP_K) -> DataFrame:
    """Top cities by user vertex rows in the newest complete graph snapshot."""
    return r.top_cities_latest(_tables(spark, tables_dir), k)


SNAPSHOT_TOP_CITIES_SQL = f"""WITH {COMMITTED_SQL},
c AS (SELECT label AS city, count(*) AS user_rows FROM lv
      WHERE type = 'USER' AND label IS NOT NULL GROUP BY label)
SELECT CAST(row_number() OVER (ORDER BY user_rows DESC, city) AS INTEGER) AS rank, city, user_rows
FROM c ORDER BY user_rows DESC, city LIMIT 10"""


def snapshot_graph_view_vertices(spark: SparkSession, tables_dir: str,
                                 cap: int = config.VIEW_VERTEX_CAP) -> DataFrame:
    """Bounded vertex set of the newest complete graph snapshot (rows with a null id left out)."""
    return r.view_vertices_latest(_tables(spark, tables_dir), cap)


_SNAPSHOT_VIEW_SQL = f"""{COMMITTED_SQL},
view AS (SELECT id, type, label FROM lv WHERE id IS NOT NULL
         ORDER BY md5(id), label ASC NULLS FIRST, type LIMIT 100)"""

SNAPSHOT_GRAPH_VIEW_VERTICES_SQL = f"""WITH {_SNAPSHOT_VIEW_SQL}
SELECT id, type, label, substring(coalesce(label, id), 1, 18) AS short_label, type || ' — ' || id AS title
FROM view"""


def snapshot_graph_view_edges(spark: SparkSession, tables_dir: str, cap: int = config.VIEW_VERTEX_CAP,
                              actions: Iterable[str] = config.ACTIONS) -> DataFrame:
    """Edges of the newest complete snapshot induced by its bounded view, under the action filter."""
    return r.view_edges_latest(_tables(spark, tables_dir), cap, actions)


SNAPSHOT_GRAPH_VIEW_EDGES_SQL = f"""WITH {_SNAPSHOT_VIEW_SQL}
SELECT src, dst, relationship FROM le
WHERE relationship IN ('AIME', 'VOUT', 'ACHAT', 'PROPOSE')
  AND src IN (SELECT id FROM view) AND dst IN (SELECT id FROM view)"""


def current_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current value of every window group: its row from the greatest committed metrics batch."""
    return r.current_metrics(_tables(spark, tables_dir))


CURRENT_METRICS_SQL = f"""WITH {COMMITTED_SQL}
SELECT batch_id, window_start, window_end, product_cat, action_type, action_count, avg_price,
       total_price, unique_users, active_sellers FROM cur"""


def latest_metrics_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the newest committed metrics batch only, as a page reading one overwrite sees them."""
    return r.latest_metrics_batch(_tables(spark, tables_dir))


LATEST_METRICS_BATCH_SQL = """
SELECT * FROM metric_snapshots WHERE batch_id =
  (SELECT max(batch_id) FROM snapshot_commits WHERE table_name = 'metrics')"""


def snapshot_metrics_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window and action, counts of the current metric rows summed over categories, in time order."""
    return r.metrics_timeline(_tables(spark, tables_dir))


SNAPSHOT_METRICS_TIMELINE_SQL = f"""WITH {COMMITTED_SQL}
SELECT window_start, max(window_end) AS window_end, action_type, CAST(sum(action_count) AS BIGINT) AS action_count
FROM cur GROUP BY window_start, action_type ORDER BY window_start, action_type"""


def snapshot_cumulative_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct vertex row written by any committed batch."""
    return r.cumulative_vertices(_tables(spark, tables_dir))


SNAPSHOT_CUMULATIVE_VERTICES_SQL = """
SELECT DISTINCT id, type, label FROM vertex_snapshots
WHERE batch_id IN (SELECT batch_id FROM snapshot_commits WHERE table_name = 'vertices')"""


def snapshot_cumulative_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All committed action edges, and offer edges deduplicated across batches."""
    return r.cumulative_edges(_tables(spark, tables_dir))


SNAPSHOT_CUMULATIVE_EDGES_SQL = """
WITH e AS (SELECT src, dst, relationship FROM edge_snapshots
           WHERE batch_id IN (SELECT batch_id FROM snapshot_commits WHERE table_name = 'edges'))
SELECT * FROM e WHERE relationship IS DISTINCT FROM 'PROPOSE'
UNION ALL
SELECT DISTINCT * FROM e WHERE relationship = 'PROPOSE'"""


def table_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per output table: time of its newest completed write, and that time as ``HH:mm:ss`` (UTC)."""
    return r.freshness(_tables(spark, tables_dir))


TABLE_FRESHNESS_SQL = """
WITH n(table_name) AS (VALUES ('metrics'), ('vertices'), ('edges')),
l AS (SELECT table_name, max(committed_at) AS last_commit FROM snapshot_commits GROUP BY table_name)
SELECT n.table_name, l.last_commit,
       coalesce(strftime(l.last_commit AT TIME ZONE 'UTC', '%H:%M:%S'), '—') AS last_commit_time
FROM n LEFT JOIN l ON l.table_name = n.table_name"""


def incomplete_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches whose rows reached a snapshot table but whose write never completed."""
    return r.incomplete_batches(_tables(spark, tables_dir))


INCOMPLETE_BATCHES_SQL = """
WITH r AS (
  SELECT 'vertices' AS table_name, batch_id, count(*) AS row_count FROM vertex_snapshots GROUP BY batch_id
  UNION ALL SELECT 'edges', batch_id, count(*) FROM edge_snapshots GROUP BY batch_id
  UNION ALL SELECT 'metrics', batch_id, count(*) FROM metric_snapshots GROUP BY batch_id)
SELECT * FROM r WHERE NOT EXISTS (
  SELECT 1 FROM snapshot_commits c WHERE c.table_name = r.table_name AND c.batch_id = r.batch_id)"""


def replayed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches committed more than once for a table (replays after a restart)."""
    return r.replayed_batches(_tables(spark, tables_dir))


REPLAYED_BATCHES_SQL = """
SELECT table_name, batch_id, count(*) AS commit_count, min(committed_at) AS first_commit,
       max(committed_at) AS last_commit
FROM snapshot_commits GROUP BY table_name, batch_id HAVING count(*) >= 2"""
