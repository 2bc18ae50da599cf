"""What the reporting page reads, from the streaming jobs' per-batch snapshots.

Every function takes :class:`~marketgraph.sources.snapshots.SnapshotTables`
and reads committed batches only: vertices and edges from the newest batch
committed for both (so the two always match), metrics from the newest
committed row of each window group. The snapshots can come from a folder of
tables or straight from the jobs' outputs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph import config
from marketgraph.functions.calendar import hms_utc
from marketgraph.operators import graph as g
from marketgraph.operators import summaries as s
from marketgraph.sources import snapshots as snap
from marketgraph.sources.snapshots import SnapshotTables

TABLES = ("metrics", "vertices", "edges")


def latest_graph(t: SnapshotTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(batch, vertices, edges)`` of the newest batch complete for both graph tables."""
    batch = snap.latest_complete_graph_batch(t.commits)
    return batch, snap.rows_of_single_batch(t.vertices, batch), snap.rows_of_single_batch(t.edges, batch)


def _latest_measured_batch(t: SnapshotTables) -> DataFrame:
    return snap.latest_complete_graph_batch(
        t.commits.where(F.col("table_name").isin("vertices", "edges")).unionByName(
            t.measure_commits.where(F.col("table_name").isin("degrees", "components"))),
        ("vertices", "edges", "degrees", "components"))


def degree_table(t: SnapshotTables) -> DataFrame:
    """Degrees of the newest batch whose vertices, edges, degrees and components are all complete."""
    return snap.rows_of_single_batch(t.degrees, _latest_measured_batch(t))


def component_table(t: SnapshotTables) -> DataFrame:
    """Components of the same batch as :func:`degree_table`."""
    return snap.rows_of_single_batch(t.components, _latest_measured_batch(t))


def vertices_latest(t: SnapshotTables) -> DataFrame:
    return latest_graph(t)[1].select("id", "type", "label")


def edges_latest(t: SnapshotTables) -> DataFrame:
    return latest_graph(t)[2].select("src", "dst", "relationship")


def graph_counts_latest(t: SnapshotTables) -> DataFrame:
    """Headline counts of the newest complete graph batch, with its id (null if none)."""
    batch, vertices, edges = latest_graph(t)
    counts = s.graph_counts(vertices, edges, null_ids_count=True)
    return counts.unionByName(batch.select("batch_id"), allowMissingColumns=True).agg(
        F.max("batch_id").alias("batch_id"),
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in counts.columns])


def action_mix_latest(t: SnapshotTables) -> DataFrame:
    return s.action_distribution(edges_latest(t))


def top_cities_latest(t: SnapshotTables, k: int = config.TOP_K) -> DataFrame:
    return s.top_cities(latest_graph(t)[1], k)


def view_vertices_latest(t: SnapshotTables, cap: int = config.VIEW_VERTEX_CAP) -> DataFrame:
    """Bounded view of the newest complete graph batch; rows with a null id are left out."""
    return g.graph_view_vertices(latest_graph(t)[1].where(F.col("id").isNotNull()), cap)


def view_edges_latest(t: SnapshotTables, cap: int = config.VIEW_VERTEX_CAP,
                      actions: Iterable[str] = config.ACTIONS) -> DataFrame:
    _, vertices, edges = latest_graph(t)
    return g.graph_view_edges(vertices.where(F.col("id").isNotNull()),
                              edges.select("src", "dst", "relationship"), cap, actions)


def current_metrics(t: SnapshotTables) -> DataFrame:
    """Each window group's row from the greatest committed metrics batch holding it."""
    return snap.current_metric_rows(t.metrics, t.commits)


def latest_metrics_batch(t: SnapshotTables) -> DataFrame:
    """Rows of the newest committed metrics batch only."""
    return snap.rows_of_single_batch(t.metrics, snap.latest_committed_batch(t.commits, "metrics"))


def metrics_timeline(t: SnapshotTables) -> DataFrame:
    """Per window and action, current counts summed over categories, in time order."""
    return (
        current_metrics(t).groupBy("window_start", "action_type")
        .agg(F.max("window_end").alias("window_end"), F.sum("action_count").cast("long").alias("action_count"))
        .select("window_start", "window_end", "action_type", "action_count")
        .orderBy("window_start", "action_type")
    )


def cumulative_vertices(t: SnapshotTables) -> DataFrame:
    """Every distinct vertex row of any committed batch."""
    committed = snap.rows_of_batches(t.vertices, snap.committed_batches(t.commits, "vertices"))
    return committed.select("id", "type", "label").distinct()


def cumulative_edges(t: SnapshotTables) -> DataFrame:
    """All committed action edges, and offer edges deduplicated across batches."""
    rows = snap.rows_of_batches(t.edges, snap.committed_batches(t.commits, "edges")).select(
        "src", "dst", "relationship")
    is_offer = F.col("relationship") == F.lit(config.OFFER)
    return rows.where(~is_offer | F.col("relationship").isNull()).unionByName(rows.where(is_offer).distinct())


def freshness(t: SnapshotTables) -> DataFrame:
    """Per output table: its newest completed write and that time as ``HH:mm:ss`` (UTC), or a dash."""
    spark = t.commits.sparkSession
    names = spark.createDataFrame([(n,) for n in TABLES], "table_name string")
    last = (t.commits.where(F.col("table_name").isin(*TABLES))
            .groupBy("table_name").agg(F.max("committed_at").alias("last_commit")))
    return names.join(F.broadcast(last), "table_name", "left").select(
        "table_name", "last_commit", F.coalesce(hms_utc(F.col("last_commit")), F.lit("—")).alias("last_commit_time"))


def incomplete_batches(t: SnapshotTables) -> DataFrame:
    """Batches whose rows reached a snapshot table but whose write never completed."""
    parts = None
    for name, rows in (("vertices", t.vertices), ("edges", t.edges), ("metrics", t.metrics)):
        per_batch = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))
        missing = per_batch.join(snap.committed_batches(t.commits, name), "batch_id", "left_anti")
        part = missing.select(F.lit(name).alias("table_name"), "batch_id", "row_count")
        parts = part if parts is None else parts.unionByName(part)
    return parts


def replayed_batches(t: SnapshotTables) -> DataFrame:
    """Batches committed more than once for a table (replays after a restart)."""
    return (
        t.commits.groupBy("table_name", "batch_id")
        .agg(F.count(F.lit(1)).alias("commit_count"), F.min("committed_at").alias("first_commit"),
             F.max("committed_at").alias("last_commit"))
        .where(F.col("commit_count") >= 2)
    )
