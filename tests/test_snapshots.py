"""Reading per-batch snapshots: commits, crashed and replayed batches, missing tables."""

from __future__ import annotations

import os

from marketgraph.plans import snapshots as plans
from marketgraph.sources import snapshots as snap
from tests.helpers import sorted_rows, ts


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _tables(spark, folder):
    t0 = ts("2026-03-02 10:00:00")
    # Made-up snapshot history: batch 2 crashed while writing edges, batch 1 was replayed.
    _write(spark, folder, "vertex_snapshots", [
        (0, "usr_1", "USER", "Paris"), (1, "usr_1", "USER", "Lyon"), (1, "prod_1", "PRODUCT", "Flat"),
        (1, None, "USER", None), (2, "usr_9", "USER", "Nice")], snap.VERTEX_SNAPSHOT_SCHEMA)
    _write(spark, folder, "edge_snapshots", [
        (0, "usr_1", "prod_1", "AIME"), (0, "sel_1", "prod_1", "PROPOSE"), (1, "usr_1", "prod_1", "VOUT"),
        (1, "sel_1", "prod_1", "PROPOSE"), (2, "usr_9", "prod_1", "AIME")], snap.EDGE_SNAPSHOT_SCHEMA)
    _write(spark, folder, "metric_snapshots", [
        (0, t0, t0, "Flat", "AIME", 1, 10.0, 10.0, 1, 1), (1, t0, t0, "Flat", "AIME", 2, 15.0, 30.0, 2, 1),
        (2, t0, t0, "Flat", "AIME", 3, 20.0, 60.0, 3, 1)], snap.METRIC_SNAPSHOT_SCHEMA)
    _write(spark, folder, "snapshot_commits", [
        ("vertices", 0, t0), ("edges", 0, t0), ("metrics", 0, t0),
        ("vertices", 1, t0), ("edges", 1, t0), ("metrics", 1, t0),
        ("vertices", 1, ts("2026-03-02 10:05:00")), ("edges", 1, ts("2026-03-02 10:05:00")),
        ("vertices", 2, t0)], snap.COMMIT_SCHEMA)


def test_latest_complete_graph_batch(spark, workdir):
    _tables(spark, workdir)
    assert sorted_rows(plans.snapshot_vertices_latest(spark, workdir)) == [
        (None, "USER", None), ("prod_1", "PRODUCT", "Flat"), ("usr_1", "USER", "Lyon")]
    counts = plans.snapshot_graph_counts(spark, workdir).collect()[0].asDict()
    assert counts["batch_id"] == 1 and counts["users"] == 2 and counts["distinct_users"] == 1
    assert counts["edge_count"] == 2 and counts["action_edge_count"] == 1


def test_metrics_read_only_committed_batches(spark, workdir):
    _tables(spark, workdir)
    current = plans.current_metrics(spark, workdir).collect()
    assert [(r["batch_id"], r["action_count"]) for r in current] == [(1, 2)]
    assert [r["batch_id"] for r in plans.latest_metrics_batch(spark, workdir).collect()] == [1]


def test_audits(spark, workdir):
    _tables(spark, workdir)
    incomplete = sorted_rows(plans.incomplete_batches(spark, workdir))
    assert incomplete == [("edges", 2, 1), ("metrics", 2, 1)]
    replayed = [(r["table_name"], r["batch_id"], r["commit_count"]) for r in plans.replayed_batches(spark, workdir).collect()]
    assert sorted(replayed) == [("edges", 1, 2), ("vertices", 1, 2)]
    cumulative = sorted_rows(plans.snapshot_cumulative_edges(spark, workdir))
    assert cumulative == [("sel_1", "prod_1", "PROPOSE"), ("usr_1", "prod_1", "AIME"), ("usr_1", "prod_1", "VOUT")]


def test_missing_tables_read_as_empty(spark, workdir):
    assert plans.snapshot_vertices_latest(spark, workdir).count() == 0
    counts = plans.snapshot_graph_counts(spark, workdir).collect()[0].asDict()
    assert counts.pop("batch_id") is None and set(counts.values()) == {0}
    freshness = {r["table_name"]: r["last_commit_time"] for r in plans.table_freshness(spark, workdir).collect()}
    assert freshness == {"metrics": "—", "vertices": "—", "edges": "—"}


def test_freshness_formats_utc_time(spark, workdir):
    _tables(spark, workdir)
    freshness = {r["table_name"]: r["last_commit_time"] for r in plans.table_freshness(spark, workdir).collect()}
    assert freshness == {"metrics": "10:00:00", "vertices": "10:05:00", "edges": "10:05:00"}


def test_table_last_modified_reads_file_times(spark, workdir):
    path = os.path.join(workdir, "t")
    spark.createDataFrame([(1,)], "x int").write.parquet(path)
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (1_700_000_000, 1_700_000_000))
    row = snap.table_last_modified(spark, path).collect()[0]
    assert row["last_modified_time"] == "22:13:20"
    missing = snap.table_last_modified(spark, os.path.join(workdir, "missing")).collect()[0]
    assert missing["last_modified"] is None and missing["last_modified_time"] == "—"


def test_degrees_and_components_come_from_the_newest_complete_batch(spark, workdir):
    _tables(spark, workdir)
    t0 = ts("2026-03-02 10:00:00")
    # Made-up history: batch 1 has degrees but its components were cut short, so batch 0 is the newest complete one.
    _write(spark, workdir, "degree_snapshots", [(0, "usr_1", 0, 1, 1), (0, None, 0, 1, 1), (1, "usr_1", 0, 9, 9)],
           snap.DEGREE_SNAPSHOT_SCHEMA)
    _write(spark, workdir, "component_snapshots", [(0, "usr_1", "prod_1"), (1, "usr_1", "wrong")],
           snap.COMPONENT_SNAPSHOT_SCHEMA)
    assert plans.snapshot_degree_table(spark, workdir).count() == 0
    _write(spark, workdir, "measure_commits", [("degrees", 0, t0), ("components", 0, t0), ("components", 0, t0),
                                               ("degrees", 1, t0)], snap.COMMIT_SCHEMA)
    assert sorted_rows(plans.snapshot_degree_table(spark, workdir)) == [(0, None, 0, 1, 1), (0, "usr_1", 0, 1, 1)]
    assert sorted_rows(plans.snapshot_component_table(spark, workdir)) == [(0, "usr_1", "prod_1")]
