"""Structured Streaming jobs: window metrics, the interaction graph, and ingestion.

Each ``start_*`` function takes a streaming DataFrame from
:mod:`marketgraph.streaming.sources`, an output root for
:class:`~marketgraph.streaming.sinks.BatchTables` and a checkpoint location,
and returns the running :class:`StreamingQuery`. Offsets and state live in
the checkpoint, so a stopped job resumes where it stopped; outputs are
written per batch id and committed, so a replayed batch replaces nothing and
readers only see committed attempts.

- Metrics: valid events, a watermark on event time, sliding windows, update
  mode. Each micro-batch writes the running values of the groups it
  changed. Distinct users and sellers are HLL sketch estimates, or exact
  sets with ``exact=True`` (state then grows with the distinct values).
- Graph: no watermark, every valid event counts. ``scope="batch"`` rebuilds
  the graph of each micro-batch; ``scope="cumulative"`` grows one graph
  across micro-batches: stateful deduplication in the stream passes on only
  vertex rows and offer edges not seen before, and each batch writes the
  degrees and component labels that it changes.
- Unique events: each event once, however often and late its copies come.
- Ingestion: raw lines are parsed and split into events and a quarantine.

Empty micro-batches write nothing, so the last output stays current.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from marketgraph import config
from marketgraph.functions.money import exact_price, rounded_mean, rounded_total
from marketgraph.functions.sketches import approx_distinct
from marketgraph.operators import components as cc
from marketgraph.operators import graph as g
from marketgraph.operators.windows import window_column
from marketgraph.sources import json_lines as jl
from marketgraph.sources.events import EVENT_FIELDS, LISTING_EVENTS_SCHEMA, valid_events
from marketgraph.sources.snapshots import (
    COMPONENT_SNAPSHOT_SCHEMA,
    DEGREE_SNAPSHOT_SCHEMA,
    METRIC_SNAPSHOT_SCHEMA,
    SnapshotTables,
)
from marketgraph.streaming.sinks import BatchTables

VERTEX_SCHEMA = StructType([StructField("id", StringType()), StructField("type", StringType()),
                            StructField("label", StringType())])
EDGE_SCHEMA = StructType([StructField("src", StringType()), StructField("dst", StringType()),
                          StructField("relationship", StringType())])
DEGREE_SCHEMA = StructType([StructField("id", StringType()), StructField("in_degree", LongType()),
                            StructField("out_degree", LongType()), StructField("degree", LongType())])
COMPONENT_SCHEMA = StructType([StructField("id", StringType()), StructField("component", StringType())])
METRIC_SCHEMA = StructType([f for f in METRIC_SNAPSHOT_SCHEMA.fields if f.name != "batch_id"])
EVENT_ROW_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", IntegerType())]
                              + [f for f in LISTING_EVENTS_SCHEMA.fields if f.name not in ("source_file", "arrival_time")])
QUARANTINE_SCHEMA = StructType([StructField("file_name", StringType()), StructField("line_no", IntegerType()),
                                StructField("line", StringType()), StructField("reason", StringType())])

UNIQUE_EVENT_SCHEMA = StructType([LISTING_EVENTS_SCHEMA[name] for name in (*EVENT_FIELDS, "source_file", "arrival_time")])

# Schema of each table the jobs write, for readers of the committed output.
OUTPUT_SCHEMAS = {
    "metrics": METRIC_SCHEMA, "vertices": VERTEX_SCHEMA, "edges": EDGE_SCHEMA, "degrees": DEGREE_SCHEMA,
    "components": COMPONENT_SCHEMA, "events": EVENT_ROW_SCHEMA, "quarantine": QUARANTINE_SCHEMA,
    "unique_events": UNIQUE_EVENT_SCHEMA,
}


def read_output(spark: SparkSession, output_root: str, table: str) -> DataFrame:
    """Committed rows of one output table of a job, with their ``batch_id``."""
    return BatchTables(output_root).read(spark, table, OUTPUT_SCHEMAS[table])


def output_snapshots(spark: SparkSession, graph_root: str, metrics_root: str) -> SnapshotTables:
    """The graph and metrics jobs' outputs as snapshot tables for the reporting jobs."""
    graph, metrics = BatchTables(graph_root), BatchTables(metrics_root)
    graph_commits = graph.commits(spark).select("table_name", "batch_id", "committed_at")
    commits = graph_commits.where(F.col("table_name").isin("vertices", "edges")).unionByName(
        metrics.commits(spark).where(F.col("table_name") == "metrics").select("table_name", "batch_id", "committed_at"))
    return SnapshotTables(
        vertices=graph.read_visible(spark, "vertices", VERTEX_SCHEMA).select("batch_id", "id", "type", "label"),
        edges=graph.read_visible(spark, "edges", EDGE_SCHEMA).select("batch_id", "src", "dst", "relationship"),
        metrics=metrics.read_visible(spark, "metrics", METRIC_SCHEMA).select(*METRIC_SNAPSHOT_SCHEMA.fieldNames()),
        commits=commits,
        degrees=graph.read_visible(spark, "degrees", DEGREE_SCHEMA).select(*DEGREE_SNAPSHOT_SCHEMA.fieldNames()),
        components=graph.read_visible(spark, "components", COMPONENT_SCHEMA).select(
            *COMPONENT_SNAPSHOT_SCHEMA.fieldNames()),
        measure_commits=graph_commits.where(F.col("table_name").isin("degrees", "components")),
    )


@contextlib.contextmanager
def _query_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply settings while a query starts; a started query keeps its own copy of the session conf."""
    previous = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Micro-batches only when files arrive: batch ids then count file batches, and a
# watermark move never creates an extra, empty batch.
_QUERY_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# The metrics query has a single stateful operator. Without multi-operator mode
# Spark judges late rows by the current batch's watermark (the latest event time
# of all earlier batches, minus the delay) instead of the one before it.
_SINGLE_STATEFUL = {**_QUERY_SETTINGS, "spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def _start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str,
           trigger: dict | None, name: str | None, settings: dict[str, str] = _QUERY_SETTINGS) -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"processingTime": config.TRIGGER_INTERVAL}))
    with _query_conf(df.sparkSession, settings):
        return writer.start()


def metrics_aggregate(events: DataFrame, exact: bool = False, delay: str = config.WATERMARK_DELAY,
                      length: str = config.WINDOW_LENGTH, slide: str = config.WINDOW_SLIDE) -> DataFrame:
    """Watermarked sliding-window aggregate of valid events, in the metrics table's columns."""
    price = exact_price(F.col("price"))
    if exact:
        distinct = [F.size(F.collect_set("user_id")).cast("long").alias("unique_users"),
                    F.size(F.collect_set("seller_id")).cast("long").alias("active_sellers")]
    else:
        distinct = [approx_distinct("user_id").alias("unique_users"),
                    approx_distinct("seller_id").alias("active_sellers")]
    grouped = (
        valid_events(events)
        .withWatermark("event_time", delay)
        .groupBy(window_column("event_time", length, slide).alias("window"), "product_cat", "action_type")
        .agg(F.count(F.lit(1)).alias("action_count"), F.sum(price).alias("_s"), F.count(price).alias("_n"),
             *distinct)
    )
    return grouped.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "product_cat", "action_type", "action_count",
        rounded_mean(F.col("_s"), F.col("_n")).alias("avg_price"),
        rounded_total(F.col("_s")).alias("total_price"),
        "unique_users", "active_sellers",
    )


def _nonempty(batch: DataFrame) -> DataFrame | None:
    """The batch persisted for reuse, or None (and nothing persisted) when it is empty."""
    kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.isEmpty():
        kept.unpersist()
        return None
    return kept


def start_metrics(events: DataFrame, output_root: str, checkpoint: str, exact: bool = False,
                  trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start the window-metrics job: each batch writes its changed groups to table ``metrics``."""
    tables = BatchTables(output_root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kept = _nonempty(batch)
        if kept is None:
            return
        try:
            tables.write(kept, "metrics", batch_id)
        finally:
            kept.unpersist()

    return _start(metrics_aggregate(events, exact), write_batch, checkpoint, "update", trigger, name,
                  _SINGLE_STATEFUL)


def _graph_tables(vertices: DataFrame, edges: DataFrame, degrees: DataFrame, components: DataFrame) -> dict[str, DataFrame]:
    return {"vertices": vertices.select("id", "type", "label"), "edges": edges.select("src", "dst", "relationship"),
            "degrees": degrees.select("id", "in_degree", "out_degree", "degree"),
            "components": components.select("id", "component")}


def _batch_graph(tables: BatchTables, events: DataFrame, batch_id: int) -> None:
    graph = g.build_graph(events)
    # A micro-batch graph is small: one table a round, removed after the writes.
    rounds = cc.BatchRounds(events.sparkSession)
    try:
        tables.write_batch(_graph_tables(graph.vertices, graph.edges, g.degrees(graph.edges), cc.connected_components(
            None, g.event_links(events), rounds=rounds)), batch_id)
    finally:
        rounds.release()


def _tagged_graph_rows(events: DataFrame) -> DataFrame:
    """One stream of graph rows tagged by kind, for the cumulative scope.

    ``V`` vertex rows and ``O`` offer edges go through ``distinct()``, which
    on a stream is stateful deduplication: the state store remembers every
    row already emitted, so each appears in the first batch that sees it and
    never again. ``A`` action edges are kept as they come.
    """
    valid = valid_events(events)
    as_row = ["kind", "a", "b", "c"]
    vertices = g.build_vertices(valid).select(F.lit("V"), "id", "type", "label").toDF(*as_row)
    offers = g.offer_edges(valid).select(F.lit("O"), "src", "dst", "relationship").toDF(*as_row)
    actions = g.action_edges(valid).select(F.lit("A"), "src", "dst", "relationship").toDF(*as_row)
    return vertices.unionByName(offers).unionByName(actions)


def _changed_degrees(history: DataFrame, new_edges: DataFrame) -> DataFrame:
    """New degrees of the ids at the ends of ``new_edges``; ``history`` has all degree rows written before."""
    added = g.degrees(new_edges)
    sides = ["in_degree", "out_degree"]
    before = current_degrees(history.join(added.select("id"), "id", "left_semi"))
    return (before.select("id", *sides).unionByName(added.select("id", *sides))
            .groupBy("id").agg(*[F.sum(side).cast("long").alias(side) for side in sides])
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def _changed_components(history: DataFrame, links: DataFrame, rounds: cc.BatchRounds) -> DataFrame:
    """``(id, component)`` of the ids that are new or whose component's label changes by ``links`` (``src, dst``).

    ``history`` has all rows written before. Only the labels that the links
    touch are joined into components, a graph no larger than the batch. An id's
    rows with a label that still stands are exactly the members of that
    component, so the members of a merged one are found by a filter.
    """
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    known = current_components(history.join(ends, "id", "left_semi")).withColumnRenamed("component", "label")
    named = rounds.finish(ends.join(known, "id", "left"))
    label = F.coalesce("label", "id")
    joined = links.join(named.select(F.col("id").alias("src"), label.alias("a")), "src").join(
        named.select(F.col("id").alias("dst"), label.alias("b")), "dst")
    roots = rounds.finish(cc.connected_components(None, joined, "a", "b", rounds=rounds))
    new_ids = named.where("label is null").select("id").join(roots, "id")
    moved = roots.where("id != component").select(F.col("id").alias("component"), F.col("component").alias("root"))
    members = history.join(moved, "component").select("id", F.col("root").alias("component"))
    return new_ids.unionByName(members).distinct()


def current_components(rows: DataFrame) -> DataFrame:
    """Latest label of each id from the rows of all batches: labels only ever become smaller."""
    return rows.groupBy("id").agg(F.min("component").alias("component"))


def current_degrees(rows: DataFrame) -> DataFrame:
    """Latest degrees of each id from the rows of all batches: degrees only ever grow."""
    return rows.groupBy("id").agg(*[F.max(c).alias(c) for c in ("in_degree", "out_degree", "degree")])


def _cumulative_graph(tables: BatchTables, rows: DataFrame, batch_id: int) -> None:
    """Extend the graph committed before ``batch_id`` with this batch's new rows.

    Vertex rows and offer edges arrive already deduplicated across batches.
    Degrees and components are written for the ids whose values change. Only
    batches below ``batch_id`` are read, so a replayed batch gives the same rows.
    """
    spark = rows.sparkSession
    new_vertices = rows.where(F.col("kind") == "V").select(
        F.col("a").alias("id"), F.col("b").alias("type"), F.col("c").alias("label"))
    new_edges = rows.where(F.col("kind").isin("O", "A")).select(
        F.col("a").alias("src"), F.col("b").alias("dst"), F.col("c").alias("relationship"))
    rounds = cc.BatchRounds(spark)
    try:
        tables.write_batch(_graph_tables(
            new_vertices, new_edges,
            _changed_degrees(tables.read(spark, "degrees", DEGREE_SCHEMA, before_batch=batch_id), new_edges),
            _changed_components(tables.read(spark, "components", COMPONENT_SCHEMA, before_batch=batch_id),
                                new_edges.select("src", "dst").distinct(), rounds)), batch_id)
    finally:
        rounds.release()


def start_graph(events: DataFrame, output_root: str, checkpoint: str, scope: str = "batch",
                trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start the graph job; writes ``vertices``, ``edges``, ``degrees`` and ``components`` per batch.

    In cumulative scope the tables of all committed batches together describe
    the graph: ``degrees`` and ``components`` have a row for each change, which
    :func:`current_degrees` and :func:`current_components` reduce to the latest.
    """
    if scope not in ("batch", "cumulative"):
        raise ValueError(f"unknown graph scope {scope!r}")
    tables = BatchTables(output_root)
    build = _batch_graph if scope == "batch" else _cumulative_graph
    stream = valid_events(events) if scope == "batch" else _tagged_graph_rows(events)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kept = _nonempty(batch)
        if kept is None:
            return
        try:
            build(tables, kept, batch_id)
        finally:
            kept.unpersist()

    return _start(stream, write_batch, checkpoint, "append", trigger, name)


def _first_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of equal events in one partition of a micro-batch, the copy that landed first."""
    table = pa.Table.from_batches([*batches] or [pa.RecordBatch.from_pylist([])])
    if table.num_rows:
        table = table.sort_by([("arrival_time", "ascending"), ("source_file", "ascending")])
        numbered = table.append_column("_place", pa.array(range(table.num_rows)))
        first = numbered.group_by(list(EVENT_FIELDS)).aggregate([("_place", "min")])
        yield from table.take(first["_place_min"]).to_batches()


def unique_event_stream(events: DataFrame) -> DataFrame:
    """Each valid event once, with the file and arrival time of its first copy.

    Rows are copies if all eight event fields are equal: null equals null, and
    prices are compared by value (0 equals -0, NaN equals NaN). The state store
    remembers every event without limit, so a copy is found however late it
    comes; the copies within a micro-batch are reduced to the first one before.
    """
    price = F.when(F.col("price") == 0, 0.0).when(F.isnan("price"), float("nan")).otherwise(F.col("price"))
    valid = valid_events(events).withColumn("price", price).select(*UNIQUE_EVENT_SCHEMA.fieldNames())
    return (valid.repartition(*EVENT_FIELDS).mapInArrow(_first_copies, UNIQUE_EVENT_SCHEMA)
            .dropDuplicates(list(EVENT_FIELDS)))


def start_unique_events(events: DataFrame, output_root: str, checkpoint: str,
                        trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start deduplication: each batch appends the events not seen before to table ``unique_events``."""
    tables = BatchTables(output_root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        kept = _nonempty(batch)
        if kept is None:
            return
        try:
            tables.write(kept, "unique_events", batch_id)
        finally:
            kept.unpersist()

    return _start(unique_event_stream(events), write_batch, checkpoint, "append", trigger, name)


def start_ingest(lines: DataFrame, output_root: str, checkpoint: str,
                 trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start ingestion of raw lines: valid events to ``events``, rejected lines to ``quarantine``."""
    tables = BatchTables(output_root)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        numbered = batch if "line_no" in batch.columns else jl.number_lines(batch)
        kept = _nonempty(jl.split_lines(numbered))
        if kept is None:
            return
        try:
            tables.write_batch({"events": jl.valid_rows(kept), "quarantine": jl.rejected_rows(kept)}, batch_id)
        finally:
            kept.unpersist()

    return _start(lines, write_batch, checkpoint, "append", trigger, name)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish, re-raising its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
