"""Reading the per-batch outputs of the streaming job safely.

The streaming job writes vertices, edges and metrics per micro-batch and
records each finished write in a commit table. A write can crash half-way,
and a batch replayed after a restart is committed twice. Readers therefore
only read batches with a commit row, count a batch committed twice once, and
take vertices and edges from the same batch: the newest batch committed for
both. A table that does not exist yet reads as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType, DoubleType

from marketgraph.functions.calendar import hms_utc
from marketgraph.sources.tables import table_path

VERTEX_SNAPSHOT_SCHEMA = StructType([
    StructField("batch_id", LongType()), StructField("id", StringType()),
    StructField("type", StringType()), StructField("label", StringType()),
])

EDGE_SNAPSHOT_SCHEMA = StructType([
    StructField("batch_id", LongType()), StructField("src", StringType()),
    StructField("dst", StringType()), StructField("relationship", StringType()),
])

METRIC_SNAPSHOT_SCHEMA = StructType([
    StructField("batch_id", LongType()),
    StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
    StructField("product_cat", StringType()), StructField("action_type", StringType()),
    StructField("action_count", LongType()),
    StructField("avg_price", DoubleType()), StructField("total_price", DoubleType()),
    StructField("unique_users", LongType()), StructField("active_sellers", LongType()),
])

COMMIT_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("batch_id", LongType()),
    StructField("committed_at", TimestampType()),
])

DEGREE_SNAPSHOT_SCHEMA = StructType([
    StructField("batch_id", LongType()), StructField("id", StringType()), StructField("in_degree", LongType()),
    StructField("out_degree", LongType()), StructField("degree", LongType()),
])

COMPONENT_SNAPSHOT_SCHEMA = StructType([
    StructField("batch_id", LongType()), StructField("id", StringType()), StructField("component", StringType()),
])

# Snapshot table of each logical output, as named in the commit table.
SNAPSHOT_TABLES = {
    "vertices": ("vertex_snapshots", VERTEX_SNAPSHOT_SCHEMA),
    "edges": ("edge_snapshots", EDGE_SNAPSHOT_SCHEMA),
    "metrics": ("metric_snapshots", METRIC_SNAPSHOT_SCHEMA),
    "degrees": ("degree_snapshots", DEGREE_SNAPSHOT_SCHEMA),
    "components": ("component_snapshots", COMPONENT_SNAPSHOT_SCHEMA),
}


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a fixed schema; a missing table is an empty DataFrame.

    Only a missing path is forgiven: unreadable or corrupt files still fail
    the job, so a reader never silently shows stale or partial data.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_snapshot(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Snapshot rows of one of ``SNAPSHOT_TABLES``; empty if the table is absent."""
    name, schema = SNAPSHOT_TABLES[table_name]
    return read_or_empty(spark, table_path(tables_dir, name), schema)


def read_commits(spark: SparkSession, tables_dir: str, name: str = "snapshot_commits") -> DataFrame:
    """A commit table; empty if absent."""
    return read_or_empty(spark, table_path(tables_dir, name), COMMIT_SCHEMA)


def committed_batches(commits: DataFrame, table_name: str) -> DataFrame:
    """Distinct batch ids committed for one table (a replayed batch appears once)."""
    return commits.where(F.col("table_name") == table_name).select("batch_id").distinct()


def latest_complete_graph_batch(commits: DataFrame, tables: tuple[str, ...] = ("vertices", "edges")) -> DataFrame:
    """Zero or one row: the greatest batch id committed for all of ``tables``."""
    complete = (
        commits.where(F.col("table_name").isin(*tables))
        .groupBy("batch_id")
        .agg(F.count_distinct("table_name").alias("tables"))
        .where(F.col("tables") == len(tables))
    )
    return complete.agg(F.max("batch_id").alias("batch_id")).where(F.col("batch_id").isNotNull())


def latest_committed_batch(commits: DataFrame, table_name: str) -> DataFrame:
    """Zero or one row: the greatest batch id committed for ``table_name``."""
    return (committed_batches(commits, table_name).agg(F.max("batch_id").alias("batch_id"))
            .where(F.col("batch_id").isNotNull()))


def rows_of_batches(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows whose batch id is in ``batches`` (a semi join, so nothing is duplicated)."""
    return rows.join(batches.select("batch_id"), "batch_id", "left_semi")


def rows_of_single_batch(rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of the one batch in ``batch`` (at most one row, so it is broadcast)."""
    return rows.join(F.broadcast(batch.select("batch_id")), "batch_id", "left_semi")


def current_metric_rows(metrics: DataFrame, commits: DataFrame) -> DataFrame:
    """Per window group, its row from the greatest committed metrics batch holding it.

    Reduced with ``max_by`` in one aggregate; nothing is ranked or joined back.
    """
    committed = rows_of_batches(metrics, committed_batches(commits, "metrics"))
    keys = ["window_start", "product_cat", "action_type"]
    others = [c for c in metrics.columns if c not in keys]
    latest = committed.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.col("batch_id")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in others]).select(*metrics.columns)


@dataclass(frozen=True)
class SnapshotTables:
    """The per-batch outputs of the streaming jobs, as DataFrames.

    ``vertices`` (batch_id, id, type, label), ``edges`` (batch_id, src, dst,
    relationship), ``metrics`` (batch_id and the window metric columns),
    ``degrees`` and ``components`` (batch_id, id and the measure). Finished
    writes are in ``commits`` (table_name, batch_id, committed_at), those of
    degrees and components in ``measure_commits``. Rows of uncommitted
    batches may be present; every reader filters by the commits.
    """

    vertices: DataFrame
    edges: DataFrame
    metrics: DataFrame
    commits: DataFrame
    degrees: DataFrame
    components: DataFrame
    measure_commits: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, tables_dir: str) -> "SnapshotTables":
        """Snapshot tables stored as ``<name>.parquet`` in one folder; absent tables are empty."""
        return cls(
            vertices=read_snapshot(spark, tables_dir, "vertices"),
            edges=read_snapshot(spark, tables_dir, "edges"),
            metrics=read_snapshot(spark, tables_dir, "metrics"),
            commits=read_commits(spark, tables_dir),
            degrees=read_snapshot(spark, tables_dir, "degrees"),
            components=read_snapshot(spark, tables_dir, "components"),
            measure_commits=read_commits(spark, tables_dir, "measure_commits"),
        )


def table_last_modified(spark: SparkSession, path: str) -> DataFrame:
    """One row: ``last_modified`` (newest file time of the Parquet table at ``path``, null if it has no
    file or does not exist) and ``last_modified_time`` (that time as ``HH:mm:ss`` UTC, or a dash).

    Only file metadata is read, never the rows.
    """
    try:
        files = spark.read.parquet(path).select(F.col("_metadata.file_modification_time").alias("t"))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            files = spark.createDataFrame([], "t timestamp")
        else:
            raise
    latest = files.agg(F.max("t").alias("last_modified"))
    return latest.select("last_modified",
                         F.coalesce(hms_utc(F.col("last_modified")), F.lit("—")).alias("last_modified_time"))
