"""The backfill job: every output rebuilt from the landed JSON Lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators import graph as g
from marketgraph.operators.components import connected_components
from marketgraph.operators.windows import window_metrics
from marketgraph.plans.common import GRAPH_TABLES_SQL
from marketgraph.plans.components import REACH_SQL
from marketgraph.plans.ingest import PARSED_LINES_SQL, ingest_lines, read_event_lines
from marketgraph.session import scratch_dir
from marketgraph.streaming.jobs import read_output
from marketgraph.streaming.sinks import BatchTables


def backfill_outputs(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rebuild events, quarantine, window metrics and the graph with its measures; returns the measured vertices.

    All tables are written to ``output_dir`` as one batch with the streaming
    jobs' commit log. A second run commits a new attempt of that batch, which
    readers take instead of the first, so nothing is added to it.
    """
    root = output_dir or scratch_dir(spark, "backfill")
    tables = BatchTables(root)

    def written(rows: DataFrame, name: str) -> DataFrame:
        tables.write(rows, name, 0)
        return read_output(spark, root, name).drop("batch_id")

    # Parsing takes longest, so the parsed lines are written once and both tables are made from them.
    valid, rejected = ingest_lines(read_event_lines(spark, tables_dir))
    tables.write_batch({"events": valid, "quarantine": rejected}, 0)
    events = read_output(spark, root, "events").drop("batch_id")
    written(window_metrics(events), "metrics")
    vertices = written(g.build_vertices(events), "vertices")
    edges = written(g.build_edges(events), "edges")
    degrees = written(g.degrees(edges), "degrees")
    components = written(connected_components(None, g.event_links(events)), "components")
    return vertices.join(degrees, "id").join(components, "id").select(
        "id", "type", "label", "in_degree", "out_degree", "component")


BACKFILL_OUTPUTS_SQL = f"""WITH RECURSIVE {PARSED_LINES_SQL},
valid AS (SELECT * FROM r WHERE considered AND reason IS NULL),{GRAPH_TABLES_SQL},{REACH_SQL},
ends AS (SELECT src AS id, 0 AS i, 1 AS o FROM edges UNION ALL SELECT dst, 1, 0 FROM edges),
degrees AS (SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree FROM ends GROUP BY id)
SELECT id, type, label, in_degree, out_degree, component
FROM vertices JOIN degrees USING (id) JOIN comps USING (id)"""
