"""marketgraph: Spark analytics for marketplace interaction events.

Users like (``AIME``), vote on (``VOUT``) or buy (``ACHAT``) listings that
sellers offer. From a table or a stream of those events the library computes
sliding-window activity and price metrics, builds the user / seller / listing
graph with its degrees and connected components, and answers the summary
queries of a reporting page. Everything is expressed with the DataFrame API
so Catalyst plans it and the work scales with the cluster.

Subpackages:

- ``sources``: event tables, raw JSON Lines ingestion, per-batch snapshots.
- ``functions``: column expressions (exact money rounding, UTC calendar
  helpers, display labels, strict timestamp parsing).
- ``operators``: DataFrame -> DataFrame building blocks (graph, components,
  windows, summaries).
- ``plans``: named jobs ``(spark, tables_dir) -> DataFrame`` over the tables.
- ``streaming``: Structured Streaming jobs, replay-safe sinks and the batch
  replay of the streaming semantics used for backfills.
"""

__version__ = "0.1.0"
