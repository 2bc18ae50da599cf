"""Connected components of the interaction graph.

The graph is treated as undirected and relationships are ignored. A
component is labelled by its smallest vertex id (binary UTF-8 order, which is
Unicode code point order).

The algorithm alternates the large-star and small-star rounds of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014), on the set
of distinct undirected pairs ``(u, v)`` with ``u > v``. Each round is a few
aggregates and equi-joins on the vertex key, so it never builds neighbour
lists. A hub vertex is absorbed by partial aggregation; its join with the
smallest neighbours is split by adaptive execution, which only does so if no
aggregate stands between shuffle and join. So the smallest neighbours are
written as a table first. The number of rounds grows polylogarithmically with
the graph, not with its diameter. Every step is written under the session's
checkpoint folder, so the lineage stays short and a lost executor only
recomputes the current step; tables of earlier rounds are removed. The loop
stops at a star forest, where every pair points from a vertex to its
component's smallest id.

A graph of actions has many more edges than vertices. So on a large graph every
task first joins its own edges into components, in chunks of bounded size, and
passes on one pair per vertex instead of one per edge.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph import config
from marketgraph.session import scratch_dir


CHUNK_BYTES = 32_000_000  # edges that a task joins at once


def undirected_pairs(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ``(u, v)`` pairs with ``u > v``; self-loops and null ends dropped."""
    return (
        edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
        .where(F.col("v").isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )


def _large_star(pairs: DataFrame, keep) -> DataFrame:
    """Link every strictly larger neighbour of ``x`` to the smallest of ``x`` and its neighbours."""
    larger = pairs.select(F.col("v").alias("u"), F.col("u").alias("v"))
    smallest = keep(pairs.unionByName(larger).groupBy("u").agg(F.min("v").alias("m")), "large-smallest")
    return (
        larger.join(smallest, "u")
        .select(F.col("v").alias("u"), F.least(F.col("u"), F.col("m")).alias("v"))
        .distinct()
    )


def _small_star(pairs: DataFrame, keep) -> DataFrame:
    """Link ``x`` and all its smaller neighbours to the smallest of them."""
    smallest = keep(pairs.groupBy("u").agg(F.min("v").alias("m")), "small-smallest")
    others = pairs.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return others.unionByName(smallest.withColumnRenamed("m", "v")).distinct()


def _is_star_forest(pairs: DataFrame) -> bool:
    """True when every vertex points to one root and no root points further (one job)."""
    per_vertex = pairs.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
    forked = per_vertex.where(F.col("n") > 1).select(F.lit(1).alias("bad"))
    # Near the end almost all pairs have one root: each is looked up once, not once a pair.
    chained = pairs.select("v").distinct().join(per_vertex.select(F.col("u").alias("v")), "v", "left_semi").select(
        F.lit(1).alias("bad"))
    return forked.unionByName(chained).isEmpty()


class RoundTables:
    """Keeps each step of a round as a table under a new folder of the session's checkpoint folder (large graphs)."""

    numbered = True  # the rounds run on numbers instead of text ids

    def __init__(self, spark):
        self.spark = spark
        self.folder = scratch_dir(spark, "components")

    def step(self, df: DataFrame, number: int, name: str) -> DataFrame:
        """Write a step's result and read it back: the lineage ends here."""
        path = f"{self.folder}/round-{number:03d}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def finish(self, df: DataFrame, number: int) -> DataFrame:
        """Write a round's result, then remove the tables this run wrote for the round before."""
        result = self.step(df, number, "pairs")
        if number > 1:
            self._remove(f"{self.folder}/round-{number - 1:03d}")
        return result

    def _remove(self, folder: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


class BatchRounds(RoundTables):
    """Keeps one table a round, for small graphs such as that of one micro-batch; :meth:`release` removes them all."""

    numbered = False  # numbering costs more than it saves

    def step(self, df: DataFrame, number: int, name: str) -> DataFrame:
        """Steps of a small graph are computed within their round."""
        return df

    def finish(self, df: DataFrame, number: int = 0) -> DataFrame:
        """Write a table and read it back; it stays until :meth:`release`."""
        return super().step(df, number, uuid.uuid4().hex)

    def release(self) -> None:
        """Remove this run's tables, once the caller has written its results."""
        self._remove(self.folder)


def component_pointers(pairs: DataFrame, max_rounds: int = config.MAX_COMPONENT_ROUNDS,
                       rounds: RoundTables | None = None) -> DataFrame:
    """Run the rounds to convergence; returns ``(u, v)``: vertex ``u`` belongs to root ``v``.

    By default each round's result is written as a table under the session's
    checkpoint folder, so a lost executor recomputes at most one round and
    the plan of the next round starts from a plain scan. A star forest is a
    fixed point of both rounds, so the first round runs unconditionally.
    """
    keep = rounds if rounds is not None else RoundTables(pairs.sparkSession)
    current = pairs
    for step in range(1, max_rounds + 1):
        def keep_step(df, name, number=step):
            return keep.step(df, number, name)

        linked = keep_step(_large_star(current, keep_step), "large")
        current = keep.finish(_small_star(linked, keep_step), step)
        if _is_star_forest(current):
            return current
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` positions the smallest one connected to it, by links between ``a`` and ``b``."""
    root = np.arange(count)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(above := root[root], root):
            root = above
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
    return root


def _stars(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    """``(id, root)`` of every vertex of a chunk of edges; vertices connected within the chunk have the same root."""
    ends = pa.concat_arrays([batch.column(end) for end in (0, 1) for batch in chunk]).dictionary_encode()
    a, b = ends.indices.fill_null(-1).to_numpy().reshape(2, -1)
    whole = (a >= 0) & (b >= 0)
    root = _roots(len(ends.dictionary), a[whole], b[whole])
    return pa.RecordBatch.from_arrays([ends.dictionary, ends.dictionary.take(pa.array(root))], names=["id", "root"])


def local_stars(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id, root)`` pairs that connect the same vertices as ``edges``: one per vertex and task, or few if a task has many."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for batch in batches:
            chunk.append(batch)
            size += batch.nbytes
            if size >= CHUNK_BYTES:
                stars = _stars(chunk)
                if stars.nbytes > CHUNK_BYTES // 2:
                    yield stars
                    chunk, size = [], 0
                else:  # they stand for their edges in the next chunk
                    chunk, size = [stars], stars.nbytes
        if chunk:
            yield _stars(chunk)

    ends = edges.select(F.col(src).alias("id"), F.col(dst).alias("root"))
    return ends.mapInArrow(run, ends.schema)


def connected_components(vertex_ids: DataFrame | None, edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = config.MAX_COMPONENT_ROUNDS,
                         rounds: RoundTables | None = None) -> DataFrame:
    """``(id, component)`` for every distinct id of ``vertex_ids`` (column ``id``) and every edge end.

    With ``vertex_ids=None`` the vertices are the edge ends. A vertex without
    edges is its own component. ``rounds`` chooses how rounds are kept
    (tables by default, see :class:`BatchRounds` for small graphs).

    On a large graph the rounds run on a 64-bit hash of each id, which is
    compared and shuffled much faster than text; each component's smallest id
    is looked up at the end. Should two ids share a hash, the rounds run on
    the ids themselves.
    """
    keep = rounds if rounds is not None else RoundTables(edges.sparkSession)
    if keep.numbered:
        stars = keep.step(local_stars(edges, src, dst).select(
            "id", id_number("id").alias("src"), id_number("root").alias("dst")), 0, "stars")
        ends = stars.select("id")
    else:
        ends = edges.select(F.inline(F.array(F.struct(F.col(src).alias("id")), F.struct(F.col(dst).alias("id")))))
    ids = ends if vertex_ids is None else vertex_ids.select("id").unionByName(ends)
    ids = ids.where(F.col("id").isNotNull()).distinct()
    if keep.numbered:
        ids = keep.step(ids.withColumn("number", id_number("id")), 0, "ids")
        if ids.groupBy("number").count().where("count > 1").isEmpty():
            return _named_components(ids, stars, max_rounds, keep)
    pointers = component_pointers(undirected_pairs(edges, src, dst), max_rounds, keep)
    return (
        ids.join(pointers.withColumnRenamed("u", "id"), "id", "left")
        .select("id", F.coalesce(F.col("v"), F.col("id")).alias("component"))
    )


def id_number(column: str) -> Column:
    """The number that stands for an id during the rounds."""
    return F.xxhash64(column)


def _named_components(ids: DataFrame, links: DataFrame, max_rounds: int, keep: RoundTables) -> DataFrame:
    """``(id, component)`` of ``ids`` (``id, number``), joined by ``links`` between their numbers."""
    pairs = keep.step(undirected_pairs(links), 1, "links")  # removed with the first round's tables
    pointers = component_pointers(pairs, max_rounds, keep)
    # Both are written, so that the join of a giant component's members can be split.
    members = keep.step(ids.join(pointers.withColumnRenamed("u", "number"), "number", "left").select(
        "id", F.coalesce("v", "number").alias("root")), 0, "members")
    names = keep.step(members.groupBy("root").agg(F.min("id").alias("component")), 0, "names")
    return members.join(names, "root").select("id", "component")


def component_count(components: DataFrame) -> DataFrame:
    """One row: ``component_count`` (roots label themselves) and ``vertex_count``."""
    return components.agg(
        F.count_if(F.col("id") == F.col("component")).cast("long").alias("component_count"),
        F.count(F.lit(1)).cast("long").alias("vertex_count"),
    )


def component_sizes(components: DataFrame, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per component: distinct vertices, users, sellers, listings and edge rows; ``vertices`` may repeat rows.

    Vertex types and edge counts are aggregated per id first, so each join is
    between tables with one row per id and hub vertices never meet a shuffle
    as a hot key.
    """
    kinds = vertices.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max((F.col("type") == config.USER).cast("int")).alias("is_user"),
        F.max((F.col("type") == config.SELLER).cast("int")).alias("is_seller"),
        F.max((F.col("type") == config.PRODUCT).cast("int")).alias("is_product"),
    )
    out_edges = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n_out"))
    per_id = (
        components.join(kinds, "id", "left")
        .join(out_edges, "id", "left")
    )
    return per_id.groupBy("component").agg(
        F.count(F.lit(1)).cast("long").alias("vertices"),
        F.coalesce(F.sum("is_user"), F.lit(0)).cast("long").alias("users"),
        F.coalesce(F.sum("is_seller"), F.lit(0)).cast("long").alias("sellers"),
        F.coalesce(F.sum("is_product"), F.lit(0)).cast("long").alias("products"),
        F.coalesce(F.sum("n_out"), F.lit(0)).cast("long").alias("edges"),
    )
