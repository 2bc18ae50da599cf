"""Summaries of the graph for the reporting page and for graph audits.

Counts follow row semantics where the page shows vertex rows (an id with two
labels counts twice) and add distinct-id counts beside them. Single-row
results combine partial aggregates by a union and a sum, never by a join.
Top-k reports use ``orderBy().limit()``, a distributed top-k, and number
their rows afterwards on the k survivors only; top-k per group ranks inside
hash buckets first, so no task ever sorts a whole group.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketgraph import config
from marketgraph.operators.graph import action_only_edges, degrees


def _zero_filled_sum(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Sum single-row partial results that each fill some of ``columns``; missing ones count 0."""
    filled = []
    for part in parts:
        have = set(part.columns)
        filled.append(part.select(*[
            (F.col(c) if c in have else F.lit(0)).cast("long").alias(c) for c in columns
        ]))
    union = filled[0]
    for part in filled[1:]:
        union = union.unionByName(part)
    return union.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in columns])


def graph_counts(vertices: DataFrame, edges: DataFrame, null_ids_count: bool = True) -> DataFrame:
    """Vertex rows and distinct ids per type, all edges and action edges; zeros on an empty graph.

    ``null_ids_count`` decides whether vertex rows with a null id count as
    rows (snapshot tables can hold them); distinct ids never include null.
    """
    rows = vertices if null_ids_count else vertices.where(F.col("id").isNotNull())
    per_id = rows.groupBy("id", "type").agg(F.count(F.lit(1)).alias("n"))
    vertex_part = per_id.agg(*[
        agg for kind, name in ((config.USER, "users"), (config.SELLER, "sellers"), (config.PRODUCT, "products"))
        for agg in (
            F.sum(F.when(F.col("type") == kind, F.col("n"))).alias(name),
            F.count_if((F.col("type") == kind) & F.col("id").isNotNull()).alias(f"distinct_{name}"),
        )
    ])
    edge_part = edges.agg(
        F.count(F.lit(1)).alias("edge_count"),
        F.count_if(F.col("relationship").isin(list(config.ACTIONS))).alias("action_edge_count"),
    )
    cols = ["users", "sellers", "products", "distinct_users", "distinct_sellers", "distinct_products",
            "edge_count", "action_edge_count"]
    return _zero_filled_sum([vertex_part, edge_part], cols)


def graph_size(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertex rows, edge rows and distinct vertex ids; zeros on an empty graph."""
    per_id = vertices.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    vertex_part = per_id.agg(F.sum("n").alias("vertex_rows"),
                             F.count_if(F.col("id").isNotNull()).alias("distinct_ids"))
    edge_part = edges.agg(F.count(F.lit(1)).alias("edge_rows"))
    return _zero_filled_sum([vertex_part, edge_part], ["vertex_rows", "edge_rows", "distinct_ids"])


def action_distribution(edges: DataFrame, actions: Iterable[str] = config.ACTIONS) -> DataFrame:
    """Edges per known action with its share of all action edges, largest first.

    After the aggregate there is at most one row per action, so the total is
    a window over a handful of rows.
    """
    counts = (
        action_only_edges(edges, actions)
        .groupBy(F.col("relationship").alias("action"))
        .agg(F.count(F.lit(1)).alias("edge_count"))
    )
    total = F.sum("edge_count").over(Window.partitionBy())
    return (
        counts.withColumn("share", F.col("edge_count") / total)
        .orderBy(F.col("edge_count").desc(), F.col("action"))
    )


def users_per_city(vertices: DataFrame) -> DataFrame:
    """User vertex rows per non-null city label."""
    return (
        vertices.where((F.col("type") == config.USER) & F.col("label").isNotNull())
        .groupBy(F.col("label").alias("city"))
        .agg(F.count(F.lit(1)).alias("user_rows"))
    )


def ranked_top(df: DataFrame, k: int, *order) -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based ``rank`` column; the order must be total."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_cities(vertices: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` cities with most user vertex rows; ties by city in code point order."""
    ranked = ranked_top(users_per_city(vertices), k, F.col("user_rows").desc(), F.col("city"))
    return ranked.select("rank", "city", "user_rows")


def vertex_kinds(vertices: DataFrame) -> DataFrame:
    """Distinct ``(id, type)`` pairs: which roles each id plays."""
    return vertices.select("id", "type").where(F.col("id").isNotNull()).distinct()


def degree_distribution(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Number of distinct ids of each type per degree value."""
    deg = degrees(edges).select("id", "degree")
    return (
        vertex_kinds(vertices).join(deg, "id", "left")
        .select("type", F.coalesce(F.col("degree"), F.lit(0)).cast("long").alias("degree"))
        .groupBy("type", "degree")
        .agg(F.count(F.lit(1)).alias("vertices"))
    )


def top_k_per_group(df: DataFrame, group_cols: list[str], k: int, order: list, tie_key: str,
                    buckets: int = 1024) -> DataFrame:
    """First ``k`` rows of each group in ``order`` (a total order), with a 1-based ``rank``.

    Two levels, one scan: rows are first ranked inside (group, hash bucket of
    ``tie_key``) and cut to ``k``, so the final per-group ranking sees at
    most ``buckets * k`` rows per group however large the group is.
    """
    bucket = F.pmod(F.xxhash64(F.col(tie_key)), F.lit(buckets))
    local = Window.partitionBy(*group_cols, bucket).orderBy(*order)
    candidates = df.withColumn("_local_rank", F.row_number().over(local)).where(F.col("_local_rank") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (candidates.withColumn("rank", F.row_number().over(final).cast("int"))
            .where(F.col("rank") <= k).drop("_local_rank"))


def top_degree_vertices(vertices: DataFrame, edges: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` highest-degree ids of each type; ties by id."""
    deg = degrees(edges).select("id", "degree")
    typed = (vertex_kinds(vertices).join(deg, "id", "left")
             .withColumn("degree", F.coalesce(F.col("degree"), F.lit(0)).cast("long")))
    ranked = top_k_per_group(typed, ["type"], k, [F.col("degree").desc(), F.col("id")], tie_key="id")
    return ranked.select("type", "rank", "id", "degree")


def label_conflicts(vertices: DataFrame) -> DataFrame:
    """Ids carrying two or more distinct non-null labels for one type, labels sorted."""
    return (
        vertices.where(F.col("label").isNotNull())
        .groupBy("id", "type")
        .agg(F.array_sort(F.collect_set("label")).alias("labels"))
        .select("id", "type", F.size("labels").cast("long").alias("label_count"), "labels")
        .where(F.col("label_count") >= 2)
    )


def parallel_edges(edges: DataFrame) -> DataFrame:
    """Edges that occur two or more times, with their multiplicity."""
    return (
        edges.groupBy("src", "dst", "relationship")
        .agg(F.count(F.lit(1)).alias("multiplicity"))
        .where(F.col("multiplicity") >= 2)
    )


def listing_neighbours(edges: DataFrame, listing: str = config.DEFAULT_LISTING) -> DataFrame:
    """Users and sellers linked to one listing, per relationship, with edge counts."""
    return (
        edges.where(F.col("dst") == F.lit(listing))
        .groupBy(F.col("src").alias("neighbour"), "relationship")
        .agg(F.count(F.lit(1)).alias("edge_count"))
    )
