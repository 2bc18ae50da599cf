"""The user / seller / listing interaction graph.

Vertices are ``(id, type, label)`` rows: a user labelled by the city of the
event, a seller labelled by its own id, a listing labelled by its category.
Labels are taken per event, so one id can have several vertex rows; the
vertex table keeps every distinct triple. Edges form a directed multigraph:
one edge per user action (``user -> listing``, relationship = action, repeats
kept) and one ``PROPOSE`` edge per distinct seller offering a listing.

All functions are DataFrame -> DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph import config
from marketgraph.functions.display import md5_order, short_label, vertex_title


@dataclass(frozen=True)
class Graph:
    """A property graph as a pair of DataFrames."""

    vertices: DataFrame  # id, type, label
    edges: DataFrame  # src, dst, relationship


def vertex_rows(events: DataFrame) -> DataFrame:
    """``(id, type, label)`` of each event's user, seller and listing, repeats included."""
    triples = F.array(
        F.struct(F.col("user_id").alias("id"), F.lit(config.USER).alias("type"),
                 F.col("user_city").alias("label")),
        F.struct(F.col("seller_id").alias("id"), F.lit(config.SELLER).alias("type"),
                 F.col("seller_id").alias("label")),
        F.struct(F.col("product_id").alias("id"), F.lit(config.PRODUCT).alias("type"),
                 F.col("product_cat").alias("label")),
    )
    return events.select(F.inline(triples))


def build_vertices(events: DataFrame) -> DataFrame:
    """Distinct ``(id, type, label)`` rows of users, sellers and listings, in one scan.

    The three projections are expanded row-wise and deduplicated by one
    aggregate; the partial aggregate before the shuffle collapses hot ids.
    """
    return vertex_rows(events).distinct()


def action_edges(events: DataFrame) -> DataFrame:
    """One ``user -> listing`` edge per event; repeated actions stay parallel edges."""
    return events.select(
        F.col("user_id").alias("src"),
        F.col("product_id").alias("dst"),
        F.col("action_type").alias("relationship"),
    )


def offer_edges(events: DataFrame) -> DataFrame:
    """One ``seller -> listing`` ``PROPOSE`` edge per distinct seller and listing."""
    return (
        events.select(F.col("seller_id").alias("src"), F.col("product_id").alias("dst"))
        .distinct()
        .withColumn("relationship", F.lit(config.OFFER))
    )


def build_edges(events: DataFrame) -> DataFrame:
    """Action edges plus offer edges (union all)."""
    return action_edges(events).unionByName(offer_edges(events))


def event_links(events: DataFrame) -> DataFrame:
    """Links for connectivity: user to listing and seller to listing, one row each per event.

    Every vertex of the graph is an end of one of them, and offer edges add
    no link these lack, so components need neither the vertex table nor the
    deduplicated offer edges.
    """
    return events.select(F.inline(F.array(
        F.struct(F.col("user_id").alias("src"), F.col("product_id").alias("dst")),
        F.struct(F.col("seller_id").alias("src"), F.col("product_id").alias("dst")),
    )))


def build_graph(events: DataFrame) -> Graph:
    """Vertices and edges of the valid events."""
    return Graph(build_vertices(events), build_edges(events))


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, in_degree, out_degree, degree)`` for every edge endpoint.

    Each edge is expanded into its two endpoints and counted in one
    aggregate, instead of joining two separate counts: one shuffle, and the
    partial aggregate absorbs hub vertices. Parallel edges each count; a
    self-loop adds one to each side.
    """
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
    ))).where(F.col("id").isNotNull())
    return (
        ends.groupBy("id")
        .agg(F.sum("i").cast("long").alias("in_degree"), F.sum("o").cast("long").alias("out_degree"))
        .withColumn("degree", F.col("in_degree") + F.col("out_degree"))
    )


def filter_edges(edges: DataFrame, actions: Iterable[str] = config.ACTIONS) -> DataFrame:
    """Edges whose relationship is one of ``actions``; offer edges always pass."""
    keep = sorted(set(actions) | {config.OFFER})
    return edges.where(F.col("relationship").isin(keep))


def action_only_edges(edges: DataFrame, actions: Iterable[str] = config.ACTIONS) -> DataFrame:
    """Edges whose relationship is exactly one of the known user actions."""
    return edges.where(F.col("relationship").isin(list(actions)))


def vertices_of_type(vertices: DataFrame, vertex_type: str = config.USER) -> DataFrame:
    """Vertex rows of one type."""
    return vertices.where(F.col("type") == F.lit(vertex_type))


def graph_view_vertices(vertices: DataFrame, cap: int = config.VIEW_VERTEX_CAP) -> DataFrame:
    """The first ``cap`` vertex rows in MD5-of-id order, with display label and title.

    Ordering by a hash of the id mixes users, sellers and listings, so the
    view has edges; ties break on label (nulls first) and type, making the
    order total. ``orderBy().limit()`` runs as a distributed top-k.
    """
    top = (
        vertices.select("id", "type", "label")
        .orderBy(md5_order(F.col("id")), F.col("label").asc_nulls_first(), F.col("type"))
        .limit(cap)
    )
    return top.select(
        "id", "type", "label",
        short_label(F.col("label"), F.col("id")).alias("short_label"),
        vertex_title(F.col("type"), F.col("id")).alias("title"),
    )


def induced_subgraph(edges: DataFrame, vertex_ids: DataFrame) -> DataFrame:
    """Edges whose two ends are both in ``vertex_ids`` (column ``id``); repeats kept.

    ``vertex_ids`` must be bounded (the view holds at most ``cap`` rows), so
    it is broadcast and both semi joins run map-side without a shuffle.
    """
    ids = F.broadcast(vertex_ids.select("id").where(F.col("id").isNotNull()).distinct())
    return (
        edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
        .select("src", "dst", "relationship")
    )


def graph_view_edges(vertices: DataFrame, edges: DataFrame, cap: int = config.VIEW_VERTEX_CAP,
                     actions: Iterable[str] = config.ACTIONS) -> DataFrame:
    """Edges of the bounded view: the action filter, then the subgraph induced by the view."""
    view = graph_view_vertices(vertices, cap)
    return induced_subgraph(filter_edges(edges, actions), view)
