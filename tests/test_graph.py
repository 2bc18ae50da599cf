"""Graph construction, degrees, filters, views and summaries on the golden fixture."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketgraph.operators import graph as g
from marketgraph.operators import summaries as s
from marketgraph.sources.events import valid_events
from tests.helpers import GOLDEN, events_df, sorted_rows, ts


def _graph(spark, rows=GOLDEN):
    return g.build_graph(valid_events(events_df(spark, rows)))


def test_vertices_keep_every_label(spark):
    graph = _graph(spark)
    rows = sorted_rows(graph.vertices)
    assert len(rows) == 12
    kinds = {t: sum(1 for r in rows if r[1] == t) for t in ("USER", "SELLER", "PRODUCT")}
    assert kinds == {"USER": 5, "SELLER": 3, "PRODUCT": 4}
    assert ("usr_0001", "USER", "Nice") in rows and ("usr_0001", "USER", "Paris") in rows
    assert ("usr_0004", "USER", None) in rows
    assert graph.vertices.select("id").distinct().count() == 10


def test_edges_keep_repeats_and_offer_once(spark):
    edges = sorted_rows(_graph(spark).edges)
    assert len(edges) == 10
    rel = {r: sum(1 for e in edges if e[2] == r) for r in ("AIME", "VOUT", "ACHAT", "PROPOSE")}
    assert rel == {"AIME": 3, "VOUT": 2, "ACHAT": 1, "PROPOSE": 4}
    assert edges.count(("usr_0001", "prod_0001", "AIME")) == 2


def test_degrees(spark):
    deg = {r["id"]: (r["in_degree"], r["out_degree"], r["degree"]) for r in g.degrees(_graph(spark).edges).collect()}
    assert deg["usr_0001"] == (0, 3, 3)
    assert deg["sel_0001"] == (0, 2, 2)
    assert deg["prod_0001"] == (5, 0, 5)
    assert deg["prod_0002"] == (2, 0, 2)
    assert deg["prod_0003"] == (3, 0, 3)
    assert sum(v[0] for v in deg.values()) == 10 and sum(v[1] for v in deg.values()) == 10


def test_degrees_count_parallel_edges_and_self_loops(spark):
    edges = spark.createDataFrame([("a", "b", "x"), ("a", "b", "x"), ("c", "c", "x")], "src string, dst string, relationship string")
    deg = {r["id"]: r["degree"] for r in g.degrees(edges).collect()}
    assert deg == {"a": 2, "b": 2, "c": 2}


def test_invalid_rows_never_reach_the_graph(spark):
    # Made-up dirty rows: a garbage line (all null) and rows missing one required field.
    dirty = GOLDEN + [
        (None, None, None, None, None, None, None, None),
        (ts("2024-01-01 12:02:00"), None, "Paris", "prod_0009", "Loft", "sel_0009", "AIME", 1.0),
        (ts("2024-01-01 12:02:00"), "usr_0009", "Paris", "prod_0009", "Loft", "sel_0009", None, 1.0),
    ]
    graph = _graph(spark, dirty)
    assert graph.edges.count() == 10
    assert graph.vertices.where(F.col("id").isNull()).count() == 0


def test_filter_edges_always_keeps_offers(spark):
    edges = _graph(spark).edges
    assert g.filter_edges(edges, []).count() == 4
    assert g.filter_edges(edges, ["ACHAT"]).count() == 5
    assert g.filter_edges(edges, ["aime"]).count() == 4


def test_graph_view_is_bounded_and_induced(spark):
    graph = _graph(spark)
    view = g.graph_view_vertices(graph.vertices, cap=4)
    rows = view.collect()
    assert len(rows) == 4
    ids = {r["id"] for r in rows}
    for r in rows:
        assert r["title"] == f"{r['type']} — {r['id']}"
        assert r["short_label"] == (r["label"] if r["label"] is not None else r["id"])[:18]
    sub = g.graph_view_edges(graph.vertices, graph.edges, cap=4).collect()
    assert all(e["src"] in ids and e["dst"] in ids for e in sub)
    whole = g.graph_view_edges(graph.vertices, graph.edges, cap=100)
    assert whole.count() == 10


def test_short_label_counts_code_points(spark):
    # A made-up label with decomposed accents: each combining mark is one code point.
    label = "Sainte-Clémence-sur-Mer"
    df = spark.createDataFrame([("usr_1", "USER", label), ("usr_2", "USER", None)], "id string, type string, label string")
    got = {r["id"]: r["short_label"] for r in g.graph_view_vertices(df).collect()}
    assert got == {"usr_1": label[:18], "usr_2": "usr_2"}


def test_summaries(spark):
    graph = _graph(spark)
    counts = s.graph_counts(graph.vertices, graph.edges).collect()[0].asDict()
    assert counts == {"users": 5, "sellers": 3, "products": 4, "distinct_users": 4, "distinct_sellers": 3,
                      "distinct_products": 3, "edge_count": 10, "action_edge_count": 6}
    cities = {r["city"]: r["user_rows"] for r in s.users_per_city(graph.vertices).collect()}
    assert cities == {"Paris": 2, "Lyon": 1, "Nice": 1}
    top = [(r["rank"], r["city"]) for r in s.top_cities(graph.vertices, 2).collect()]
    assert sorted(top) == [(1, "Paris"), (2, "Lyon")]
    mix = [(r["action"], r["edge_count"]) for r in s.action_distribution(graph.edges).collect()]
    assert mix == [("AIME", 3), ("VOUT", 2), ("ACHAT", 1)]
    conflicts = {(r["id"], r["type"]): r["labels"] for r in s.label_conflicts(graph.vertices).collect()}
    assert conflicts == {("usr_0001", "USER"): ["Nice", "Paris"], ("prod_0003", "PRODUCT"): ["Loft", "Parking"]}
    assert [tuple(r) for r in s.parallel_edges(graph.edges).collect()] == [("usr_0001", "prod_0001", "AIME", 2)]


def test_counts_on_an_empty_graph_are_zero(spark):
    graph = _graph(spark, [])
    counts = s.graph_counts(graph.vertices, graph.edges).collect()
    assert len(counts) == 1 and set(counts[0].asDict().values()) == {0}
    size = s.graph_size(graph.vertices, graph.edges).collect()[0].asDict()
    assert size == {"vertex_rows": 0, "edge_rows": 0, "distinct_ids": 0}
    assert s.action_distribution(graph.edges).count() == 0


def test_top_degree_vertices_rank_per_type(spark):
    graph = _graph(spark)
    rows = s.top_degree_vertices(graph.vertices, graph.edges, k=2).collect()
    by_type = {}
    for r in rows:
        by_type.setdefault(r["type"], []).append((r["rank"], r["id"], r["degree"]))
    assert sorted(by_type["PRODUCT"]) == [(1, "prod_0001", 5), (2, "prod_0003", 3)]
    assert sorted(by_type["USER"]) == [(1, "usr_0001", 3), (2, "usr_0002", 1)]
