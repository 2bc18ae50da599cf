"""Connected components on graph shapes, against a union-find."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketgraph.operators import components as cc
from marketgraph.plans.components import component_sizes

EDGE_DDL = "src string, dst string"


def _union_find(ids, edges):
    parent = {i: i for i in ids}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: min(members) for members in groups.values() for x in members}


def _components(spark, ids, edges):
    v = spark.createDataFrame([(i,) for i in ids], "id string")
    e = spark.createDataFrame(edges, EDGE_DDL)
    return {r["id"]: r["component"] for r in cc.connected_components(v, e).collect()}


def test_empty_graph(spark):
    assert _components(spark, [], []) == {}


def test_isolated_vertices_are_their_own_component(spark):
    assert _components(spark, ["b", "a", "c"], []) == {"a": "a", "b": "b", "c": "c"}


def test_path_of_1000_vertices_converges_fast(spark):
    ids = [f"v{i:04d}" for i in range(1000)]
    edges = [(ids[i], ids[i + 1]) for i in range(999)]
    got = _components(spark, ids, edges)
    assert set(got.values()) == {"v0000"} and len(got) == 1000


def test_path_in_reverse_id_order(spark):
    ids = [f"v{i:04d}" for i in range(300)]
    edges = [(ids[i + 1], ids[i]) for i in reversed(range(299))]
    assert set(_components(spark, ids, edges).values()) == {"v0000"}


def test_star_with_10000_leaves(spark):
    leaves = [f"leaf{i:05d}" for i in range(10_000)]
    edges = [(leaf, "hub") for leaf in leaves]
    got = _components(spark, ["hub", *leaves], edges)
    assert set(got.values()) == {"hub"} and len(got) == 10_001


def test_parallel_edges_and_self_loops_change_nothing(spark):
    edges = [("a", "b"), ("a", "b"), ("b", "a"), ("c", "c"), ("d", "e")]
    got = _components(spark, ["a", "b", "c", "d", "e"], edges)
    assert got == {"a": "a", "b": "a", "c": "c", "d": "d", "e": "d"}


def test_component_count_and_sizes(spark):
    v = spark.createDataFrame([("u1", "USER", "x"), ("u1", "USER", "y"), ("p1", "PRODUCT", None),
                               ("s1", "SELLER", "s1"), ("u2", "USER", None), ("p2", "PRODUCT", "z")],
                              "id string, type string, label string")
    e = spark.createDataFrame([("u1", "p1", "AIME"), ("u1", "p1", "AIME"), ("s1", "p1", "PROPOSE"),
                               ("u2", "p2", "VOUT")], "src string, dst string, relationship string")
    comps = cc.connected_components(v, e)
    count = cc.component_count(comps).collect()[0]
    assert (count["component_count"], count["vertex_count"]) == (2, 5)
    sizes = {r["component"]: tuple(r)[1:] for r in cc.component_sizes(comps, v, e).collect()}
    assert sizes == {"p1": (3, 1, 1, 1, 3), "p2": (2, 1, 0, 1, 1)}


def test_component_sizes_group_vertices_once(spark, workdir):
    """Labels play no part in the sizes, so vertex rows are not made distinct by label first."""
    spark.sql("""SELECT timestamp'2026-01-01' AS event_time, 'u' AS user_id, city AS user_city, 'p' AS product_id, 'c' AS product_cat,
        's' AS seller_id, 'AIME' AS action_type, 1.0D AS price, 'f' AS source_file, timestamp'2026-01-01' AS arrival_time
        FROM VALUES ('x'), ('y'), (null) AS t(city)""").write.parquet(f"{workdir}/listing_events.parquet")
    sizes = component_sizes(spark, workdir)
    assert [tuple(r) for r in sizes.collect()] == [("p", 3, 1, 1, 1, 4)]
    assert "user_city" not in sizes._jdf.queryExecution().optimizedPlan().toString().split("Relation")[0]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), max_size=60),
       st.lists(st.integers(0, 40), max_size=10))
def test_random_graphs_match_union_find(spark, pairs, lonely):
    edges = [(f"n{a:02d}", f"n{b:02d}") for a, b in pairs]
    ids = sorted({f"n{i:02d}" for i in lonely} | {x for e in edges for x in e})
    assert _components(spark, ids, edges) == _union_find(ids, edges)


def test_rounds_compare_numbers_instead_of_texts(spark, monkeypatch):
    kept, step = [], cc.RoundTables.step

    def recorded(self, df, number, name):
        kept.extend(df.select([c for c in df.columns if c in ("u", "v", "m")]).dtypes)
        return step(self, df, number, name)

    monkeypatch.setattr(cc.RoundTables, "step", recorded)
    assert _components(spark, ["é"], [("z", "é"), ("b", "z"), ("c", "d")]) == {"é": "b", "z": "b", "b": "b", "c": "c", "d": "c"}
    assert {kind for _, kind in kept} == {"bigint"}


def test_ids_with_the_same_number_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(cc, "id_number", lambda column: F.length(column).cast("long"))
    assert _components(spark, ["e"], [("a", "bb"), ("c", "dd")]) == {"a": "a", "bb": "a", "c": "c", "dd": "c", "e": "e"}


def test_tasks_pass_on_one_pair_per_vertex(spark, monkeypatch):
    """Repeated links between few vertices leave their task as one pair per vertex, also when it works in many chunks."""
    monkeypatch.setattr(cc, "CHUNK_BYTES", 20_000)
    links = spark.range(0, 50_000, 1, 2).selectExpr(
        "concat('u', id % 50) AS src", "if(id % 97 = 0, null, concat('p', id % 10)) AS dst")
    stars = cc.local_stars(links)
    assert stars.count() == 2 * 60
    found = {r["id"]: r["component"] for r in cc.connected_components(None, links).collect()}
    assert found == _union_find([], {tuple(r) for r in links.where("dst IS NOT NULL").distinct().collect()})


def test_hub_join_is_split(spark):
    """A star around one vertex: the join of its pairs runs in several tasks, and the result is one component."""
    edges = spark.range(0, 400_000, 1, 8).select(F.lit("b").alias("src"), F.md5(F.concat(F.lit("c"), F.col("id"))).alias("dst"))
    edges = edges.where("dst > 'c'")
    tight = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
             "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in tight}
    for key, value in tight.items():
        spark.conf.set(key, value)
    try:
        rounds = cc.RoundTables(spark)
        linked = cc._large_star(cc.undirected_pairs(edges), lambda df, name: rounds.step(df, 1, name))
        linked.collect()
        assert "skew" in linked._jdf.queryExecution().executedPlan().toString()
        components = cc.connected_components(None, edges)
        assert components.select("component").distinct().count() == 1
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
