"""Named graph jobs over a dataset folder: tables, views and summaries.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over the tables
registered as views; the test suite compares the two.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marketgraph import config
from marketgraph.operators import graph as g
from marketgraph.operators import summaries as s
from marketgraph.plans.common import GRAPH_SQL, graph_of, write_table


def graph_vertices(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and write the vertex table: distinct (id, type, label) rows of users, sellers, listings."""
    return write_table(graph_of(spark, tables_dir).vertices, "vertices", output_dir)


GRAPH_VERTICES_SQL = f"WITH {GRAPH_SQL} SELECT id, type, label FROM vertices"


def graph_edges(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and write the edge table: one edge per action, one offer edge per seller and listing."""
    return write_table(graph_of(spark, tables_dir).edges, "edges", output_dir)


GRAPH_EDGES_SQL = f"WITH {GRAPH_SQL} SELECT src, dst, relationship FROM edges"


def graph_degrees(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compute and write in-, out- and total degree of every edge endpoint."""
    deg = g.degrees(graph_of(spark, tables_dir).edges)
    return write_table(deg.select("id", "in_degree", "out_degree", "degree"), "degrees", output_dir)


GRAPH_DEGREES_SQL = f"""WITH {GRAPH_SQL},
ends AS (SELECT src AS id, 0 AS i, 1 AS o FROM edges UNION ALL SELECT dst, 1, 0 FROM edges)
SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree,
       CAST(sum(i) + sum(o) AS BIGINT) AS degree
FROM ends GROUP BY id"""


def vertices_by_type(spark: SparkSession, tables_dir: str, vertex_type: str = config.USER) -> DataFrame:
    """Vertex rows of one type (users by default)."""
    return g.vertices_of_type(graph_of(spark, tables_dir).vertices, vertex_type)


VERTICES_BY_TYPE_SQL = f"WITH {GRAPH_SQL} SELECT id, type, label FROM vertices WHERE type = 'USER'"


def edges_by_action(spark: SparkSession, tables_dir: str,
                    actions: Iterable[str] = config.ACTIONS) -> DataFrame:
    """Edges of the chosen actions; seller offers are always kept."""
    return g.filter_edges(graph_of(spark, tables_dir).edges, actions)


EDGES_BY_ACTION_SQL = (f"WITH {GRAPH_SQL} SELECT src, dst, relationship FROM edges "
                       "WHERE relationship IN ('AIME', 'VOUT', 'ACHAT', 'PROPOSE')")


def graph_view_vertices(spark: SparkSession, tables_dir: str, cap: int = config.VIEW_VERTEX_CAP) -> DataFrame:
    """The bounded vertex set drawn on the reporting page, with short label and title."""
    return g.graph_view_vertices(graph_of(spark, tables_dir).vertices, cap)


GRAPH_VIEW_SQL = f"""{GRAPH_SQL},
view AS (
  SELECT id, type, label FROM vertices
  ORDER BY md5(id), label ASC NULLS FIRST, type LIMIT 100)"""

GRAPH_VIEW_VERTICES_SQL = f"""WITH {GRAPH_VIEW_SQL}
SELECT id, type, label, substring(coalesce(label, id), 1, 18) AS short_label,
       type || ' — ' || id AS title
FROM view"""


def graph_view_edges(spark: SparkSession, tables_dir: str, cap: int = config.VIEW_VERTEX_CAP,
                     actions: Iterable[str] = config.ACTIONS) -> DataFrame:
    """Edges drawn in the bounded view: induced by the view's vertices, under the action filter."""
    graph = graph_of(spark, tables_dir)
    return g.graph_view_edges(graph.vertices, graph.edges, cap, actions)


GRAPH_VIEW_EDGES_SQL = f"""WITH {GRAPH_VIEW_SQL}
SELECT src, dst, relationship FROM edges
WHERE relationship IN ('AIME', 'VOUT', 'ACHAT', 'PROPOSE')
  AND src IN (SELECT id FROM view) AND dst IN (SELECT id FROM view)"""


def graph_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts: vertex rows and distinct ids per type, all edges and action edges."""
    graph = graph_of(spark, tables_dir)
    return s.graph_counts(graph.vertices, graph.edges)


GRAPH_COUNTS_SQL = f"""WITH {GRAPH_SQL}
SELECT
  (SELECT count(*) FROM vertices WHERE type = 'USER') AS users,
  (SELECT count(*) FROM vertices WHERE type = 'SELLER') AS sellers,
  (SELECT count(*) FROM vertices WHERE type = 'PRODUCT') AS products,
  (SELECT count(DISTINCT id) FROM vertices WHERE type = 'USER') AS distinct_users,
  (SELECT count(DISTINCT id) FROM vertices WHERE type = 'SELLER') AS distinct_sellers,
  (SELECT count(DISTINCT id) FROM vertices WHERE type = 'PRODUCT') AS distinct_products,
  (SELECT count(*) FROM edges) AS edge_count,
  (SELECT count(*) FROM edges WHERE relationship IN ('AIME', 'VOUT', 'ACHAT')) AS action_edge_count"""


def graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertex rows, edge rows and distinct vertex ids."""
    graph = graph_of(spark, tables_dir)
    return s.graph_size(graph.vertices, graph.edges)


GRAPH_SIZE_SQL = f"""WITH {GRAPH_SQL}
SELECT (SELECT count(*) FROM vertices) AS vertex_rows, (SELECT count(*) FROM edges) AS edge_rows,
       (SELECT count(DISTINCT id) FROM vertices) AS distinct_ids"""


def action_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges per known action and share, largest first."""
    return s.action_distribution(graph_of(spark, tables_dir).edges)


ACTION_DISTRIBUTION_SQL = f"""WITH {GRAPH_SQL}
SELECT relationship AS action, count(*) AS edge_count,
       count(*) / sum(count(*)) OVER () AS share
FROM edges WHERE relationship IN ('AIME', 'VOUT', 'ACHAT')
GROUP BY relationship ORDER BY edge_count DESC, action"""


def users_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User vertex rows per city label (null labels left out)."""
    return s.users_per_city(graph_of(spark, tables_dir).vertices)


USERS_PER_CITY_SQL = f"""WITH {GRAPH_SQL}
SELECT label AS city, count(*) AS user_rows FROM vertices
WHERE type = 'USER' AND label IS NOT NULL GROUP BY label"""


def top_cities(spark: SparkSession, tables_dir: str, k: int = config.TOP_K) -> DataFrame:
    """The k cities with the most user vertex rows."""
    return s.top_cities(graph_of(spark, tables_dir).vertices, k)


TOP_CITIES_SQL = f"""WITH {GRAPH_SQL},
c AS (SELECT label AS city, count(*) AS user_rows FROM vertices
      WHERE type = 'USER' AND label IS NOT NULL GROUP BY label)
SELECT CAST(row_number() OVER (ORDER BY user_rows DESC, city) AS INTEGER) AS rank, city, user_rows
FROM c ORDER BY user_rows DESC, city LIMIT 10"""


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with several distinct labels for one type, with the labels."""
    return s.label_conflicts(graph_of(spark, tables_dir).vertices)


LABEL_CONFLICTS_SQL = f"""WITH {GRAPH_SQL}
SELECT id, type, count(DISTINCT label) AS label_count, list_sort(list(DISTINCT label)) AS labels
FROM vertices WHERE label IS NOT NULL GROUP BY id, type HAVING count(DISTINCT label) >= 2"""


def parallel_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges repeated two or more times, with multiplicity."""
    return s.parallel_edges(graph_of(spark, tables_dir).edges)


PARALLEL_EDGES_SQL = f"""WITH {GRAPH_SQL}
SELECT src, dst, relationship, count(*) AS multiplicity FROM edges
GROUP BY src, dst, relationship HAVING count(*) >= 2"""


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct ids per type and degree."""
    graph = graph_of(spark, tables_dir)
    return s.degree_distribution(graph.vertices, graph.edges)


DEGREE_DISTRIBUTION_SQL = f"""WITH {GRAPH_SQL},
d AS (SELECT id, count(*) AS degree FROM
        (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id),
k AS (SELECT DISTINCT id, type FROM vertices)
SELECT k.type, CAST(coalesce(d.degree, 0) AS BIGINT) AS degree, count(*) AS vertices
FROM k LEFT JOIN d ON k.id = d.id GROUP BY 1, 2"""


def top_degree_vertices(spark: SparkSession, tables_dir: str, k: int = config.TOP_K) -> DataFrame:
    """The k highest-degree users, sellers and listings."""
    graph = graph_of(spark, tables_dir)
    return s.top_degree_vertices(graph.vertices, graph.edges, k)


TOP_DEGREE_VERTICES_SQL = f"""WITH {GRAPH_SQL},
d AS (SELECT id, count(*) AS degree FROM
        (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges) GROUP BY id),
k AS (SELECT DISTINCT id, type FROM vertices),
r AS (SELECT k.type, k.id, CAST(coalesce(d.degree, 0) AS BIGINT) AS degree,
             row_number() OVER (PARTITION BY k.type ORDER BY coalesce(d.degree, 0) DESC, k.id) AS rn
      FROM k LEFT JOIN d ON k.id = d.id)
SELECT type, CAST(rn AS INTEGER) AS rank, id, degree FROM r WHERE rn <= 10"""


def listing_neighbours(spark: SparkSession, tables_dir: str,
                       listing: str = config.DEFAULT_LISTING) -> DataFrame:
    """Users and sellers linked to one listing, per relationship."""
    return s.listing_neighbours(graph_of(spark, tables_dir).edges, listing)


LISTING_NEIGHBOURS_SQL = f"""WITH {GRAPH_SQL}
SELECT src AS neighbour, relationship, count(*) AS edge_count FROM edges
WHERE dst = 'prod_0000000001' GROUP BY src, relationship"""
