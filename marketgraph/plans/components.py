"""Named connected-component jobs over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph import config
from marketgraph.operators import components as cc
from marketgraph.operators.graph import build_edges, event_links, vertex_rows
from marketgraph.plans.common import GRAPH_SQL, VALID_EVENTS_SQL, events_of, write_table


def _components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cc.connected_components(None, event_links(events_of(spark, tables_dir)))


def connected_components(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Compute and write the component table: each distinct vertex id with its component's smallest id."""
    return write_table(_components(spark, tables_dir), "components", output_dir)


# Reachability from every vertex to smaller ids; the smallest reachable id labels the component.
REACH_SQL = """
und AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(id, root) AS (
  SELECT DISTINCT id, id FROM vertices
  UNION
  SELECT u.b, r.root FROM reach r JOIN und u ON u.a = r.id WHERE r.root < u.b),
comps AS (SELECT id, min(root) AS component FROM reach GROUP BY id)"""
_COMPONENTS_SQL = f"{GRAPH_SQL},{REACH_SQL}"

CONNECTED_COMPONENTS_SQL = f"WITH RECURSIVE {_COMPONENTS_SQL} SELECT id, component FROM comps"


def component_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of components and of distinct vertex ids."""
    return cc.component_count(_components(spark, tables_dir))


COMPONENT_COUNT_SQL = f"""WITH RECURSIVE {_COMPONENTS_SQL}
SELECT count(DISTINCT component) AS component_count, count(*) AS vertex_count FROM comps"""


def component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per component: distinct vertices, users, sellers, listings and edge rows."""
    events = events_of(spark, tables_dir)
    return cc.component_sizes(_components(spark, tables_dir), vertex_rows(events), build_edges(events))


COMPONENT_SIZES_SQL = f"""WITH RECURSIVE {_COMPONENTS_SQL},
kinds AS (SELECT DISTINCT id, type FROM vertices),
per_comp AS (
  SELECT c.component, count(DISTINCT c.id) AS vertices,
         count(DISTINCT CASE WHEN k.type = 'USER' THEN c.id END) AS users,
         count(DISTINCT CASE WHEN k.type = 'SELLER' THEN c.id END) AS sellers,
         count(DISTINCT CASE WHEN k.type = 'PRODUCT' THEN c.id END) AS products
  FROM comps c LEFT JOIN kinds k ON k.id = c.id GROUP BY c.component),
per_edges AS (SELECT c.component, count(*) AS edges FROM edges e JOIN comps c ON c.id = e.src GROUP BY 1)
SELECT p.component, p.vertices, p.users, p.sellers, p.products, coalesce(e.edges, 0) AS edges
FROM per_comp p LEFT JOIN per_edges e ON e.component = p.component"""


def purchase_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the purchase graph: buyers and sellers linked to the listings they bought or sold."""
    purchases = events_of(spark, tables_dir).where(F.col("action_type") == config.PURCHASE)
    return cc.connected_components(None, event_links(purchases))


PURCHASE_COMPONENTS_SQL = f"""WITH RECURSIVE {VALID_EVENTS_SQL},
p AS (SELECT * FROM valid WHERE action_type = 'ACHAT'),
vertices AS (SELECT user_id AS id FROM p UNION SELECT seller_id FROM p UNION SELECT product_id FROM p),
und AS (SELECT user_id AS a, product_id AS b FROM p UNION SELECT product_id, user_id FROM p
        UNION SELECT seller_id, product_id FROM p UNION SELECT product_id, seller_id FROM p),
reach(id, root) AS (
  SELECT id, id FROM vertices
  UNION
  SELECT u.b, r.root FROM reach r JOIN und u ON u.a = r.id WHERE r.root < u.b)
SELECT id, min(root) AS component FROM reach GROUP BY id"""
