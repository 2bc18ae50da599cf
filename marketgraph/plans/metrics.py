"""Named window-metric jobs over a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgraph import config
from marketgraph.operators import windows as w
from marketgraph.plans.common import VALID_EVENTS_SQL, events_of


def window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute windows sliding every 30 s: counts, exact prices, exact distinct users and sellers."""
    return w.window_metrics(events_of(spark, tables_dir), config.WINDOW_LENGTH, config.WINDOW_SLIDE, exact=True,
                            by_group=True)


def window_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding one-minute windows with sketched distinct users and sellers, as the stream computes them."""
    return w.window_metrics(events_of(spark, tables_dir), config.WINDOW_LENGTH, config.WINDOW_SLIDE,
                            exact=False, with_prices=False)


def daily_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same metrics over one-day windows sliding every twelve hours."""
    return w.window_metrics(events_of(spark, tables_dir), "1 day", "12 hours", exact=True)


def tumbling_window_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same metrics over non-overlapping one-minute windows."""
    return w.window_metrics(events_of(spark, tables_dir), config.WINDOW_LENGTH, None, exact=True)


def metrics_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per sliding one-minute window and action, all categories together, in time order."""
    return w.metrics_timeline(events_of(spark, tables_dir))


def _window_metrics_sql(length_s: int, slide_s: int) -> str:
    """DuckDB SQL for exact window metrics with epoch-aligned windows of the given sizes (seconds)."""
    copies = length_s // slide_s
    return f"""WITH {VALID_EVENTS_SQL},
w AS (
  SELECT *, (epoch_us(event_time) // {slide_s * 1_000_000} - i) * {slide_s * 1_000_000} AS start_us,
         CAST(price AS DECIMAL(38, 6)) AS p
  FROM valid, range({copies}) r(i)),
g AS (
  SELECT start_us, product_cat, action_type, count(*) AS action_count,
         sum(p) AS s, count(p) AS n,
         count(DISTINCT user_id) AS unique_users, count(DISTINCT seller_id) AS active_sellers
  FROM w GROUP BY start_us, product_cat, action_type)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(start_us) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(start_us + {length_s * 1_000_000}) AS window_end,
       product_cat, action_type, action_count,
       CASE WHEN n > 0 THEN sign(s) * ((2 * abs(CAST(s * 1000000 AS HUGEINT)) + n * 10000)
                                       // (2 * n * 10000)) / 100.0 END AS avg_price,
       CAST(round(s, 2) AS DOUBLE) AS total_price,
       unique_users, active_sellers
FROM g"""


WINDOW_METRICS_SQL = _window_metrics_sql(60, 30)
DAILY_WINDOW_METRICS_SQL = _window_metrics_sql(86_400, 43_200)
TUMBLING_WINDOW_METRICS_SQL = _window_metrics_sql(60, 60)

METRICS_TIMELINE_SQL = f"""WITH {VALID_EVENTS_SQL},
w AS (SELECT (epoch_us(event_time) // 30000000 - i) * 30000000 AS start_us, action_type
      FROM valid, range(2) r(i))
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(start_us) AS window_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(start_us + 60000000) AS window_end,
       action_type, count(*) AS action_count
FROM w GROUP BY start_us, action_type ORDER BY window_start, action_type"""
