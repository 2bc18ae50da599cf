"""Sketched distinct counts stay within the stated error of the exact counts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketgraph.plans import activity, metrics, streams
from marketgraph.plans.common import events_of
from marketgraph.functions.calendar import utc_day


def _check(pairs):
    assert pairs, "no rows to check"
    rel = []
    for estimate, exact in pairs:
        assert abs(estimate - exact) <= max(1, 0.15 * exact), (estimate, exact)
        rel.append(abs(estimate - exact) / exact)
    assert sum(rel) / len(rel) <= 0.05


def test_daily_active_users(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    approx = activity.daily_active_users_approx(spark, folder)
    exact = events_of(spark, folder).groupBy(utc_day(F.col("event_time")).alias("event_day")).agg(
        F.count_distinct("user_id").alias("u"), F.count_distinct("seller_id").alias("s"),
        F.count_distinct("product_id").alias("p"))
    rows = approx.join(exact, "event_day").collect()
    _check([(r["users_approx"], r["u"]) for r in rows] + [(r["sellers_approx"], r["s"]) for r in rows]
           + [(r["listings_approx"], r["p"]) for r in rows])


def test_seller_reach_and_city_users(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    events = events_of(spark, folder)
    reach = activity.seller_reach_approx(spark, folder).join(
        events.groupBy("seller_id").agg(F.count_distinct("user_id").alias("x")), "seller_id").collect()
    _check([(r["users_approx"], r["x"]) for r in reach])
    city = activity.city_unique_users_approx(spark, folder)
    exact = events.groupBy(utc_day(F.col("event_time")).alias("event_day"), "user_city").agg(
        F.count_distinct("user_id").alias("x"))
    rows = city.join(exact, ["event_day", "user_city"]).collect()
    _check([(r["users_approx"], r["x"]) for r in rows])


def test_window_sketches(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    approx = metrics.window_distinct_approx(spark, folder)
    exact = metrics.window_metrics(spark, folder)
    keys = ["window_start", "product_cat", "action_type"]
    rows = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys]).collect()
    _check([(r["unique_users_approx"], r["unique_users"]) for r in rows]
           + [(r["active_sellers_approx"], r["active_sellers"]) for r in rows])
    stream_approx = streams.stream_window_metrics(spark, folder)
    stream_exact = streams.stream_window_metrics_exact(spark, folder)
    rows = stream_approx.join(stream_exact, [stream_approx[k].eqNullSafe(stream_exact[k]) for k in keys]).collect()
    _check([(r["unique_users_approx"], r["unique_users"]) for r in rows])
    assert stream_approx.count() == stream_exact.count()
