"""Business reports on a few made-up events, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from marketgraph.operators import activity as a
from marketgraph.operators import quality as q
from tests.helpers import GOLDEN, events_df, sorted_rows, ts


def test_seller_and_listing_scorecards(spark):
    events = events_df(spark, GOLDEN)
    sellers = {r["seller_id"]: tuple(r)[1:] for r in a.seller_activity(events).collect()}
    assert sellers == {"sel_0001": (2, 3, 2, 1, 0, None, 0), "sel_0002": (1, 1, 1, 0, 0, None, 0),
                       "sel_0003": (1, 2, 0, 1, 1, 12000.0, 1)}
    listings = {r["product_id"]: tuple(r)[1:] for r in a.listing_engagement(events).collect()}
    assert listings["prod_0001"][:6] == (3, 0, 0, 0, 2, 2)
    top = [tuple(r) for r in a.top_listings_by_actions(events, 2).collect()]
    assert sorted(top) == [(1, "prod_0001", 3, 2), (2, "prod_0003", 2, 2)]


def test_users_and_cities(spark):
    events = events_df(spark, GOLDEN)
    users = {r["user_id"]: tuple(r)[1:5] for r in a.user_engagement(events).collect()}
    assert users["usr_0001"] == (3, 2, 0, 2) and users["usr_0004"] == (1, 1, 0, 0)
    homes = sorted_rows(a.user_home_city(events))
    assert homes == [("usr_0001", "Paris", 2, 2), ("usr_0002", "Lyon", 1, 1), ("usr_0003", "Paris", 1, 1)]
    demand = sorted_rows(a.city_category_demand(events))
    assert (None, "Loft", 1, 1, 0) in demand and ("Paris", "Maison", 2, 1, 0) in demand and len(demand) == 5


def test_only_a_purchase_after_the_like_converts(spark):
    def event(time, user, action):
        return (ts(f"2024-01-01 {time}"), user, None, "p", None, "s", action, 1.0)

    events = events_df(spark, [event("10:00:00", "early", "ACHAT"), event("11:00:00", "early", "AIME"),
                               event("10:00:00", "same", "AIME"), event("10:00:00", "same", "ACHAT"),
                               event("10:00:00", "late", "AIME"), event("12:00:00", "late", "ACHAT"),
                               event("12:00:00", "late", "ACHAT"), event("12:00:00", "never liked", "ACHAT")])
    assert sorted_rows(a.like_to_purchase_conversion(events)) == [(dt.date(2024, 1, 1), 3, 2, 2 / 3)]
    assert sorted_rows(a.daily_category_turnover(events)) == [(dt.date(2024, 1, 1), None, 5, 5, 5.0, 1.0)]


def test_price_history_and_repeated_rows(spark):
    rows = [(*GOLDEN[0], "f1", ts("2024-01-01 12:00:10")), (*GOLDEN[0], "f2", ts("2024-01-01 14:00:05")),
            (*GOLDEN[1], "f2", ts("2024-01-01 12:02:20")), (*GOLDEN[2], "f2", ts("2024-01-01 12:02:31"))]
    events = events_df(spark, rows)
    assert sorted_rows(a.listing_price_history(events)) == [("prod_0001", 3, 2, 200000.0, 300000.0, 200000.0, 300000.0)]
    repeated = q.duplicate_event_rows(events).select("user_id", "price", "occurrences", "files")
    assert sorted_rows(repeated) == [("usr_0001", 200000.0, 2, 2)]
    # Exactly two minutes is not late; 121 seconds and two hours are.
    assert sorted_rows(q.late_arrival_report(events)) == [(dt.date(2024, 1, 1), 4, 2, 1, 7200.0)]


def test_sessions_end_at_a_longer_pause(spark):
    def event(time, user, product, action="AIME"):
        return (ts(time), user, None, product, None, "s", action, 1.0)

    # Made-up visits: a pause of exactly 30 minutes goes on, one microsecond more does not; one visit passes midnight.
    events = events_df(spark, [
        event("2024-01-01 10:20:00", "a", "p1"), event("2024-01-01 10:50:00", "a", "p2", "ACHAT"),
        event("2024-01-01 10:50:00", "a", "p2", "ACHAT"), event("2024-01-01 11:20:00.000001", "a", "p1"),
        event("2024-01-01 23:50:00", "b", "p1"), event("2024-01-02 00:10:00", "b", "p1"),
        event("1969-12-31 23:45:00", "c", "p1"), event("1970-01-01 00:16:00", "c", "p1")])
    assert sorted_rows(a.user_sessions(events)) == sorted_rows(spark.createDataFrame([
        ("a", ts("2024-01-01 10:20:00"), ts("2024-01-01 10:50:00"), 3, 2, 2),
        ("a", ts("2024-01-01 11:20:00.000001"), ts("2024-01-01 11:20:00.000001"), 1, 1, 0),
        ("b", ts("2024-01-01 23:50:00"), ts("2024-01-02 00:10:00"), 2, 1, 0),
        ("c", ts("1969-12-31 23:45:00"), ts("1969-12-31 23:45:00"), 1, 1, 0),
        ("c", ts("1970-01-01 00:16:00"), ts("1970-01-01 00:16:00"), 1, 1, 0),
    ], "user_id string, session_start timestamp, session_end timestamp, action_count long, listings long, purchases long"))
