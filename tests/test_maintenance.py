"""Maintenance jobs run twice, rolling audiences against exact counts, and cleaned labels."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from marketgraph.operators import audience, labels
from marketgraph.plans.common import events_of
from tests.helpers import sorted_rows


def test_rolling_audience_is_close_to_exact_counts(spark, data_root):
    events = events_of(spark, f"{data_root}/sf0.001")
    # The events come in two deliveries: their sketches are stored one after the other and combined.
    first = F.crc32("source_file") % 2 == 0
    daily = audience.daily_sketches(events.where(first)).unionByName(audience.daily_sketches(events.where(~first)))
    found = {(r["event_day"], r["level"], r["product_cat"]): r for r in audience.rolling_audience(daily).collect()}
    seen = defaultdict(set)
    for time, category, user, seller in events.select(
            F.unix_micros("event_time"), "product_cat", "user_id", "seller_id").collect():
        day = dt.date(1970, 1, 1) + dt.timedelta(days=time // 86_400_000_000)
        for group in (("category", category), ("all", None)):
            seen[day, *group].add((user, seller))
    assert set(found) == set(seen)
    errors = []
    for (day, *group), row in found.items():
        for days in (7, 28):
            pairs = set().union(*(seen.get((day - dt.timedelta(days=n), *group), ()) for n in range(days)))
            for who, name in ((0, "users"), (1, "sellers")):
                exact, got = len({p[who] for p in pairs}), row[f"{name}_{days}d_approx"]
                assert abs(got - exact) <= max(1, 0.15 * exact)
                errors.append(abs(got - exact) / exact)
    assert sum(errors) / len(errors) < 0.05


def test_labels_get_one_spelling(spark):
    # Made-up spellings: case, blanks, and an accent written as two characters.
    cities = ["Orl\u00e9ans", "Orl\u00e9ans", " orle\u0301ans ", "ORLE\u0301ANS", "Nice", "nice", "", " ", None]
    rows = [(city, "Flat", " aime " if i % 2 else "Partage") for i, city in enumerate(cities)]
    events = spark.createDataFrame(rows, "user_city string, product_cat string, action_type string")
    cleaned = labels.standardize(events, labels.spellings(events))
    expected = ["Orl\u00e9ans"] * 4 + ["Nice"] * 2 + [""] * 2 + [None]
    assert Counter(map(tuple, cleaned.select("user_city", "action_type").collect())) == Counter(
        (city, "AIME" if i % 2 else "Partage") for i, city in enumerate(expected))
    assert sorted_rows(labels.standardize(cleaned, labels.spellings(cleaned))) == sorted_rows(cleaned)


def test_frequent_labels_are_looked_up_without_a_shuffle(spark, workdir, monkeypatch):
    # Made-up spellings: one city has most events.
    events = spark.range(0, 3_000, 1, 4).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'Nice' WHEN id % 3 = 1 THEN null ELSE concat(' Town ', id % 40) END AS user_city",
        "'Flat' AS product_cat", "'aime' AS action_type")
    labels.spellings(events).write.parquet(f"{workdir}/spellings")
    stored = spark.read.parquet(f"{workdir}/spellings")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cleaned = labels.standardize(events, stored)
        assert "SortMergeJoin" not in cleaned._jdf.queryExecution().executedPlan().toString()
        expected = sorted_rows(events.selectExpr("trim(user_city) AS user_city", "product_cat", "'AIME' AS action_type"))
        assert sorted_rows(cleaned) == expected
        monkeypatch.setattr(labels, "COMMON_TEXTS", 1)  # the other cities take the way of rare texts
        assert sorted_rows(labels.standardize(events, stored)) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
