"""How often the largest jobs shuffle their events, read from their plans."""

from __future__ import annotations

import pytest
from marketgraph.sources.events import LISTING_EVENTS_SCHEMA
from marketgraph.streaming import backfill
from tests.helpers import ts


@pytest.fixture()
def events(spark):
    at = ts("2026-03-02 10:00:00")
    return spark.createDataFrame([(at, "usr_1", "Paris", "prod_1", "Loft", "sel_1", "AIME", 1.0, "a.json", at)],
                                 LISTING_EVENTS_SCHEMA)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles_by_actor(df) -> list[str]:
    return [line for line in _plan(df).splitlines()
            if "Exchange hashpartitioning" in line and ("user_id" in line or "who" in line)]


def test_exact_stream_metrics_are_not_shuffled_by_user(events):
    assert not _shuffles_by_actor(backfill.stream_window_metrics(events, exact=True))


def test_changelog_is_not_shuffled_by_user(events):
    assert not _shuffles_by_actor(backfill.stream_metrics_changelog(events))


def test_last_batch_is_found_without_shuffling_events(spark, events):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "SortMergeJoin" not in _plan(backfill.last_batch_events(events))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
