"""Streams that remember: unique events, and components kept up to date batch by batch; compaction of their outputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketgraph.operators.components import BatchRounds
from marketgraph.streaming import jobs


def _parquet_landing(spark, events, folder, files):
    """One Parquet file for each of the given source files, in arrival order."""
    for name in files:
        events.where(F.col("source_file") == name).coalesce(1).write.parquet(f"{folder}/{name}")


def _event_rows(seed=1):
    """Made-up events: copies in one file, in the same and in later batches, null fields, and prices that only look different."""
    rng = random.Random(seed)
    import datetime as dt
    start = dt.datetime(2024, 1, 1, 12)
    prices = [None, 0.0, -0.0, float("nan"), 10.5]
    rows = []
    for number in range(9):
        for _ in range(8):
            rows.append((start, f"u{rng.randrange(3)}", rng.choice(["Paris", "paris", None]), "p1", rng.choice([None, "Flat"]),
                         "s1", rng.choice(["AIME", "AIME", None]), rng.choice(prices), f"f{number}",
                         start + dt.timedelta(minutes=number // 2)))
    return rows


def test_changed_components_equal_union_find(spark):
    rng = random.Random(2)
    history = spark.createDataFrame([], "id string, component string")
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    links = [(f"u{rng.randrange(40):02d}", f"p{rng.randrange(40):02d}") for _ in range(60)]
    for start in range(0, 60, 12):
        batch = links[start:start + 12]
        before = {x: root(x) for x in list(parent)}
        for a, b in batch:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
        rounds = BatchRounds(spark)
        changed = jobs._changed_components(history, spark.createDataFrame(batch, "src string, dst string"), rounds).collect()
        rounds.release()
        after = {x: root(x) for x in parent}
        assert dict(changed) == {x: r for x, r in after.items() if before.get(x) != r}
        assert len(changed) == len(dict(changed))
        history = spark.createDataFrame([*map(tuple, history.collect()), *map(tuple, changed)], history.schema)
        assert dict(jobs.current_components(history).collect()) == after
