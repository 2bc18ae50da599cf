"""The backfill job's outputs, and what a second run does to them."""

from __future__ import annotations

from marketgraph.plans import backfill
from marketgraph.plans.backfill import backfill_outputs
from marketgraph.streaming.jobs import OUTPUT_SCHEMAS, read_output
from tests.helpers import sorted_rows, ts


def test_a_second_run_replaces_the_outputs(spark, workdir):
    # Made-up landing file: one event, one broken line.
    event = ('{"timestamp": "2024-01-01T10:00:00Z", "user_id": "u", "user_city": "Nice", "product_id": "p", '
             '"product_cat": "Flat", "seller_id": "s", "action_type": "AIME", "price": 5}')
    now = ts("2024-01-01 10:00:10")
    spark.createDataFrame(
        [("landing/a.json", 1, event, now), ("landing/a.json", 2, "{broken", now)],
        "file_name string, line_no int, line string, file_time timestamp").write.parquet(f"{workdir}/event_lines.parquet")
    out = f"{workdir}/out"
    first = sorted_rows(backfill_outputs(spark, workdir, out))
    assert first == [("p", "PRODUCT", "Flat", 2, 0, "p"), ("s", "SELLER", "s", 0, 1, "p"), ("u", "USER", "Nice", 0, 1, "p")]
    rebuilt = [name for name in OUTPUT_SCHEMAS if name != "unique_events"]
    counts = {name: read_output(spark, out, name).count() for name in rebuilt}
    assert counts == {"metrics": 2, "vertices": 3, "edges": 2, "degrees": 3, "components": 3, "events": 1, "quarantine": 1}
    assert sorted_rows(backfill_outputs(spark, workdir, out)) == first
    assert {name: read_output(spark, out, name).count() for name in rebuilt} == counts


def test_each_line_is_parsed_once(spark, workdir, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Made-up landing file without any event.
    lines = spark.createDataFrame([("landing/a.json", n, "{broken", ts("2024-01-01 10:00:10")) for n in range(1, 6)],
                                  "file_name string, line_no int, line string, file_time timestamp")
    monkeypatch.setattr(backfill, "read_event_lines", lambda *_: lines.mapInArrow(counted, lines.schema))
    assert backfill_outputs(spark, workdir, f"{workdir}/out").count() == 0
    assert read_output(spark, f"{workdir}/out", "quarantine").count() == 5
    assert read.value == 5
