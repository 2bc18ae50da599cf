"""Parsing landed JSON Lines: validity, reasons, field types and considered files."""

from __future__ import annotations

import json

from marketgraph.plans.ingest import ingest_lines

LINES_DDL = "file_name string, line_no int, line string, file_time timestamp"

# A made-up well-formed event line.
GOOD = {"timestamp": "2026-03-02T10:00:00Z", "user_id": "usr_1", "user_city": "Valbrune", "product_id": "prod_1",
        "product_cat": "Flat", "seller_id": "sel_1", "action_type": "AIME", "price": 184323.18}


def _line(**changes):
    doc = dict(GOOD)
    for key, value in changes.items():
        if value is ...:
            doc.pop(key)
        else:
            doc[key] = value
    return json.dumps(doc)


def test_ingest_of_nothing_is_empty(spark, workdir):
    lines = spark.createDataFrame([], LINES_DDL)
    events, quarantine = ingest_lines(lines, workdir)
    assert events.count() == 0 and quarantine.count() == 0
    assert quarantine.columns == ["file_name", "line_no", "line", "reason"]
