"""Inputs: the parsed event table, raw JSON Lines and per-batch snapshot tables."""

from marketgraph.sources.events import (
    EVENT_FIELDS,
    EVENT_SCHEMA,
    REQUIRED_FIELDS,
    invalid_event_rows,
    read_listing_events,
    valid_events,
)
from marketgraph.sources.tables import read_table, table_path

__all__ = [
    "EVENT_FIELDS",
    "EVENT_SCHEMA",
    "REQUIRED_FIELDS",
    "invalid_event_rows",
    "read_listing_events",
    "read_table",
    "table_path",
    "valid_events",
]
