"""Named data-quality reports over the parsed event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgraph.operators import labels
from marketgraph.operators import quality as q
from marketgraph.plans.common import VALID_EVENTS_SQL, events_of, write_table
from marketgraph.sources.events import invalid_event_rows as _invalid, read_listing_events


def invalid_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows missing a required field, with the names of the missing fields."""
    return _invalid(read_listing_events(spark, tables_dir))


INVALID_EVENT_ROWS_SQL = """
SELECT *, list_filter([
    CASE WHEN event_time IS NULL THEN 'event_time' END, CASE WHEN user_id IS NULL THEN 'user_id' END,
    CASE WHEN product_id IS NULL THEN 'product_id' END, CASE WHEN seller_id IS NULL THEN 'seller_id' END,
    CASE WHEN action_type IS NULL THEN 'action_type' END], lambda x: x IS NOT NULL) AS missing_fields
FROM listing_events
WHERE event_time IS NULL OR user_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR action_type IS NULL"""


def duplicate_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event records delivered more than once, with copies, files and arrival span."""
    return q.duplicate_event_rows(read_listing_events(spark, tables_dir))


DUPLICATE_EVENT_ROWS_SQL = """
SELECT event_time, user_id, user_city, product_id, product_cat, seller_id, action_type, price,
       count(*) AS occurrences, count(DISTINCT source_file) AS files,
       min(arrival_time) AS first_arrival, max(arrival_time) AS last_arrival
FROM listing_events
GROUP BY ALL HAVING count(*) > 1"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: rows, rows later than the two-minute watermark, very late rows, max lateness."""
    return q.late_arrival_report(events_of(spark, tables_dir))


LATE_ARRIVAL_REPORT_SQL = f"""WITH {VALID_EVENTS_SQL},
l AS (SELECT event_time, (epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0 AS lateness FROM valid)
SELECT DATE '1970-01-01' + CAST(epoch_us(event_time) // 86400000000 AS INTEGER) AS event_day,
       count(*) AS row_count, count(*) FILTER (WHERE lateness > 120) AS late_rows,
       count(*) FILTER (WHERE lateness > 3600) AS very_late_rows, max(lateness) AS max_lateness_seconds
FROM l GROUP BY 1"""


def standard_events(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Valid events with one spelling per city, category and action; the table of spellings is written beside them."""
    events = events_of(spark, tables_dir)
    replaced = write_table(labels.spellings(events), "label_spellings", output_dir)
    return write_table(labels.standardize(events, replaced).select(*events.columns), "standard_events", output_dir)


_BLANKS_SQL = "concat(" + ", ".join(f"chr({ord(c)})" for c in labels.WHITE_SPACE) + ")"


def _label_sql(field: str) -> str:
    """CTE with the replacing label of each stored text of a field."""
    return f"""
{field}_forms AS (SELECT {field} AS stored, trim(nfc_normalize({field}), {_BLANKS_SQL}) AS clean, count(*) AS n
    FROM valid WHERE {field} IS NOT NULL GROUP BY 1),
{field}_counts AS (SELECT clean, sum(n) AS n FROM {field}_forms GROUP BY clean),
{field}_best AS (SELECT lower(clean) AS key, first(clean ORDER BY n DESC, clean) AS label FROM {field}_counts GROUP BY 1),
{field}_labels AS (SELECT stored, label FROM {field}_forms JOIN {field}_best ON key = lower(clean))"""


STANDARD_EVENTS_SQL = f"""WITH {VALID_EVENTS_SQL},{_label_sql("user_city")},{_label_sql("product_cat")}
SELECT event_time, user_id, c.label AS user_city, product_id, p.label AS product_cat, seller_id,
       CASE WHEN upper(trim(nfc_normalize(action_type), {_BLANKS_SQL})) IN ('AIME', 'VOUT', 'ACHAT')
            THEN upper(trim(nfc_normalize(action_type), {_BLANKS_SQL})) ELSE action_type END AS action_type,
       price, source_file, arrival_time
FROM valid LEFT JOIN user_city_labels c ON c.stored = user_city LEFT JOIN product_cat_labels p ON p.stored = product_cat"""
