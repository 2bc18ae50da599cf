"""Batch recomputation of the streaming jobs' results from the landed-event table.

The streaming jobs read landing files in arrival order, at most
``max_files`` files per micro-batch, and the metrics job drops late rows
with a watermark. Replaying thousands of micro-batches to rebuild or audit
their outputs would be slow, so this module derives the same results in one
batch job over the parsed event table (one row per event, with its
``source_file`` and ``arrival_time``):

- files are numbered in arrival order (``arrival_time``, then name) and
  cut into micro-batches of ``max_files``;
- the watermark of batch ``k`` is the latest valid event time of the batches
  before it, minus the delay (none for the first batch). That is the timing
  of a query with one stateful operator and multi-operator mode off, as the
  metrics job runs; in Spark's default mode the batch just before does not
  count yet (``batches_behind=2``);
- a row is accepted into each of its sliding windows whose end is after its
  batch's watermark, and dropped from the others.

From there the current metrics, their per-batch changelog, the late-drop
report and the graph of the last micro-batch are plain aggregates and
joins. The streaming jobs in :mod:`marketgraph.streaming.jobs` are tested
against these results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketgraph import config
from marketgraph.functions.money import exact_price, rounded_mean, rounded_total
from marketgraph.functions.sketches import approx_distinct
from marketgraph.operators import components as cc
from marketgraph.operators import graph as g
from marketgraph.operators.ordering import exclusive_running_max, sequence_numbers
from marketgraph.operators.windows import is_first, window_column
from marketgraph.sources.events import EVENT_FIELDS, is_valid

GROUP = ["window_start", "product_cat", "action_type"]


def file_batches(events: DataFrame, max_files: int = config.MAX_FILES_PER_TRIGGER) -> DataFrame:
    """``(source_file, arrival_time, latest_event, batch_id)``: files in arrival order, ``max_files`` per batch.

    ``latest_event`` is the latest event time of the file's valid rows (null if it has none).
    """
    files = events.groupBy("source_file").agg(
        F.min("arrival_time").alias("arrival_time"),
        F.max(F.when(is_valid(), F.col("event_time"))).alias("latest_event"))
    numbered = sequence_numbers(files, [F.col("arrival_time"), F.col("source_file")], "file_seq")
    return numbered.select("source_file", "arrival_time", "latest_event",
                           F.floor(F.col("file_seq") / F.lit(max_files)).cast("long").alias("batch_id"))


def batch_watermarks(batches: DataFrame, delay_seconds: int = config.WATERMARK_DELAY_SECONDS,
                     batches_behind: int = 1) -> DataFrame:
    """``(batch_id, watermark)`` of the batches of :func:`file_batches`, from event times ``batches_behind`` or more before.

    The watermark is null where those batches had no valid row; the first
    ``batches_behind - 1`` batches are left out.
    """
    per_batch = batches.groupBy("batch_id").agg(F.max("latest_event").alias("latest_event"))
    with_prev = exclusive_running_max(per_batch, "batch_id", "latest_event", "_prev_max")
    return with_prev.select(
        (F.col("batch_id") + (batches_behind - 1)).alias("batch_id"),
        (F.col("_prev_max") - F.expr(f"INTERVAL {delay_seconds} SECONDS")).alias("watermark"),
    )


def window_assignments(events: DataFrame, max_files: int = config.MAX_FILES_PER_TRIGGER,
                       delay_seconds: int = config.WATERMARK_DELAY_SECONDS,
                       length: str = config.WINDOW_LENGTH, slide: str = config.WINDOW_SLIDE,
                       batches: DataFrame | None = None, batches_behind: int = 1) -> DataFrame:
    """One row per valid event and sliding window, with its batch, watermark and ``accepted`` flag.

    Batch and watermark are joined per file first, so the events are joined once.
    ``batches`` is the result of :func:`file_batches` when the caller already has it.
    """
    batches = file_batches(events, max_files) if batches is None else batches
    marks = batch_watermarks(batches, delay_seconds, batches_behind)
    files = batches.select("source_file", "batch_id").join(marks, "batch_id", "left")
    with_mark = events.where(is_valid()).join(files, "source_file")
    windowed = with_mark.withColumn("window", window_column("event_time", length, slide))
    return windowed.select(
        "*",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        (F.col("watermark").isNull() | (F.col("window.end") > F.col("watermark"))).alias("accepted"),
    ).drop("window")


def batch_report(events: DataFrame, max_files: int = config.MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Per micro-batch: files and rows read, valid rows, latest valid event time, watermark, window rows kept and dropped.

    Every input is first reduced to one row per file or per batch, so the
    final joins are one-to-one on the batch id.
    """
    batches = file_batches(events, max_files)
    per_file = events.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_valid()).alias("valid_rows"))
    per_batch = (
        batches.join(per_file, "source_file")
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"), F.sum("valid_rows").alias("valid_rows"))
    )
    windows = window_assignments(events, max_files, batches=batches).groupBy("batch_id").agg(
        F.max("event_time").alias("max_event_time"),
        F.max("watermark").alias("watermark"),
        F.count_if(F.col("accepted")).alias("accepted_window_rows"),
        F.count_if(~F.col("accepted")).alias("dropped_window_rows"),
    )
    return per_batch.join(windows, "batch_id", "left").select(
        "batch_id",
        F.col("files").cast("long").alias("files"),
        F.col("rows").cast("long").alias("rows"),
        F.col("valid_rows").cast("long").alias("valid_rows"),
        "max_event_time", "watermark",
        F.coalesce(F.col("accepted_window_rows"), F.lit(0)).cast("long").alias("accepted_window_rows"),
        F.coalesce(F.col("dropped_window_rows"), F.lit(0)).cast("long").alias("dropped_window_rows"),
    )


def _accepted(events: DataFrame, max_files: int) -> DataFrame:
    return window_assignments(events, max_files).where(F.col("accepted"))


def stream_window_metrics(events: DataFrame, exact: bool = False,
                          max_files: int = config.MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Current value of every window group after the whole stream (update mode, watermark applied)."""
    acc = _accepted(events, max_files)
    price = exact_price(F.col("price"))
    if exact:
        # Short windows keep groups small: one shuffle of the rows serves both distinct counts.
        acc = acc.select(*GROUP, "window_end", "user_id", "seller_id", "price").repartition(*GROUP).select(
            "*", is_first(GROUP, "user_id").alias("_user"), is_first(GROUP, "seller_id").alias("_seller"))
        distinct = [F.count_if("_user").alias("unique_users"), F.count_if("_seller").alias("active_sellers")]
        names = ["unique_users", "active_sellers"]
    else:
        distinct = [approx_distinct("user_id").alias("unique_users_approx"),
                    approx_distinct("seller_id").alias("active_sellers_approx")]
        names = ["unique_users_approx", "active_sellers_approx"]
    grouped = acc.groupBy(*GROUP).agg(
        F.max("window_end").alias("window_end"),
        F.count(F.lit(1)).alias("action_count"),
        F.sum(price).alias("_s"), F.count(price).alias("_n"),
        *distinct,
    )
    return grouped.select(
        "window_start", "window_end", "product_cat", "action_type", "action_count",
        rounded_mean(F.col("_s"), F.col("_n")).alias("avg_price"),
        rounded_total(F.col("_s")).alias("total_price"),
        *names,
    )


def stream_metrics_changelog(events: DataFrame, max_files: int = config.MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Per micro-batch, the running values of every window group it changed (exact distinct counts).

    A user (seller) counts from the first batch in which it reached the
    group. Short windows keep groups small, so the rows are shuffled once, to
    their groups; first sightings, sums and running totals are all found there.
    """
    keys = [*GROUP, "batch_id"]
    acc = _accepted(events, max_files).select(*keys, "window_end", "user_id", "seller_id", "price").repartition(*GROUP)
    price = exact_price(F.col("price"))
    per_batch = acc.select("*", is_first(GROUP, "user_id", "batch_id").alias("_user"),
                           is_first(GROUP, "seller_id", "batch_id").alias("_seller")).groupBy(*keys).agg(
        F.max("window_end").alias("window_end"),
        F.count(F.lit(1)).alias("_count"),
        F.sum(price).alias("_s"), F.count(price).alias("_n"),
        F.count_if("_user").alias("_new_users"),
        F.count_if("_seller").alias("_new_sellers"),
    )
    upto = Window.partitionBy(*GROUP).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    running = per_batch.select(
        *keys, "window_end",
        F.sum("_count").over(upto).alias("action_count"),
        F.sum("_s").over(upto).alias("_cs"),
        F.sum("_n").over(upto).alias("_cn"),
        F.sum("_new_users").over(upto).alias("unique_users"),
        F.sum("_new_sellers").over(upto).alias("active_sellers"),
    )
    return running.select(
        "batch_id", "window_start", "window_end", "product_cat", "action_type",
        F.col("action_count").cast("long").alias("action_count"),
        rounded_mean(F.col("_cs"), F.col("_cn")).alias("avg_price"),
        rounded_total(F.col("_cs")).alias("total_price"),
        F.col("unique_users").cast("long").alias("unique_users"),
        F.col("active_sellers").cast("long").alias("active_sellers"),
    )


def stream_late_drops(events: DataFrame, max_files: int = config.MAX_FILES_PER_TRIGGER,
                      batches_behind: int = 1) -> DataFrame:
    """Every valid row and window it was dropped from because its batch's watermark had passed."""
    dropped = window_assignments(events, max_files, batches_behind=batches_behind).where(~F.col("accepted"))
    return dropped.select("batch_id", "source_file", "event_time", "user_id", "product_id",
                          "product_cat", "action_type", "window_start", "watermark")


def needed_delays(events: DataFrame, max_files: int = config.MAX_FILES_PER_TRIGGER) -> DataFrame:
    """``(delay_seconds, pairs)``: how many pairs of event and window need which watermark delay, in whole seconds, to be kept.

    The histograms of several sources or periods can be added up.
    """
    pairs = window_assignments(events, max_files, delay_seconds=0, batches_behind=2)
    late = F.floor((F.unix_micros("watermark") - F.unix_micros("window_end")) / 1_000_000) + 1
    return pairs.groupBy(F.greatest(F.coalesce(late, F.lit(0)), F.lit(0)).cast("long").alias("delay_seconds")).agg(
        F.count(F.lit(1)).alias("pairs"))


def delay_targets(delays: DataFrame, per_10000: tuple[int, ...] = (9000, 9900, 9990, 9999, 10000)) -> DataFrame:
    """Per wanted share: the shortest delay that keeps it, and the pairs still dropped with that delay.

    ``delays`` is a histogram as :func:`needed_delays` gives it, with one row
    per whole second of lateness at most, so the running total is cheap.
    """
    counted = delays.withColumn("kept", F.sum("pairs").over(Window.orderBy("delay_seconds"))).withColumn(
        "total", F.sum("pairs").over(Window.partitionBy()))
    enough = [F.min(F.when(F.col("kept") * 10_000 >= F.col("total") * share,
                           F.struct("delay_seconds", (F.col("total") - F.col("kept")).alias("dropped")))).alias(f"_{share}")
              for share in per_10000]
    return counted.agg(*enough).select(F.inline(F.array(*[
        F.struct(F.lit(share).alias("kept_per_10000"),
                 F.coalesce(F.col(f"_{share}.delay_seconds"), F.lit(0)).cast("long").alias("delay_seconds"),
                 F.coalesce(F.col(f"_{share}.dropped"), F.lit(0)).cast("long").alias("dropped_pairs"))
        for share in per_10000])))


def last_batch_events(events: DataFrame, max_files: int = config.MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Valid rows of the last micro-batch holding one: what the batch-scope graph job last wrote.

    Its few files are found first, so the events are only filtered, not shuffled.
    """
    batches = file_batches(events, max_files)
    last = batches.where(F.col("latest_event").isNotNull()).agg(F.max("batch_id").alias("batch_id"))
    files = batches.join(F.broadcast(last), "batch_id", "left_semi").select("source_file")
    return events.where(is_valid()).join(F.broadcast(files), "source_file", "left_semi")


def last_batch_graph(events: DataFrame, max_files: int = config.MAX_FILES_PER_TRIGGER) -> g.Graph:
    """Graph of the last micro-batch holding a valid row."""
    return g.build_graph(last_batch_events(events, max_files))


def last_batch_components(events: DataFrame, max_files: int = config.MAX_FILES_PER_TRIGGER) -> DataFrame:
    """Connected components of the last micro-batch's graph."""
    return cc.connected_components(None, g.event_links(last_batch_events(events, max_files)))


def unique_events(events: DataFrame) -> DataFrame:
    """Each valid event once, with the file and arrival time of its first copy.

    Rows are copies if all eight event fields are equal, nulls included.
    """
    return events.where(is_valid()).groupBy(*EVENT_FIELDS).agg(
        F.min(F.struct("arrival_time", "source_file")).alias("_first")
    ).select(*EVENT_FIELDS, "_first.source_file", "_first.arrival_time")


def cumulative_components(events: DataFrame) -> DataFrame:
    """Connected components of the graph of every valid event so far."""
    return cc.connected_components(None, g.event_links(events.where(is_valid())))


def cumulative_edges(events: DataFrame) -> DataFrame:
    """Edges of every valid event so far, offers deduplicated across batches."""
    return g.build_edges(events.where(is_valid()))
