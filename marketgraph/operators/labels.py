"""One spelling per label: events write cities, categories and actions with other case, blanks and accent encoding."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
LABEL_FIELDS = ("user_city", "product_cat")
KNOWN_ACTIONS = ("AIME", "VOUT", "ACHAT")
COMMON_TEXTS = 5_000  # of each field, sent to all tasks


def clean_form(text: str) -> str:
    """The text in Unicode form NFC, without white space at either end."""
    return unicodedata.normalize("NFC", text).strip(WHITE_SPACE)


def spellings(events: DataFrame) -> DataFrame:
    """``field, stored, label, events``: every stored text of the label fields and actions, with the spelling that replaces it.

    Clean forms that are equal in lower case are one label, written as the most
    frequent of them (ties: the smallest). Known actions are written in
    capitals, others stay as stored. Only distinct texts are cleaned.
    ``events`` is the number of events with the stored text.
    """
    fields = F.inline(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("stored")) for f in (*LABEL_FIELDS, "action_type")]))
    stored = events.select(fields).where("stored is not null").groupBy("field", "stored").agg(F.count(F.lit(1)).alias("n"))

    def clean(batches):
        for batch in batches:
            forms = pa.array([clean_form(text) for text in batch["stored"].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, forms], names=[*batch.schema.names, "clean"])

    cleaned = stored.mapInArrow(clean, "field string, stored string, n long, clean string").withColumn("key", F.lower("clean")).withColumn("events", F.col("n"))
    per_form = cleaned.withColumn("n", F.sum("n").over(Window.partitionBy("field", "key", "clean")))
    best = F.min(F.struct(-F.col("n"), F.col("clean").alias("clean"))).over(Window.partitionBy("field", "key"))["clean"]
    action = F.when(F.upper("clean").isin(*KNOWN_ACTIONS), F.upper("clean")).otherwise(F.col("stored"))
    return per_form.select("field", "stored", F.when(F.col("field") == "action_type", action).otherwise(best).alias("label"), "events")


def standardize(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Events with every label field and action written as ``labels`` (from :func:`spellings`) says; null stays null.

    A large share of the events can have one city or action. So the most
    frequent texts are always looked up where the events are; only a field
    with more texts than that is shuffled for the rest, none of which is frequent.
    """
    texts = {row["field"]: row["count"] for row in labels.groupBy("field").count().collect()}
    for field in (*LABEL_FIELDS, "action_type"):
        own = labels.where(F.col("field") == field).select(F.col("stored").alias(field), F.col("label").alias("_label"), "events")
        common = own.orderBy(F.desc("events"), field).limit(COMMON_TEXTS).drop("events")
        columns = events.columns
        events = events.join(F.broadcast(common), field, "left")
        if texts.get(field, 0) > COMMON_TEXTS:
            rare = own.join(F.broadcast(common.select(field)), field, "left_anti").select(
                F.col(field).alias("_stored"), F.col("_label").alias("_rare"), F.lit(0).alias("_open"))
            # Events that need no second look, with null or a common text, are spread over all tasks.
            is_open = F.col(field).isNotNull() & F.col("_label").isNull()
            events = events.withColumn("_spread", F.when(is_open, 0).otherwise(F.xxhash64(*columns).bitwiseOR(F.lit(1)))).join(
                rare, (F.col(field) == F.col("_stored")) & (F.col("_spread") == F.col("_open")), "left").withColumn(
                "_label", F.coalesce("_label", "_rare"))
        events = events.withColumn(field, F.coalesce("_label", field)).select(*columns)
    return events
