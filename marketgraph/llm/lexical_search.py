"""Ranked lexical search of all documents, with query terms owned by successive stages.

Terms belong to stages by how rare they are, the rarest to the first. Items
travel in bundles. For each slice of the documents a bundle carries sparse
accumulators (item, document, score so far) from stage to stage; each stage
cogroups them with the postings of its own terms and adds their contributions.
All scores are integers, so their order of addition doesn't matter.

An accumulator is dropped only when the most that later stages can add would
still leave it behind the best documents of its slice, so rankings are exact.
The best of every slice are then ranked together. Slices hold a bounded number
of documents, so a word that all documents have is spread over all tasks.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketgraph.llm.texts import pieces
from marketgraph.session import scratch_dir

SLICE_DOCUMENTS = 8192
BUNDLE_ITEMS = 256
# A stage owns the terms that at least this share of the documents have (and that no later stage owns).
STAGE_SHARES = (0.0, 0.002, 0.02, 0.2)

# ASCII letters are lower-cased; all other ASCII characters except digits separate terms.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def split_terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order."""
    return (text or "").encode().translate(_FOLD).split()


def term_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``row, id, n, term, tf``: the distinct terms of each text, and a row with an empty term for the text itself.

    ``row`` identifies the input row, ``n`` is the number of its terms with repeats.
    """
    schema = StructType.fromDDL(f"row long, id {docs.schema[id_col].dataType.simpleString()}, n long, term string, tf long")

    def count(batches):
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for piece in pieces(batch, 2):
                counts = []
                for text in piece.column(2).to_pylist():
                    terms = Counter(split_terms(text))
                    terms[b""] = terms.total()
                    counts.append(terms)
                owner = pa.array(np.repeat(np.arange(len(counts)), [len(c) for c in counts]))
                totals = pa.array([c[b""] for c in counts], pa.int64())
                yield pa.RecordBatch.from_arrays([
                    piece.column(0).take(owner), piece.column(1).take(owner), totals.take(owner),
                    pa.array([t for c in counts for t in c], pa.binary()).cast(pa.string()),
                    pa.array([n for c in counts for n in c.values()], pa.int64()),
                ], schema=arrow)

    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text")).mapInArrow(count, schema)


def _weighted_postings(postings: DataFrame) -> tuple[DataFrame, int]:
    """Postings with the integer ``gain`` of each term in its document, the term's ``stage``, and the number of documents."""
    totals = postings.where("term_no < 0 and n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    documents, length = totals[0], max(totals[1], 1)
    frequency = postings.where("term_no >= 0").groupBy("term_no").agg(F.count(F.lit(1)).alias("df"))
    stage = sum((F.col("df") >= share * documents).cast("int") for share in STAGE_SHARES) - 1
    weights = frequency.select(
        "term_no", stage.alias("stage"),
        F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * F.col("df") + 1))).cast("long").alias("w"))
    size = 50 + F.expr(f"(50L * n * {documents}L) div {length}L")
    gain = F.col("w") * F.expr("(1000000000L * tf) div (1000L * tf + 20L * size)")
    return postings.where("term_no >= 0").join(weights, "term_no").where("w > 0").withColumn("size", size).select(
        "term_no", "stage", "row", "id", gain.alias("gain")), documents


_STATE = "bundle int, slice int, query array<struct<term:long,item:long,stage:int,most:long>>, " \
         "item array<long>, row array<long>, id array<long>, score array<long>"


def _advance(state: pa.Table, postings: pa.Table, stage: int, top: int) -> dict:
    """Add the gains of one stage's terms to a bundle's accumulators for one slice of the documents."""
    held = {name: state[name].combine_chunks().flatten() for name in ("query", "item", "row", "id", "score")}
    term, wanted, owner, most = (held["query"].field(n).to_numpy() for n in ("term", "item", "stage", "most"))
    items, item_of = np.unique(wanted, return_inverse=True)
    held_row, new_row = held["row"].to_numpy(), postings["row"].to_numpy()
    rows, first = np.unique(np.concatenate([held_row, new_row]), return_index=True)
    ids = np.concatenate([held["id"].to_numpy(), postings["id"].to_numpy()])[first]
    scores = np.zeros((len(items), len(rows)), np.int64)
    scores[np.searchsorted(items, held["item"].to_numpy()), np.searchsorted(rows, held_row)] = held["score"].to_numpy()

    order = np.argsort(postings["term_no"].to_numpy(), kind="stable")
    place, gain = np.searchsorted(rows, new_row[order]), postings["gain"].to_numpy()[order]
    terms, start = np.unique(postings["term_no"].to_numpy()[order], return_index=True)
    for number, low, high in zip(terms, start, np.append(start[1:], len(order))):
        scores[np.ix_(item_of[term == number], place[low:high])] += gain[low:high]

    later = np.zeros(len(items), np.int64)
    np.add.at(later, item_of[owner > stage], most[owner > stage])
    keep = scores > 0
    if len(rows) > top:
        limit = np.partition(scores, len(rows) - top, axis=1)[:, len(rows) - top]
        keep &= scores + later[:, None] >= limit[:, None]
    item, doc = np.nonzero(keep)
    if stage == len(STAGE_SHARES) - 1:  # nothing is left to add: equal scores can be cut by id
        order = np.lexsort((rows[doc], ids[doc], -scores[item, doc], item))
        item, doc = item[order], doc[order]
        best = np.arange(len(item)) - np.searchsorted(item, item) < top
        item, doc = item[best], doc[best]
    return {"item": items[item], "row": rows[doc], "id": ids[doc], "score": scores[item, doc]}


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_col, rank, id_col, score``: the ``top`` documents of each item by the rarity and density of its terms.

    ``id_col`` is an integer column. Terms are runs of ASCII letters and
    digits and of other characters beyond ASCII; only ASCII letters are
    lower-cased. Each of an item's terms counts once; rows with the same item
    id (null included) form one item. Only scores above 0 are returned, equal
    scores by ascending id. Null texts have no terms, documents without an id
    count in the statistics but aren't returned, and repeated rows rank as
    documents of their own.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "search")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    numbered = written(items.select(item_col).distinct().withColumn("item", F.monotonically_increasing_id()), "items")
    wanted = term_counts(items, item_col, item_text_col).where("term != ''").select(
        F.col("id").alias(item_col), "term").distinct()
    wanted = wanted.join(numbered, wanted[item_col].eqNullSafe(numbered[item_col])).select("term", "item")
    terms = written(wanted.select("term").distinct().withColumn("term_no", F.monotonically_increasing_id()).unionByName(
        spark.range(1).select(F.lit("").alias("term"), F.lit(-1).cast("long").alias("term_no"))), "terms")
    postings = written(term_counts(docs, id_col, text_col).join(terms, "term").drop("term"), "postings")

    weighted, documents = _weighted_postings(postings)
    slices, bundles = math.ceil(documents / SLICE_DOCUMENTS) or 1, math.ceil(numbered.count() / BUNDLE_ITEMS) or 1
    weighted = written(weighted.where("id is not null").withColumn("slice", F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int")),
                       "weighted")
    most = weighted.groupBy("term_no").agg(F.max("gain").alias("most"), F.first("stage").alias("stage"))
    query = written(wanted.join(terms, "term").join(most, "term_no").select(
        F.pmod(F.xxhash64("item"), F.lit(bundles)).cast("int").alias("bundle"), "item", "term_no", "stage", "most"), "query")

    none = F.array().cast("array<long>")
    state = query.groupBy("bundle").agg(
        F.collect_list(F.struct(F.col("term_no").alias("term"), "item", "stage", "most")).alias("query"),
    ).select("bundle", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "query",
             none.alias("item"), none.alias("row"), none.alias("id"), none.alias("score"))
    in_bundles = query.select(F.col("bundle").alias("target"), "term_no").distinct()
    schema = StructType.fromDDL(_STATE)

    def owner_of(stage: int):
        def advance(key, held: pa.Table, new: pa.Table) -> pa.Table:
            arrow = to_arrow_schema(schema)
            if not len(held):
                return arrow.empty_table()
            row = {"bundle": key[0].as_py(), "slice": key[1].as_py(), **_advance(held, new, stage, top)}
            return pa.table([held["query"] if f.name == "query" else pa.array([row[f.name]], f.type) for f in arrow],
                            schema=arrow)
        return advance

    for stage in range(len(STAGE_SHARES)):
        own = weighted.where(F.col("stage") == stage).join(in_bundles, "term_no").select(
            "target", "slice", "term_no", "row", "id", "gain")
        state = state.groupBy("bundle", "slice").cogroup(own.groupBy("target", "slice")).applyInArrow(
            owner_of(stage), schema)

    best = state.select(F.inline(F.arrays_zip("item", "row", "id", "score")))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id", "row")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(numbered, "item").select(item_col, "rank", F.col("id").alias(id_col), "score")
