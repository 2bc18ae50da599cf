"""Mixing sources to target weights with Sainte-Laguë apportionment.

Each source has a target number of words. The targets are handed out as
equal blocks: sources bid with their quotients ``target / (2 * seats + 1)``,
and the highest quotients win a block, which gives integer quotas. A source's
quota is dealt the same way to its shards (groups of documents of bounded
size), by their words. Within a shard the blocks come from its documents in
seeded order, and start over when the shard has less than its quota.

Only a few quotients are in doubt: the common divisor lies between two bounds
known beforehand, so a bidder's sure blocks are computed and only those
between the bounds are ranked. All work is in DataFrame operations on one
narrow row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgraph.llm.texts import row_key, word_count
from marketgraph.session import scratch_dir

BLOCK_WORDS = 32
SHARD_DOCUMENTS = 1_000
MAX_REPEATS = 3


def capped_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the sum of ``source_size`` shared by ``weight``, none above ``max_repeats`` times its size.

    What exceeds a cap is shared again by weight among the others. In order
    of cap per unit of weight the capped sources come first, so the final
    share per weight is the first one that no later cap is below.
    """
    everything = Window.partitionBy()
    order = Window.orderBy("_ratio", "source_rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    size, cap = F.col("source_size"), F.col("source_size") * F.lit(float(max_repeats))
    shares = (
        sources.withColumn("_ratio", cap / F.col("weight"))
        .withColumn("_left", F.sum(size).over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        .withColumn("_weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("_share", F.col("_left") / F.col("_weights"))
        .withColumn("_final", F.min(F.when(F.col("_ratio") >= F.col("_share"), F.struct("_ratio", "source_rank", "_share")))
                    .over(everything)["_share"])
    )
    return shares.withColumn("target", F.least(cap, F.col("weight") * F.col("_final"))).drop(
        "_ratio", "_left", "_weights", "_share", "_final")


def apportion(bidders: DataFrame, votes: str, seats: Column, most: Column, name: str,
              group: list[str], tie: str) -> DataFrame:
    """Add ``name``: the blocks each bidder wins of its group's ``seats`` by the highest quotients, ``most`` at most.

    ``tie`` orders bidders with equal quotients. Bidders without votes win nothing.
    """
    own = Window.partitionBy(*group)
    total, bidding = F.sum(votes).over(own), F.count(F.lit(1)).over(own)
    # The divisor D that hands out all seats lies within total / (seats +- bidders / 2).
    bids = (
        bidders.withColumn("_seats", seats.cast("double")).withColumn("_total", total.cast("double"))
        .withColumn("_half", bidding / F.lit(2.0) + 1)
        .withColumn("_share", F.when(F.col("_total") > 0, F.col(votes) / F.col("_total")).otherwise(0.0))
        .withColumn("_most", most.cast("long"))
        .withColumn("_sure", F.least("_most", F.greatest(F.lit(0), F.floor(
            F.col("_share") * (F.col("_seats") - F.col("_half")) - 0.5)).cast("long")))
        .withColumn("_possible", F.greatest(F.col("_sure"), F.least("_most", F.ceil(
            F.col("_share") * (F.col("_seats") + F.col("_half")) + 1.5).cast("long"))))
    )
    open_bids = bids.where((F.col("_possible") > F.col("_sure")) & (F.col("_share") > 0)).withColumn(
        "_block", F.explode(F.sequence(F.col("_sure") + 1, F.col("_possible"))))
    ranked = open_bids.withColumn("_rank", F.row_number().over(
        own.orderBy((F.col("_share") / (2 * F.col("_block") - 1)).desc(), tie, "_block")))
    sure = bids.groupBy(*group).agg(F.sum("_sure").alias("_given"))
    won = (
        ranked.join(sure, group).where(F.col("_rank") <= F.col("_seats") - F.col("_given"))
        .groupBy(*group, tie).agg(F.count(F.lit(1)).alias("_won"))
    )
    keys = list(dict.fromkeys([*group, tie]))
    return bids.join(won, keys, "left").withColumn(name, F.col("_sure") + F.coalesce("_won", F.lit(0))).drop(
        "_seats", "_total", "_half", "_share", "_most", "_sure", "_possible", "_won")


def mix(docs: DataFrame, seed: int = 1, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[int, ...] = (1, 2, 3), block_words: int = BLOCK_WORDS,
        max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per row: ``id_col, size, source_size, target, taken`` and ``_row``, which identifies the row by its content.

    Sources in code point order (null last) get ``weights`` in turn. The mix
    has as many words as all texts. ``taken`` counts the words the mix takes
    from a text, repeats included, at most ``max_repeats`` times its size.
    The same rows give the same mix on every run; identical rows may differ.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "mix")
    docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text_col).alias("size"),
        row_key(id_col, source_col, text_col).alias("_row"),
    ).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")

    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.element_at(F.array(*[F.lit(w) for w in weights]), ((F.col("source_rank") - 1) % len(weights) + 1).cast("int"))
    targets = capped_targets(sources.withColumn("source_rank", rank).withColumn("weight", turn), max_repeats)
    blocks = F.round(F.sum("source_size").over(Window.partitionBy()) / block_words)
    apportion(
        targets.withColumn("everyone", F.lit(0)), "target", blocks,
        F.floor(F.col("source_size") * max_repeats / block_words), "quota", ["everyone"], "source_rank",
    ).drop("everyone").write.parquet(f"{folder}/quotas")
    quotas = spark.read.parquet(f"{folder}/quotas")

    shard = F.pmod(F.xxhash64("_row", F.lit(seed)), F.ceil(F.col("documents") / SHARD_DOCUMENTS))
    sizes.join(quotas.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "id", "_row", "size", "source_rank", "source_size", "target", "quota", shard.alias("shard"),
    ).write.parquet(f"{folder}/dealt")
    dealt = spark.read.parquet(f"{folder}/dealt")
    shards = dealt.groupBy("source_rank", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("quota").alias("quota"))
    drawn = apportion(shards, "shard_size", F.col("quota"), F.floor(F.col("shard_size") * max_repeats / block_words),
                      "blocks", ["source_rank"], "shard").select("source_rank", "shard", "shard_size", "blocks")
    # The shard's blocks cover this many whole rounds of its documents, then the first `rest` words in seeded order.
    place = Window.partitionBy("source_rank", "shard").orderBy(F.xxhash64("_row", F.lit(seed + 1)), "_row", "id")
    start = F.sum("size").over(place.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    words = F.col("blocks") * block_words
    return (
        dealt.withColumn("_start", start).join(drawn, ["source_rank", "shard"])
        .withColumn("_rounds", F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(0))
        .withColumn("_rest", words - F.col("_rounds") * F.col("shard_size"))
        .select(F.col("id").alias(id_col), "size", "source_size", "target", (
            F.col("_rounds") * F.col("size") + F.least("size", F.greatest(F.lit(0), F.col("_rest") - F.col("_start")))
        ).cast("long").alias("taken"), "_row")
    )


def mixed_documents(docs: DataFrame, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """The mix itself: each document as many times as its taken words are nearest to; columns as in ``docs``."""
    copies = (
        mix(docs, seed, id_col, text_col, source_col).where("taken > 0")
        .groupBy("_row").agg(F.round(F.avg(F.col("taken") / F.col("size"))).cast("int").alias("_copies"))
        .where("_copies > 0")
    )
    return (
        docs.select(F.struct(*docs.columns).alias("_doc"), row_key(id_col, source_col, text_col).alias("_row"))
        .join(copies, "_row").select("_doc", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_doc.*")
    )
