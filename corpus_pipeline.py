"""Cleaning and tokenizing a document table for training a language model.

Five stages run in order on the columns of ``documents``: toxic documents go,
then documents that fail the quality rules (boilerplate lines leave the rest),
then all but one of each group of near copies; the sources are mixed to their
target weights, and the texts are encoded. Each stage is a function of
``(spark, docs, tables_dir)``, so a stage can be run or repeated by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.llm import byte_bpe, jobs, line_rules, mixing, simhash, toxicity
from marketgraph.session import scratch_dir
from marketgraph.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half, by a model of the dataset's labels."""
    model = toxicity.train(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs.select(F.struct(*docs.columns).alias("doc"), "text"), model, keep=["doc"])
    return scored.where("score < 0.5").select("doc.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their boilerplate lines."""
    return line_rules.apply_rules(docs).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return simhash.representatives(docs, jobs.SIMHASH_SHINGLE, jobs.SIMHASH_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the proportions of the source weights; a document may repeat up to three times."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids (packed), the number of ids, and whether the ids decode to the text."""
    both = byte_bpe.encode_and_decode(docs, jobs.tokenizer_file("byte_bpe_50k.json"), decoded_col="_decoded")
    return both.withColumns({
        "n_tokens": (F.octet_length("token_ids") / 4).cast("long"),
        "round_trip": F.col("_decoded") == F.coalesce("text", F.lit("")),
    }).drop("_decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality rules", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on ``documents``; each stage's result is written to the session's checkpoint folder and read back."""
    folder = scratch_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
