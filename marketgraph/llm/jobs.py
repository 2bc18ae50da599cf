"""The corpus operators applied to the tables of a dataset folder.

Every job takes ``(spark, tables_dir)`` and works on all rows and whole texts.
Tokenizer files are looked up in ``tokenizer_dir``, by default the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgraph.llm import (
    byte_bpe,
    id_planes,
    lexical_search,
    license_scan,
    line_rules,
    mixing,
    quality_model,
    repeated_passages,
    simhash,
    toxicity,
    whitening,
)
from marketgraph.session import scratch_dir
from marketgraph.sources.tables import read_table

SIMHASH_SHINGLE = 4
SIMHASH_DISTANCE = 4
END_ID = 2


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Path of a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def fold(id_col: str, folds: int) -> Column:
    """Fold of a row, from a checksum of its id: the same on every run and in every subset."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by a model that never saw the labels of fold 1 of 3."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1)
    model = quality_model.train(docs, labels, "quality")
    return quality_model.score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document by a model that never saw the labels of fold 0 of 5."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(fold("doc_id", 5) != 0)
    model = toxicity.train(docs, labels)
    return toxicity.score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "witness")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again: token counts and digests of both."""
    file = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    both = byte_bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), file, keep=["doc_id"])
    return both.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document by 64-bit SimHash over four-word shingles."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), SIMHASH_SHINGLE, SIMHASH_DISTANCE)
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def line_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether it passes the word, repetition and boilerplate rules."""
    return line_rules.judge(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "removed_words")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources at weights 1, 2, 3 takes."""
    return mixing.mix(read_table(spark, tables_dir, "documents")).drop("_row")


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names, with the places of the three most common phrases."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return license_scan.scan_licenses(docs).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def id_plane_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                   output_dir: str | None = None) -> DataFrame:
    """All documents as one stream of token ids in byte-plane files; each document's place and checksum read from them."""
    docs = read_table(spark, tables_dir, "documents")
    manifest = id_planes.write_ids(docs, output_dir or scratch_dir(spark, "id-planes"),
                                   tokenizer_file("word_bpe_49k.json", tokenizer_dir), END_ID)
    return id_planes.read_ids(manifest, docs.schema["doc_id"].dataType.simpleString()).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the first 16 principal components, at unit variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its words."""
    return lexical_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier one has: word counts and a digest of the rest."""
    cleaned = repeated_passages.remove_repeats(read_table(spark, tables_dir, "documents"))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cleaned.select("doc_id", "n_words", length.alias("n_removed"),
                          F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
