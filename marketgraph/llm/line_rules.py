"""Quality rules: basic measures of each text, and lines that too many documents of a host share.

A line is boilerplate if at least a fixed number of distinct documents of its
host have it. Lines are compared by the hash of their normalised form (lower
case, single spaces), documents by a digest of the whole text, so exact copies
count once. Near copies would make every line of a widely copied document pass
for boilerplate, and the document would vanish with all its copies. So each
document has a mark, the smallest hash of two neighbouring words: near copies
mostly share it, pages that share a template mostly don't. A line stays if most
of its documents have one mark; removing copies is left to deduplication.

Boilerplate lines are removed, and documents with too little left are
rejected. The texts are read once; line hashes, not texts, are shuffled.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.llm.texts import add_text_columns, row_key
from marketgraph.session import scratch_dir

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.

    A line is removed if at least ``min_documents`` distinct documents of its
    host have it, unless over ``copy_share`` of those are near copies. Lines of
    under ``short_line`` words recur by nature, so they also need a share of
    ``min_share`` of the host's documents. A document is rejected if it has
    under ``min_words`` words, if over ``max_repeat_share`` of its words are in
    repeated three-word windows, or if removal leaves under ``min_left`` of its words.
    """

    min_words: int = 50
    max_repeat_share: float = 0.5
    min_documents: int = 10
    copy_share: float = 2 / 3
    short_line: int = 4
    min_share: float = 0.01
    min_left: float = 0.5


def _repeat_words(ids: np.ndarray, vocabulary: int) -> int:
    """Words in three-word windows that occur at least twice."""
    if len(ids) < 4:
        return 0
    pair = ids[:-2] * vocabulary + ids[1:-1]
    if vocabulary > 2_000_000:  # keep three words within 63 bits
        pair = np.unique(pair, return_inverse=True)[1]
    _, window, times = np.unique(pair * vocabulary + ids[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(ids), bool)
    for offset in range(3):
        covered[offset:offset + len(again)] |= again
    return int(covered.sum())


def _mark(own: np.ndarray) -> int:
    """Smallest hash of two neighbouring words, from the hashes of all words; of one word, its own hash."""
    if not len(own):
        return 0
    both = (own[:-1] ^ own[1:] * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93) if len(own) > 1 else own
    return int((both ^ both >> np.uint64(32)).min().view(np.int64))


def _measure(texts: list[str]) -> list[list]:
    """Measures, digest and mark of each text, then hash and word count of each of its lines (0 words: no hash)."""
    numbers: dict[bytes, int] = {}
    hashes_of = np.zeros(1 << 12, np.uint64)
    rows = []
    for text in texts:
        data = text.encode()
        words = data.split()
        new, known = [w for w in dict.fromkeys(words) if w not in numbers], len(numbers)
        if known + len(new) > len(hashes_of):
            hashes_of = np.concatenate([hashes_of, np.zeros(known + len(new), np.uint64)])
        hashes_of[known:known + len(new)] = [xxhash.xxh64_intdigest(w) for w in new]
        numbers.update(zip(new, itertools.count(known)))
        ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        lines = data.split(b"\n")
        split = [line.split() for line in lines]
        filled = [line for line, own in zip(lines, split) if own]
        hashes = [xxhash.xxh64_intdigest(b" ".join(own).decode().lower().encode()) for own in split]
        rows.append((
            len(words), len(b"".join(words).decode()), len(data) - len(data.translate(None, SYMBOLS)),
            len(filled) - len(set(filled)), _repeat_words(ids, len(numbers)),
            int(np.uint64(xxhash.xxh64_intdigest(data)).view(np.int64)), _mark(hashes_of[ids]),
            np.array(hashes, np.uint64).view(np.int64), [len(own) for own in split],
        ))
    return [list(column) for column in zip(*rows)]


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def judge(docs: DataFrame, rules: LineRules = LineRules(), id_col: str = "doc_id", text_col: str = "text",
          host_col: str = "source") -> DataFrame:
    """Verdict per row: ``id_col``, the measures, ``base_failed``, ``removed_words``, ``kept``, ``removed_lines``, ``_row``.

    ``base_failed`` is the verdict of the word and repetition rules,
    ``removed_lines`` the positions of the lines that are boilerplate, and
    ``_row`` identifies the input row by its content. A null text has no
    words; rows with a null host form one host.
    """
    spark = docs.sparkSession
    path = f"{scratch_dir(spark, 'line-rules')}/measures"
    rows = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(text_col).alias("text"),
                       row_key(id_col, host_col, text_col).alias("_row"))
    add_text_columns(rows, f"{MEASURES}, digest long, mark long, lines array<long>, line_words array<int>", lambda: _measure,
                     keep=["id", "host", "_row"]).withColumn(
        "_n", F.monotonically_increasing_id()).write.parquet(path)
    measures = spark.read.parquet(path)

    lines = measures.select(
        "_n", "host", "digest", "mark", F.posexplode(F.arrays_zip("lines", "line_words")).alias("place", "line"),
    ).where("line.line_words > 0").select(
        "_n", "host", "digest", "mark", "place", F.xxhash64("host", "line.lines").alias("line"),
        F.col("line.line_words").alias("words"))
    hosts = measures.groupBy(F.col("host").alias("_host")).agg(F.count(F.lit(1)).alias("documents"))
    per_mark = lines.groupBy("host", "line", "mark").agg(F.count_distinct("digest").alias("n"), F.max("words").alias("words"))
    (
        per_mark.groupBy("host", "line").agg(F.sum("n").alias("n"), F.max("n").alias("copies"), F.max("words").alias("words"))
        .where((F.col("n") >= rules.min_documents) & (F.col("copies") <= F.col("n") * rules.copy_share))
        .join(hosts, F.col("host").eqNullSafe(F.col("_host")))
        .where((F.col("words") >= rules.short_line) | (F.col("n") >= F.col("documents") * rules.min_share))
        .select("line").write.parquet(f"{path}-boilerplate")
    )
    boilerplate = spark.read.parquet(f"{path}-boilerplate")
    removed = lines.join(boilerplate, "line").groupBy("_n").agg(
        F.sum("words").alias("removed_words"), F.collect_list("place").alias("removed_lines"))
    base_failed = (F.col("n_words") < rules.min_words) | (
        F.col("n_repeat_words") > rules.max_repeat_share * F.col("n_words"))
    left = F.col("n_words") - F.col("removed_words")
    return (
        measures.drop("lines", "line_words", "digest", "mark").join(removed, "_n", "left")
        .withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= rules.min_left * F.col("n_words")))
        .drop("_n", "host").withColumnRenamed("id", id_col)
    )


def apply_rules(docs: DataFrame, rules: LineRules = LineRules(), id_col: str = "doc_id", text_col: str = "text",
                host_col: str = "source") -> DataFrame:
    """The rows that pass, with boilerplate lines taken out of their text; columns as in ``docs``."""
    verdicts = (
        judge(docs, rules, id_col, text_col, host_col).where("kept")
        .groupBy("_row").agg(F.first("removed_lines").alias("_removed"))
    )
    lines = F.filter(F.split("_text", "\n", -1), lambda _, i: ~F.array_contains("_removed", i))
    cleaned = F.when(F.size("_removed") > 0, F.array_join(lines, "\n")).otherwise(F.col("_text"))
    return (
        docs.select(F.struct(*docs.columns).alias("_doc"), F.col(text_col).alias("_text"),
                    row_key(id_col, host_col, text_col).alias("_row")).join(verdicts, "_row")
        .select("_doc.*", cleaned.alias("_cleaned")).withColumn(text_col, F.col("_cleaned")).select(*docs.columns)
    )
