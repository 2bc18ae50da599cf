"""Removing passages that an earlier document already has, found with Aho-Corasick automata.

A window is a fixed number of consecutive words. Every document names one short
phrase for each of its windows: the phrase with the smallest hash. Documents
that share a window name the same phrase for it, so a window can only recur if
its phrase does, and neighbouring windows mostly name the same phrase.

1. Phrases are grouped by their text; those of two or more documents are
   confirmed as recurring.
2. The documents are dealt into shards of a few megabytes. Each shard gets an
   automaton of the recurring phrases that its documents named, and every
   document is run through it to find all places of those phrases.
3. If a phrase always stands in the same surroundings, the windows around it
   belong to the first document that has them. Otherwise they are compared by
   themselves, by a 128-bit hash of their words.

Phrases and windows are combined per shard before they meet, so a passage that
a third of all documents share costs one row a shard.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketgraph.llm.texts import add_text_columns
from marketgraph.session import scratch_dir

WINDOW_WORDS = 50
PHRASE_WORDS = 8
SHARD_BYTES = 4_000_000

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


_tables: dict[int, np.ndarray] = {}


def _powers(base: int, size: int) -> np.ndarray:
    """``size`` powers of an odd number, from the first on, within 64 bits; the table grows to the longest text's size."""
    if base not in _tables or len(_tables[base]) < size:
        _tables[base] = np.multiply.accumulate(np.full(max(size, 1 << 16), base, np.uint64))
    return _tables[base][:size]


@functools.cache
def _byte_values(which: int) -> np.ndarray:
    return np.random.default_rng(which).integers(0, 2**64, 256, np.uint64)


class Text:
    """A text's words joined by single spaces, with hashes of any run of words."""

    def __init__(self, text: str | None):
        self.words = (text or "").encode().split()
        self.count = len(self.words)
        self.joined = b" ".join(self.words)
        self.codes = np.frombuffer(self.joined, np.uint8)
        spaces = np.flatnonzero(self.codes == 32)
        self.starts = np.concatenate([[0], spaces + 1])
        self.ends = np.append(spaces, len(self.codes))
        self._sums: dict[int, np.ndarray] = {}

    def hashes(self, first: np.ndarray, last: np.ndarray, which: int = 0) -> np.ndarray:
        """64-bit hash of the words ``first`` to ``last`` (both included) of each pair of positions."""
        size = len(self.codes)
        if which not in self._sums:
            terms = _byte_values(which)[self.codes] * _powers(_BASES[which], size)
            self._sums[which] = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        sums, back = self._sums[which], _powers(pow(_BASES[which], -1, 2**64), size)
        start, end = self.starts[first], self.ends[last]
        value = (sums[end] - sums[start]) * back[start]
        value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return value ^ value >> np.uint64(32)

    def phrases(self, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows that name the same phrase: first and last window, and the phrase's first word."""
        count = self.count - window + 1
        if count < 1:
            return (np.zeros(0, np.int64),) * 3
        start = np.arange(self.count - phrase + 1)
        values = self.hashes(start, start + phrase - 1)
        span = window - phrase + 1
        named = np.arange(count) + np.concatenate([
            np.lib.stride_tricks.sliding_window_view(values[at:at + 50_000 + span - 1], span).argmin(axis=1)
            for at in range(0, count, 50_000)])
        first = np.flatnonzero(np.diff(named, prepend=-1))
        return first, np.append(first[1:], count) - 1, named[first]

    def run(self, first: int, count: int) -> str:
        """``count`` words from position ``first`` on."""
        return self.joined[self.starts[first]:self.ends[first + count - 1]].decode()


def _named_phrases(texts: list[str], window: int, phrase: int) -> list[list]:
    """Per text, its phrases and a hash of the words that all windows naming the phrase cover."""
    rows = []
    for value in texts:
        text = Text(value)
        first, last, at = text.phrases(window, phrase)
        around = text.hashes(first, last + window - 1).view(np.int64) if len(at) else []
        rows.append([{"phrase": text.run(a, phrase), "around": int(h)} for a, h in zip(at, around)])
    return [rows]


def _recurring(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``shard, *keys, owner, mixed`` of the keys that rows of at least two ids have, once for each shard that has them.

    ``owner`` is the smallest id, ``mixed`` whether ``around`` differs between the rows.
    """
    per_shard = rows.groupBy(*keys, "shard").agg(
        F.min("id").alias("low"), F.max("id").alias("high"),
        F.min("around").alias("some"), F.max("around").alias("other"))
    everywhere = Window.partitionBy(*keys)
    return per_shard.select(
        "shard", *keys, F.min("low").over(everywhere).alias("owner"), F.max("high").over(everywhere).alias("_high"),
        (F.min("some").over(everywhere) != F.max("other").over(everywhere)).alias("mixed"),
    ).where(F.col("owner") < F.col("_high")).drop("_high")


def _automaton(phrases: list[str]) -> ahocorasick.Automaton:
    """Automaton that finds the phrases as whole words; a match gives the phrase's place in the list."""
    found = ahocorasick.Automaton()
    for number, phrase in enumerate(phrases):
        found.add_word(f" {phrase} ", number)
    found.make_automaton()
    return found


def _places(text: Text, automaton: ahocorasick.Automaton, lengths: np.ndarray) -> np.ndarray:
    """For each word, the number of the phrase that starts there, or -1."""
    at = np.full(text.count, -1)
    padded = f" {text.joined.decode()} "
    matches = np.array(list(automaton.iter(padded)), np.int64).reshape(-1, 2)
    if len(matches):
        starts = text.starts
        if len(padded) != len(text.joined) + 2:  # the automaton counts characters, not bytes
            points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
            starts = np.flatnonzero(points == 32)[:-1]
        at[np.searchsorted(starts, matches[:, 0] - lengths[matches[:, 1]] - 1)] = matches[:, 1]
    return at


def _covered(count: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of ``count`` words lie in one of the runs from ``first`` to ``last``."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, last + 1, -1)
    return np.cumsum(steps[:-1]) > 0


def _spans(gone: np.ndarray) -> list[dict]:
    """Runs of removed words: first word and one past the last."""
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    return [{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def _kept(text: Text, gone: np.ndarray) -> str:
    return b" ".join([w for w, g in zip(text.words, gone.tolist()) if not g]).decode() if gone.any() else text.joined.decode()


_RESULT = "id {id}, n_words long, removed array<struct<start:int,end:int>>, kept_text string"


def _locate(phrases: pa.Table, docs: pa.Table, window: int, phrase: int) -> Iterator[dict]:
    """Run a shard's documents through its automaton; settle the windows whose phrase has one surrounding."""
    names = phrases["phrase"].to_pylist()
    automaton = _automaton(names)
    lengths = np.array([len(n) for n in names], np.int64)
    owners, mixed = phrases["owner"].to_numpy(), phrases["mixed"].to_numpy().astype(bool)
    for own, value in zip(docs["id"].to_pylist(), docs["text"].to_pylist()):
        text = Text(value)
        gone, windows = np.zeros(text.count, bool), np.zeros(0, np.int64)
        if names and own is not None and text.count >= window:
            first, last, at = text.phrases(window, phrase)
            number = _places(text, automaton, lengths)[at]
            first, last, number = first[number >= 0], last[number >= 0], number[number >= 0]
            settled = ~mixed[number] & (owners[number] < own)
            gone = _covered(text.count, first[settled], last[settled] + window - 1)
            windows = np.flatnonzero(_covered(text.count, first[mixed[number]], last[mixed[number]]))
        yield {"id": own, "n_words": text.count, "removed": _spans(gone),
               "kept_text": text.joined.decode() if len(windows) else _kept(text, gone),
               "open": [{"a": int(a), "b": int(b)} for a, b in zip(*(
                   text.hashes(windows, windows + window - 1, which).view(np.int64) for which in (0, 1)))]
               if len(windows) else []}


def _settle(owners: pa.Table, docs: pa.Table, window: int) -> Iterator[dict]:
    """Remove the windows of a shard's documents that a document with a smaller id has too."""
    order = np.argsort(owners["a"].to_numpy(), kind="stable")
    a, b, owner = (owners[c].to_numpy()[order] for c in ("a", "b", "owner"))
    for own, value, removed in zip(*(docs[c].to_pylist() for c in ("id", "text", "removed"))):
        text = Text(value)
        start = np.arange(text.count - window + 1)
        ours = [text.hashes(start, start + window - 1, which).view(np.int64) for which in (0, 1)]
        place, end = np.searchsorted(a, ours[0], "left"), np.searchsorted(a, ours[0], "right")
        earlier = np.zeros(len(start), bool)
        while (left := np.flatnonzero(place < end)).size:  # windows with an equal first half of the hash, nearly always one
            earlier[left] |= (b[place[left]] == ours[1][left]) & (owner[place[left]] < own)
            place[left] += 1
        gone = _covered(text.count, start[earlier], start[earlier] + window - 1)
        for span in removed:
            gone[span["start"]:span["end"]] = True
        yield {"id": own, "n_words": text.count, "removed": _spans(gone), "kept_text": _kept(text, gone)}


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS, phrase: int = PHRASE_WORDS, id_col: str = "doc_id",
                   text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``id_col, n_words, removed, kept_text``: each text without the windows that a document with a smaller id has too.

    ``id_col`` is an integer column. Words are separated by ASCII white space;
    ``removed`` lists the removed runs of words (first, and one past the last),
    ``kept_text`` has the other words joined by single spaces. All windows are
    judged on the input. A null text has no words. Rows without an id lose
    nothing and count for no other; rows that share an id don't affect each
    other and are returned as often as they occur.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "repeats")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = math.ceil(size / shard_bytes) or 1
    id_type = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         F.pmod(F.xxhash64(id_col), F.lit(shards)).cast("int").alias("shard"))

    named = add_text_columns(
        source.where(F.col("id").isNotNull()), "phrases array<struct<phrase:string,around:long>>",
        lambda: functools.partial(_named_phrases, window=window, phrase=phrase), keep=["id", "shard"])
    recurring = _recurring(named.select("id", "shard", F.inline("phrases")), ["phrase"])

    result = StructType.fromDDL(_RESULT.format(id=id_type))
    located_schema = StructType.fromDDL("open array<struct<a:long,b:long>>, shard int")
    located_schema = StructType([*result.fields, *located_schema.fields])

    def locate(key, phrases: pa.Table, texts: pa.Table) -> pa.Table:
        rows = [row | {"shard": key[0].as_py()} for row in _locate(phrases, texts, window, phrase)]
        return pa.Table.from_pylist(rows, to_arrow_schema(located_schema))

    recurring.groupBy("shard").cogroup(source.groupBy("shard")).applyInArrow(locate, located_schema).write.option(
        "compression", "zstd").parquet(f"{folder}/located")
    located = spark.read.parquet(f"{folder}/located")
    is_open = F.size("open") > 0
    windows = located.where(is_open).select("id", "shard", F.inline("open"), F.lit(0).alias("around"))
    unsettled = located.where(is_open).select("shard", "id", F.col("kept_text").alias("text"), "removed")

    def settle(owners: pa.Table, texts: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(_settle(owners, texts, window)), to_arrow_schema(result))

    settled = _recurring(windows, ["a", "b"]).groupBy("shard").cogroup(unsettled.groupBy("shard")).applyInArrow(
        settle, result)
    return located.where(~is_open).select(*settled.columns).unionByName(settled).withColumnRenamed("id", id_col)
