"""Quality classifier: logistic regression on hashed word n-grams.

Features of a text are its words, the words' shapes (``Aa``, ``A!``, ``a&``)
and the pairs of neighbours of both, plus a marker for a word that repeats the one before it, hashed
into ``2 ** bits`` slots. A feature's value is its share of the text's words,
so long and short texts are comparable. The weights are learned online with
follow-the-regularised-leader updates (FTRL-proximal: per-slot learning rates,
L1 keeps unused slots at zero) on a bounded sample of labelled rows; scoring
is a sparse dot product per text inside the scan's tasks.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.llm.texts import add_text_columns

BITS = 20
VALUE_SCALE = 8.0
MAX_CACHED_WORDS = 400_000
LONGEST_CACHED = 64
MAX_TRAINING_ROWS = 3_000
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


@dataclass(frozen=True)
class QualityModel:
    """Weights by slot and the intercept."""

    weights: np.ndarray
    bias: float
    bits: int = BITS


def _shape(word: str) -> str:
    """Kinds of characters in order, runs collapsed: ``Word!!`` gives ``Aa!``."""
    if word.isalpha():
        if word.islower():
            return "a"
        if word.isupper():
            return "A"
    kinds = ("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c for c in word)
    return "".join(k for k, _ in itertools.groupby(kinds))


class _WordHashes(dict):
    """Word -> 64 bits: 40 of the word, 24 of its shape.

    Emptied when full; words over ``LONGEST_CACHED`` characters are hashed anew
    each time. So memory stays bounded, also for scripts without spaces.
    """

    def __missing__(self, word: str) -> int:
        value = (xxhash.xxh64_intdigest(word.encode()) >> 24 << 24) | (
            xxhash.xxh64_intdigest(_shape(word).encode()) >> 40)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = value
        return value


_HASHES = _WordHashes()


def features(texts: list[str], bits: int = BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(slots, row_of_slot_start, n_words)``: five slots per word, texts one after the other."""
    words, counts = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        own = text.split()
        counts[i] = len(own)
        words += own
    packed = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    word, shape = packed >> np.uint64(24), packed & np.uint64(0xFFFFFF)
    ends = np.cumsum(counts)
    last = np.zeros(len(words), bool)
    last[ends[counts > 0] - 1] = True
    next_word, next_shape = np.roll(word, -1), np.roll(shape, -1)
    next_word[last] = next_shape[last] = 0
    repeat = (next_word == word).astype(np.uint64)
    shift = np.uint64(64 - bits)
    slots = np.empty((len(words), 5), np.uint32)
    for k, key in enumerate((word, shape + np.uint64(1 << 41), word * _MIX[1] + next_word,
                             shape * _MIX[1] + next_shape, repeat + np.uint64(1 << 42))):
        slots[:, k] = (key * _MIX[0]) >> shift
    return slots, ends - counts, counts


def scores(model: QualityModel, texts: list[str]) -> np.ndarray:
    """Probability of label 1 for each text; a text without words gets the intercept's."""
    slots, starts, counts = features(texts, model.bits)
    running = np.concatenate([[0.0], np.cumsum(model.weights[slots].sum(axis=1, dtype=np.float64))])
    dot = (running[starts + counts] - running[starts]) * VALUE_SCALE / np.maximum(counts, 1)
    return 1 / (1 + np.exp(-np.clip(dot + model.bias, -35, 35)))


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], bits: int = BITS, alpha: float = 0.5, beta: float = 0.1,
             l1: float = 0.002, l2: float = 0.01, epochs: int = 2) -> QualityModel:
    """FTRL-proximal over ``(slots, values, label)`` rows; slot ``2 ** bits`` is the intercept."""
    size = (1 << bits) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at):
        own = z[at]
        return np.where(np.abs(own) <= l1, 0.0,
                        -(own - np.sign(own) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, value, label = rows[i]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label
            g = error * value
            sigma = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - sigma * w
            n[at] += g * g
    all_weights = weights(np.arange(size))
    return QualityModel(all_weights[:-1].astype(np.float32), float(all_weights[-1]), bits)


def sample_labelled(labelled: DataFrame, key: str, max_rows: int, seed: int = 7) -> DataFrame:
    """At most ``max_rows`` rows, chosen by a seeded hash of ``key``: the same rows on every run."""
    return labelled.orderBy(F.xxhash64(F.col(key), F.lit(seed)), key).limit(max_rows)


def train(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text",
          max_rows: int = MAX_TRAINING_ROWS, bits: int = BITS) -> QualityModel:
    """Learn from ``labels`` (``id_col``, ``label_col`` 0/1) joined to the texts.

    At most ``max_rows`` labelled rows are used; their hashed features, not
    their texts, come to the driver. Rows with a null id or label teach
    nothing. Without any usable row every text scores 0.5.
    """
    usable = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        id_col, F.col(label_col).cast("int").alias("_label"))
    chosen = sample_labelled(usable, id_col, max_rows)
    texts = docs.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(chosen), id_col)

    def start():
        def compute(values):
            slots, starts, counts = features(values, bits)
            ids, shares = [], []
            for first, n in zip(starts, counts):
                own, times = np.unique(slots[first:first + n], return_counts=True)
                ids.append(own.astype(np.int32))
                shares.append((times * (VALUE_SCALE / max(n, 1))).astype(np.float32))
            return [ids, shares]
        return compute

    made = add_text_columns(texts, "slots array<int>, shares array<float>", start, "_text", keep=["_label"])
    table = made.toArrow()
    rows = []
    for label, ids, shares in zip(table["_label"].to_pylist(), table["slots"], table["shares"]):
        at = np.append(ids.values.to_numpy(zero_copy_only=False), 1 << bits)
        rows.append((at, np.append(shares.values.to_numpy(zero_copy_only=False), 1.0), label))
    return fit_ftrl(rows, bits)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: label 1 likelier); null and empty texts get the intercept's score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(docs, "score double", lambda: lambda texts: [scores(shared.value, texts)], text_col, keep)
