"""Document fingerprints from statistically improbable byte windows.

Every window of ``WINDOW`` bytes has an entropy. Entropies that are rare in
the corpus make a window improbable, and so a good mark of its document:
:func:`entropy_ranks` counts the entropy classes over all texts and ranks them.
In each run of neighbouring windows the lowest rank wins (the leftmost, if
several do); windows that win often are the document's features. Their hashes
fill a chain of Bloom filters, at most ``PER_FILTER`` features each, so a
fingerprint grows with its text. Likeness is the overlap of the filters' bits
beyond what chance explains, relative to the most that is possible.

Equal texts have equal fingerprints. Texts of under ``SHORT_TEXT`` bytes have too
few windows to rank and use every window of eight bytes; an empty text has the
empty fingerprint.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from marketgraph.llm.texts import add_text_columns

WINDOW = 32
NEIGHBOURS = 32
MIN_WINS = 8
CLASSES = 1000
FILTER_BITS = 2048
PER_FILTER = 160
SHORT_TEXT = 96
_HASHES = 5
_FIXED = 1 << 20
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def _gains() -> np.ndarray:
    """Fixed-point change of the sum of ``c * log2(c)`` when a byte's count rises to ``c``."""
    c = np.arange(WINDOW + 1)
    total = c * np.log2(np.maximum(c, 1))
    return np.concatenate([[0], np.round(np.diff(total) * _FIXED)]).astype(np.int64)


_GAINS = _gains()


def window_classes(data: np.ndarray) -> np.ndarray:
    """Entropy class (0 to ``CLASSES`` - 1) of the window ending at each byte; the first ones are incomplete."""
    later, earlier = np.ones(len(data), np.uint8), np.ones(len(data), np.uint8)
    for lag in range(1, min(WINDOW, len(data))):
        same = data[lag:] == data[:-lag]
        later[:-lag] += same
        earlier[lag:] += same
    change = _GAINS[earlier]
    change[WINDOW:] -= _GAINS[later[:-WINDOW]]
    entropy = np.log2(WINDOW) - np.cumsum(change) / (_FIXED * WINDOW)
    return np.clip(entropy / np.log2(WINDOW) * CLASSES, 0, CLASSES - 1).astype(np.int16)


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, start of each text, length of each text."""
    encoded = [t.encode() for t in texts]
    sizes = np.array([len(b) for b in encoded], np.int64)
    return np.frombuffer(b"".join(encoded), np.uint8), np.cumsum(sizes) - sizes, sizes


def _whole_windows(starts: np.ndarray, sizes: np.ndarray, total: int) -> np.ndarray:
    """True where a byte ends a window that lies inside one text."""
    edge = np.zeros(total + 1, np.int64)
    long = sizes >= WINDOW
    np.add.at(edge, (starts + WINDOW - 1)[long], 1)
    np.add.at(edge, (starts + sizes)[long], -1)
    return np.cumsum(edge[:-1]) > 0


def entropy_ranks(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Rank of each entropy class by how rarely it occurs over the windows of all texts (0: rarest).

    Classes of very even or very repetitive windows say nothing about a
    document and rank last.
    """
    def start():
        def compute(texts):
            data, starts, sizes = _joined(texts)
            whole = _whole_windows(starts, sizes, len(data))
            counts = np.bincount(window_classes(data)[whole], minlength=CLASSES) if len(data) else np.zeros(CLASSES, int)
            return [[counts.tolist() if i == 0 else None for i in range(len(texts))]]
        return compute

    counted = add_text_columns(docs, "counts array<long>", start, text_col, keep=[])
    per_class = (
        counted.where(F.col("counts").isNotNull()).select(F.posexplode("counts").alias("entropy_class", "n"))
        .groupBy("entropy_class").agg(F.sum("n").alias("n")).collect()
    )
    frequency = np.zeros(CLASSES)
    for row in per_class:
        frequency[row["entropy_class"]] = row["n"]
    frequency[: CLASSES // 5] = np.inf
    frequency[frequency == 0] = np.inf
    ranks = np.empty(CLASSES, np.int64)
    ranks[np.argsort(frequency, kind="stable")] = np.arange(CLASSES)
    return ranks


def _selected(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """End positions of the windows that win at least ``MIN_WINS`` of the neighbourhoods they are in."""
    whole = _whole_windows(starts, sizes, len(data))
    place = np.arange(len(data))
    key = np.where(whole, ranks[window_classes(data)], CLASSES) * len(data) + place
    span = 1
    while span < NEIGHBOURS:  # minimum over `span` windows, then over twice as many
        key[:-span] = np.minimum(key[:-span], key[span:])
        span *= 2
    wins = np.bincount(key % len(data), minlength=len(data))
    return np.flatnonzero((wins >= MIN_WINS) & whole)


def _hashes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of the window ending at each position."""
    words = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[ends - WINDOW + 1].view(np.uint64)
    mixed = np.full(len(ends), _MIX[3])
    for column in words.T:
        mixed = (mixed ^ column) * _MIX[0]
        mixed ^= mixed >> np.uint64(29)
    mixed *= _MIX[1]
    return mixed ^ (mixed >> np.uint64(32))


def _small_windows(text: bytes) -> np.ndarray:
    """Distinct 64-bit hashes of all 8-byte windows (a shorter text is padded)."""
    data = np.frombuffer(text.ljust(8, b"\0"), np.uint8)
    mixed = np.unique(np.lib.stride_tricks.sliding_window_view(data, 8).copy().view(np.uint64)) * _MIX[0]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX[1]
    return mixed ^ (mixed >> np.uint64(32))


def digests(texts: list[str], ranks: np.ndarray) -> list[bytes]:
    """Fingerprint of each text: its filters one after the other, ``FILTER_BITS`` bits each."""
    data, starts, sizes = _joined(texts)
    ends = _selected(data, starts, sizes, ranks) if len(data) >= WINDOW else np.zeros(0, np.int64)
    owner = np.searchsorted(starts + sizes, ends, side="right")
    hashed = _hashes(data, ends) if len(ends) else np.zeros(0, np.uint64)
    # Short texts, and texts in which no window stands out, use every window of a few bytes instead.
    usual = sizes[owner] >= SHORT_TEXT
    owner, hashed = owner[usual], hashed[usual]
    for i in np.setdiff1d(np.flatnonzero(sizes > 0), owner):
        own = _small_windows(texts[i].encode())
        owner, hashed = np.append(owner, np.full(len(own), i)), np.append(hashed, own)
    # Repeated features count once, at their first place.
    order = np.lexsort((np.arange(len(owner)), hashed, owner))
    again = np.zeros(len(order), bool)
    again[1:] = (owner[order][1:] == owner[order][:-1]) & (hashed[order][1:] == hashed[order][:-1])
    first = np.sort(order[~again])
    first = first[np.argsort(owner[first], kind="stable")]
    owner, hashed = owner[first], hashed[first]
    per_text = np.bincount(owner, minlength=len(texts))
    ordinal = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    filters = -(-per_text // PER_FILTER)
    first_filter = np.cumsum(filters) - filters
    bits = np.zeros(int(filters.sum()) * FILTER_BITS, bool)
    base = (first_filter[owner] + ordinal // PER_FILTER) * FILTER_BITS
    for k in range(_HASHES):
        bits[base + ((hashed >> np.uint64(11 * k)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
    packed = np.packbits(bits).tobytes()
    size = FILTER_BITS // 8
    return [packed[a * size:(a + n) * size] for a, n in zip(first_filter.tolist(), filters.tolist())]


def likeness(one: bytes, other: bytes) -> float:
    """Bit overlap of two fingerprints beyond chance, 0 to 1; equal fingerprints have 1, an empty and another 0.

    Each filter of the shorter chain is held against its best match in the
    other chain; the mean is weighted by the filters' bits.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    short, long = sorted((np.frombuffer(x, np.uint64).reshape(-1, FILTER_BITS // 64) for x in (one, other)), key=len)
    set_short, set_long = (np.bitwise_count(x).sum(axis=1, dtype=np.int64) for x in (short, long))
    total = 0.0
    for own, n in zip(short, set_short):
        common = np.bitwise_count(long & own).sum(axis=1, dtype=np.int64)
        chance = n * set_long / FILTER_BITS
        most = np.minimum(n, set_long)
        total += n * max(0.0, float(((common - chance) / np.maximum(most - chance, 1e-9)).max()))
    return min(1.0, total / int(set_short.sum()))


def fingerprint(docs: DataFrame, ranks: np.ndarray, text_col: str = "text", digest_col: str = "fingerprint",
                keep: list[str] | None = None) -> DataFrame:
    """Add ``digest_col``, the fingerprint (binary) of each whole text; null and empty texts have an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    return add_text_columns(docs, f"{digest_col} binary", lambda: lambda texts: [digests(texts, shared.value)],
                            text_col, keep)


@F.pandas_udf(DoubleType())
def _likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    return pd.Series([likeness(a or b"", b or b"") for a, b in zip(one, other)], dtype="float64")


def compare(one: Column | str, other: Column | str) -> Column:
    """Likeness of two fingerprint columns; a null fingerprint counts as empty."""
    return _likeness(one, other)
