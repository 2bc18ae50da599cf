"""SimHash near-duplicates by meet-in-the-middle ball hashing.

A text's fingerprint is the bitwise majority of the hashes of its word
shingles. Two fingerprints within ``max_distance`` bits share a variant that
lies within half that distance of both. So every distinct fingerprint emits
all variants within the half radius, the variants are shuffled, and
fingerprints that meet at a variant are deduplicated and verified.

A variant travels as its leading bits: each fingerprint is sent once to every
bucket of leading bits that one of its variants falls into, and the rest of
the variant is spelled out there. The number of leading bits follows the
number of fingerprints, so a bucket holds about as many at every scale. A
bucket that is still large, because many fingerprints lie close together, is
worked off in parts by its next bits, so memory stays bounded.

Each bucket returns a spanning forest of its matches instead of all pairs;
that keeps every connection. Components of the whole follow from those links.
"""

from __future__ import annotations

import functools
import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.llm.texts import add_text_columns
from marketgraph.operators.components import component_pointers, undirected_pairs
from marketgraph.session import scratch_dir

BITS = 64
SEED = 42
PER_BUCKET = 256
MAX_VARIANTS = 2_000_000


def simhash(text: str, shingle: int) -> int:
    """Fingerprint of one text: bit ``i`` is set if over half of its shingles' hashes have it.

    A-Z are lower-cased; words are separated by ASCII white space; a text
    with fewer words than ``shingle`` is one shingle, one without words has 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = list(itertools.accumulate([len(w) + 1 for w in words]))
    starts = [0, *ends[:len(words) - shingle]]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b - 1], SEED) for a, b in zip(starts, ends[shingle - 1:])]),
                           np.uint8).reshape(-1, BITS // 8)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 100_000):
        ones += np.unpackbits(hashes[i:i + 100_000], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def add_fingerprint(docs: DataFrame, shingle: int, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``simhash`` (the 64 bits as a signed long) of each whole text; null texts count as empty."""
    def compute(texts):
        return [np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64)]

    return add_text_columns(docs, "simhash long", lambda: compute, text_col, keep)


@functools.cache
def _masks(bits: int, flips: int) -> tuple[int, ...]:
    """All numbers of ``bits`` bits with ``flips`` or fewer ones."""
    return tuple(sum(1 << b for b in chosen) for n in range(flips + 1) for chosen in itertools.combinations(range(bits), n))


def _ball(free: int, flips: int) -> int:
    return sum(math.comb(free, n) for n in range(min(free, flips) + 1))


def _meetings(prints: np.ndarray, flips: np.ndarray, free: int):
    """Pairs of positions in ``prints`` that share a variant in this bucket, as arrays of two columns.

    ``flips`` is how many of the ``free`` low bits each may still change.
    """
    total = sum(int((flips == f).sum()) * _ball(free, f) for f in range(int(flips.max()) + 1))
    if total > MAX_VARIANTS and free:
        bit = prints >> np.uint64(free - 1) & np.uint64(1)
        for side in (0, 1):
            left = flips - (bit != side)
            own = np.flatnonzero(left >= 0)
            if len(own) > 1:
                for pairs in _meetings(prints[own], left[own], free - 1):
                    yield own[pairs]
        return
    low = prints & np.uint64((1 << free) - 1)
    variants, owners = [], []
    for f in range(int(flips.max()) + 1):
        own = np.flatnonzero(flips == f)
        masks = np.array(_masks(free, f), np.uint64)
        variants.append((low[own, None] ^ masks).ravel())
        owners.append(np.repeat(own, len(masks)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant)
    variant, owner = variant[order], owner[order]
    met = np.flatnonzero(variant[1:] == variant[:-1])
    if len(met):
        pairs = np.sort(np.column_stack([owner[met], owner[met + 1]]), axis=1)
        yield np.unique(pairs, axis=0)


def _forest(count: int, pairs: np.ndarray) -> np.ndarray:
    """Smallest position connected to each position."""
    root = np.arange(count)
    while True:
        low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        new = root.copy()
        np.minimum.at(new, root[pairs[:, 0]], low)
        np.minimum.at(new, root[pairs[:, 1]], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def near_links(prints: DataFrame, max_distance: int, count: int | None = None) -> DataFrame:
    """Links ``(src, dst)`` that connect all ids whose fingerprints differ in ``max_distance`` bits or fewer.

    ``prints`` has one row per distinct fingerprint: ``simhash`` and ``id``.
    The links join the same ids as all pairs within the distance would.
    """
    half = max_distance // 2 + max_distance % 2
    count = prints.count() if count is None else count
    leading = min(24, max(4, math.ceil(math.log2(max(count, 1) / PER_BUCKET + 1))))
    masks = F.array(*[F.lit(m) for m in _masks(leading, half)])
    mask = F.explode(masks)
    sent = prints.select("id", "simhash", mask.alias("mask")).select(
        F.shiftrightunsigned("simhash", BITS - leading).bitwiseXOR(F.col("mask")).alias("bucket"),
        (F.lit(half) - F.bit_count("mask")).cast("int").alias("flips"), "simhash", "id")
    id_type = prints.schema["id"].dataType.simpleString()

    def match(table: pa.Table) -> pa.Table:
        own = table["simhash"].to_numpy().view(np.uint64)
        flips = table["flips"].to_numpy()
        root = np.arange(len(own))
        for pairs in _meetings(own, flips, BITS - leading):
            distance = np.bitwise_count(own[pairs[:, 0]] ^ own[pairs[:, 1]])
            pairs = pairs[distance <= max_distance]
            root = _forest(len(own), np.vstack([pairs, np.column_stack([np.arange(len(own)), root])]))
        linked = np.flatnonzero(root != np.arange(len(own)))
        return pa.table({"src": table["id"].take(linked), "dst": table["id"].take(root[linked])})

    return sent.groupBy("bucket").applyInArrow(match, f"src {id_type}, dst {id_type}")


def near_duplicates(docs: DataFrame, shingle: int, max_distance: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id_col, simhash, component_id``: the smallest id reachable over fingerprints within ``max_distance`` bits.

    Texts with equal fingerprints are linked, the fingerprint 0 of empty
    texts included. Rows without an id keep their fingerprint and get a null
    component. Repeated rows are returned as often as they occur.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "simhash")
    add_fingerprint(docs, shingle, text_col, keep=[id_col]).write.parquet(f"{folder}/prints")
    prints = spark.read.parquet(f"{folder}/prints")
    prints.where(F.col(id_col).isNotNull()).groupBy("simhash").agg(F.min(id_col).alias("id")).write.parquet(
        f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    near_links(distinct, max_distance).write.parquet(f"{folder}/links")
    pointers = component_pointers(undirected_pairs(spark.read.parquet(f"{folder}/links")))
    distinct.join(pointers.withColumnRenamed("u", "id"), "id", "left").select(
        "simhash", F.coalesce("v", "id").alias("component_id")).write.parquet(f"{folder}/labels")
    labels = spark.read.parquet(f"{folder}/labels")
    return prints.join(labels, "simhash", "left").select(
        id_col, "simhash", F.when(F.col(id_col).isNotNull(), F.col("component_id")).alias("component_id"))


def representatives(docs: DataFrame, shingle: int, max_distance: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The row with the smallest id of each near-duplicate group; of rows with one id, one stays.

    Rows without an id belong to no group and stay.
    """
    found = near_duplicates(docs, shingle, max_distance, id_col, text_col)
    chosen = found.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    kept = docs.join(chosen, id_col, "left_semi").dropDuplicates([id_col])
    return kept.unionByName(docs.where(F.col(id_col).isNull()))
