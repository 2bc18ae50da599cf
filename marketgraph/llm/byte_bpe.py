"""Byte-level BPE encoding and decoding with segment trees over the pair ranks.

A pre-token starts as its bytes. A segment tree over its adjacent pairs holds
each pair's merge rank, so the root names the leftmost pair of lowest rank;
after a merge only the pairs beside it change, and their leaves are updated
along one path each, until the root shows no mergeable pair. The trees of all
new pre-tokens of a batch are rows of one array and are advanced together.
Frequent pre-tokens are remembered per worker, in a cache of fixed size.

The vocabulary is a ``tokenizers`` JSON file of byte-level BPE; ids and decoded
texts equal that library's, added tokens in a text included.
"""

from __future__ import annotations

import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from marketgraph.llm.texts import add_text_columns

# The vocabulary's published split pattern.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters whose class may depend on the Unicode version; texts with any are split by the library itself.
UNSETTLED = regex.compile(r"[^\x00-՗‐-⁰₠-₿　-ヿ一-龥]")
MAX_CACHED = 450_000
MAX_CACHED_BYTES = 64
# Tree leaves worked on at a time; their arrays fit a core's cache.
GROUP_CELLS = 1 << 15
_FREE = np.iinfo(np.int64).max


def _byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies use for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """One vocabulary: merges for encoding, bytes of each id for decoding."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        as_byte = _byte_symbols()
        self.library = Tokenizer.from_str(definition)
        self.bytes_of = {i: bytes(as_byte[c] for c in token) for token, i in vocab.items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: content.encode() for content, i in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_split = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.added else None
        self.first = np.zeros(256, np.int64)
        for char, byte in as_byte.items():
            self.first[byte] = vocab[char]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.rank_order = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank_order]
        self.cache: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, -1 where they do not merge (an id of -1 never does)."""
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.rank_order[at], -1)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word. Words should be of similar length: the longest sets the width of all trees."""
        lengths = np.array([len(w) for w in words])
        # Positions 1..length hold symbols; the places around them stay free, so ends need no special case.
        width = 1 << int(lengths.max() + 1).bit_length()
        count = len(words)
        ids = np.full((count, width), -1, np.int64)
        used = (np.arange(width) >= 1) & (np.arange(width) <= lengths[:, None])
        ids[used] = self.first[np.frombuffer(b"".join(words), np.uint8)]
        after = np.tile(np.arange(1, width + 1), (count, 1))
        before = np.tile(np.arange(-1, width - 1), (count, 1))
        after[:, -1] = before[:, 0] = 0
        tree = np.full((count, 2 * width), _FREE)
        ranks = self._ranks(ids, np.roll(ids, -1, axis=1))
        tree[:, width:] = np.where(ranks >= 0, ranks * width + np.arange(width), _FREE)
        for level in range(width.bit_length() - 2, -1, -1):
            a = 1 << level
            tree[:, a:2 * a] = np.minimum(tree[:, 2 * a:4 * a:2], tree[:, 2 * a + 1:4 * a:2])
        row = np.arange(count)
        while True:
            root = tree[row, 1]
            row = row[root != _FREE]
            if not len(row):
                break
            rank, at = np.divmod(root[root != _FREE], width)
            gone = after[row, at]
            following, previous = after[row, gone], before[row, at]
            ids[row, at], ids[row, gone] = self.merged[rank], -1
            after[row, at], before[row, following] = following, at
            rows, leaves = np.concatenate([row, row]), np.concatenate([previous, at])
            ranks = self._ranks(ids[rows, leaves], ids[rows, after[rows, leaves]])
            tree[row, gone + width] = _FREE
            tree[rows, leaves + width] = np.where(ranks >= 0, ranks * width + leaves, _FREE)
            rows, nodes = np.concatenate([rows, row]), np.concatenate([leaves, gone]) + width
            while nodes[0] > 1:
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        left = ids >= 0
        packed = ids[left].astype("<u4").tobytes()
        ends = (4 * np.cumsum(left.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, tokens: set[str]) -> dict[str, bytes]:
        """Packed ids of new pre-tokens, merged in groups of similar length and bounded size."""
        known: dict[str, bytes] = {}
        by_width: dict[int, list[str]] = {}
        for token in tokens:
            by_width.setdefault((len(token.encode()) + 1).bit_length(), []).append(token)
        for bits, same in by_width.items():
            step = max(1, GROUP_CELLS >> bits)
            for i in range(0, len(same), step):
                group = same[i:i + step]
                known.update(zip(group, self.merge([t.encode() for t in group])))
        return known

    def split(self, text: str) -> list[str]:
        """Pre-tokens of a text without added tokens."""
        if UNSETTLED.search(text):
            return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]
        return SPLIT.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, packed as little-endian unsigned 32-bit integers."""
        split = []
        for text in texts:
            if self.added_split and self.added_split.search(text):
                parts = self.added_split.split(text)
                split.append([t for i, part in enumerate(parts) for t in ([part] if i % 2 else self.split(part))])
            else:
                split.append(self.split(text))
        fresh = set().union(*split).difference(self.cache)
        fixed = {t: self.added[t].to_bytes(4, "little") for t in fresh & self.added.keys()}
        known = self._learn(fresh - self.added.keys()) | fixed
        if len(self.cache) + len(known) > MAX_CACHED:
            needed = set().union(*split).intersection(self.cache)
            known |= {t: self.cache[t] for t in needed}
            self.cache = {}
        own = self.cache
        own.update(known)
        packed = [b"".join(map(own.__getitem__, tokens)) for tokens in split]
        for token in [t for t in known if len(t) > MAX_CACHED_BYTES]:
            del own[token]
        return packed

    def decode(self, packed: bytes) -> str:
        """Text of packed ids; bytes that are no UTF-8 become replacement characters."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


_LOADED: dict[str, ByteBpe] = {}


def _vocabulary(definition: str) -> ByteBpe:
    """The parsed vocabulary, kept per worker process."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteBpe(definition)
    return _LOADED[key]


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids",
           keep: list[str] | None = None) -> DataFrame:
    """Add ``ids_col``: the text's ids as packed little-endian unsigned 32-bit integers (binary).

    Null and empty texts have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def start():
        vocabulary = _vocabulary(shared.value)
        return lambda texts: [pa.array(vocabulary.encode(texts), pa.binary())]

    return add_text_columns(docs, f"{ids_col} binary", start, text_col, keep)


def decode(encoded: DataFrame, tokenizer_file: str, ids_col: str = "token_ids", text_col: str = "decoded",
           keep: list[str] | None = None) -> DataFrame:
    """Add ``text_col``: the text that the packed ids of ``ids_col`` spell; no ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def start():
        vocabulary = _vocabulary(shared.value)
        return lambda values: [[vocabulary.decode(v) for v in values]]

    return add_text_columns(encoded, f"{text_col} string", start, ids_col, keep)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "token_ids",
                      decoded_col: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """Add ``ids_col`` as :func:`encode` does and ``decoded_col``, the text that these ids spell.

    Both in one pass: a task needs one worker and one vocabulary, and the texts travel once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def start():
        vocabulary = _vocabulary(shared.value)

        def compute(texts):
            packed = vocabulary.encode(texts)
            return [pa.array(packed, pa.binary()), [vocabulary.decode(ids) for ids in packed]]
        return compute

    return add_text_columns(docs, f"{ids_col} binary, {decoded_col} string", start, text_col, keep)
