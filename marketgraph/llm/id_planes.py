"""Token ids as binary files of compressed byte planes.

A file holds the ids of consecutive documents, in blocks of ``BLOCK`` ids. A
block's 32-bit ids are transposed into four planes (all lowest bytes, then all
second bytes, ...), and each plane is compressed with zstandard: the high
planes are almost constant and vanish. A chunk index at the end of the file
has the place of every block and every document's id and length, so a reader
can seek to any document::

    "IDPLANES" | planes of block 0 | planes of block 1 | ...
    | index (Arrow stream of blocks, Arrow stream of documents) | sizes of both streams | "IDPLANES"

Documents are dealt to files by ranges of their id, and each task writes one
file in order. A repeated task writes a file of another name; the manifest,
which Spark commits, names the files that count.
"""

from __future__ import annotations

import itertools
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from marketgraph.llm.texts import pieces

MAGIC = b"IDPLANES"
BLOCK = 1 << 17
PLANES = 4
MAX_CACHED_WORDS = 700_000
MAX_CACHED_LETTERS = 48
# Words that the tokenizer gets at once, and how a vocabulary marks a word's last token.
TOGETHER = 4096
WORD_END = "</w>"
_MANIFEST = "part long, file string, n_ids long"


def file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path within it for a local path or a URI as Spark writes it."""
    plain = re.sub(r"^file:/+", "/", path)
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", plain))


class PlaneWriter:
    """Writes one file: documents in the order given."""

    def __init__(self, sink, key_type: pa.DataType, level: int = 3):
        self.sink, self.key_type = sink, key_type
        self.pack = zstandard.ZstdCompressor(level=level)
        self.buffer, self.at, self.total = bytearray(), len(MAGIC), 0
        self.blocks, self.keys, self.lengths = [], [], []
        sink.write(MAGIC)

    def add(self, key, packed_ids: bytes) -> None:
        """One document's ids as little-endian unsigned 32-bit integers."""
        self.keys.append(key)
        self.lengths.append(len(packed_ids) // 4)
        self.total += len(packed_ids) // 4
        self.buffer += packed_ids
        start = 0
        while len(self.buffer) - start >= 4 * BLOCK:
            self._block(self.buffer[start:start + 4 * BLOCK])
            start += 4 * BLOCK
        del self.buffer[:start]

    def _block(self, data: bytes) -> None:
        planes = np.frombuffer(data, np.uint8).reshape(-1, PLANES).T
        packed = [self.pack.compress(plane.tobytes()) for plane in planes]
        self.blocks.append((self.at, len(data) // 4, [len(p) for p in packed]))
        self.at += sum(map(len, packed))
        self.sink.write(b"".join(packed))

    def close(self) -> None:
        """Write the rest and the index."""
        if self.buffer:
            self._block(bytes(self.buffer))
        at, ids, planes = zip(*self.blocks) if self.blocks else ((), (), ())
        streams = []
        for table in (pa.table({"at": pa.array(at, pa.int64()), "n_ids": pa.array(ids, pa.int64()),
                                "planes": pa.array(planes, pa.list_(pa.int64()))}),
                      pa.table({"key": pa.array(self.keys, self.key_type), "n_ids": pa.array(self.lengths, pa.int64())})):
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, table.schema) as stream:
                stream.write_table(table)
            streams.append(out.getvalue().to_pybytes())
        self.sink.write(b"".join(streams) + struct.pack("<QQ", *map(len, streams)) + MAGIC)
        self.sink.close()


def read_documents(source: pa.NativeFile) -> Iterator[tuple[object, bytes]]:
    """Key and packed ids of each document of a file, in order, a block in memory at a time."""
    size, tail = source.size(), 16 + len(MAGIC)
    source.seek(size - tail)
    end = source.read(tail)
    if end[16:] != MAGIC:
        raise ValueError("not a complete id-plane file")
    n_blocks, n_docs = struct.unpack("<QQ", end[:16])
    source.seek(size - tail - n_blocks - n_docs)
    blocks = pa.ipc.open_stream(source.read(n_blocks)).read_all().to_pylist()
    docs = pa.ipc.open_stream(source.read(n_docs)).read_all()
    unpack = zstandard.ZstdDecompressor()
    buffer, used, following = bytearray(), 0, iter(blocks)
    for key, n_ids in zip(docs["key"].to_pylist(), docs["n_ids"].to_pylist()):
        while len(buffer) - used < 4 * n_ids:
            del buffer[:used]
            used = 0
            block = next(following)
            source.seek(block["at"])
            planes = np.empty((PLANES, block["n_ids"]), np.uint8)
            for row, n in zip(planes, block["planes"]):
                row[:] = np.frombuffer(unpack.decompress(source.read(n)), np.uint8)
            buffer += planes.T.tobytes()
        yield key, bytes(buffer[used:used + 4 * n_ids])
        used += 4 * n_ids


class _Words:
    """Packed ids of words, from the tokenizer library; remembered per worker within bounds.

    The tokenizer drops white space and never joins across it, so a text's ids
    are those of its words in order. A Latin word with a full stop or comma
    after it is the word and the mark.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[str, bytes] = {"": b""}
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _packed(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode_plain(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word; words of letters go through the tokenizer together and are cut where a word ends."""
        ids = self._packed(" ".join(words))
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) == len(words):
            yield from (part.tobytes() for part in np.split(ids, ends[:-1]))
        else:
            yield from (self._packed(word).tobytes() for word in words)

    def _learn(self, words: set[str]) -> None:
        parts = {}
        for word in words:
            stem, mark = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
            if not stem.isalpha() or max(stem) >= "ɐ" or "İ" in stem:  # its lower case ends in a mark of its own
                stem, mark = word, ""
            parts[word] = stem.lower() if stem.isascii() and stem.isalpha() else stem, mark
        new = {part for both in parts.values() for part in both}.difference(self.known)
        plain = [part for part in new if part.isalpha()]
        for start in range(0, len(plain), TOGETHER):
            some = plain[start:start + TOGETHER]
            self.known.update(zip(some, self._encode_plain(some)))
        self.known.update((part, self._packed(part).tobytes()) for part in new.difference(plain))
        self.known.update((word, self.known[stem] + self.known[mark]) for word, (stem, mark) in parts.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        fresh = set().union(*split).difference(self.known)
        self._learn(fresh)
        packed = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in [word for word in fresh if len(word) > MAX_CACHED_LETTERS]:
            self.known.pop(word, None)
            self.known.pop(word.lower(), None)
            self.known.pop(word[:-1].lower(), None)
        if (surplus := len(self.known) - MAX_CACHED_WORDS // 2) > MAX_CACHED_WORDS // 2:
            # The oldest words go; those still in use come back.
            self.known = {"": b""} | dict(itertools.islice(self.known.items(), surplus, None))
        return packed


_LOADED: dict[int, _Words] = {}


def _words(definition: str) -> _Words:
    key = zlib.crc32(definition.encode())
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = _Words(definition)
    return _LOADED[key]


def write_ids(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Tokenize every text, append ``end_id``, and write all ids to ``folder`` in ascending ``id_col`` order.

    Returns the manifest: ``part`` (files in this order hold the documents in
    order), ``file``, ``n_ids``. Null texts are empty, a null id comes first,
    and rows that share an id are ordered by a hash of their text. ``tokenizer_file`` is a
    ``tokenizers`` JSON file whose pre-tokenizer drops white space.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as source:
        shared = spark.sparkContext.broadcast(source.read())
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(id_col).alias("id"))
    end = end_id.to_bytes(4, "little")
    store, base = file_system(folder)
    store.create_dir(f"{base}/ids")
    schema = StructType.fromDDL(_MANIFEST)

    def run(batches):
        words, writer, path = _words(shared.value), None, f"{folder}/ids/{uuid.uuid4().hex}.planes"
        for batch in batches:
            for piece in pieces(batch, 0):
                if writer is None:
                    fs, own = file_system(path)
                    writer = PlaneWriter(fs.open_output_stream(own), piece.schema.field(1).type)
                for ids, key in zip(words.encode(piece.column(0).to_pylist()), piece.column(1).to_pylist()):
                    writer.add(key, ids + end)
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([v]) for v in (TaskContext.get().partitionId(), path, writer.total)],
                schema=to_arrow_schema(schema))

    # Range keys are sampled on the driver, so they hold a hash of the text, not the text.
    order = ["id", F.xxhash64("text"), "text"]
    rows.repartitionByRange(*order[:2]).sortWithinPartitions(*order).mapInArrow(run, schema).write.parquet(
        f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_ids(manifest: DataFrame, id_type: str, id_col: str = "doc_id") -> DataFrame:
    """Per document, from the files: ``id_col, start`` (ids of all documents before it), ``n_tokens, ids`` (packed).

    Files are read in parallel, one task each.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("first", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).select("file", "first")
    schema = StructType.fromDDL(f"`{id_col}` {id_type}, start long, n_tokens long, ids binary")

    def run(batches):
        arrow = to_arrow_schema(schema)

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow.types)], schema=arrow)

        for batch in batches:
            for file, start in zip(*(c.to_pylist() for c in batch.columns)):
                rows, size = [], 0
                fs, path = file_system(file)
                with fs.open_input_file(path) as source:
                    for key, ids in read_documents(source):
                        rows.append((key, start, len(ids) // 4, ids))
                        start, size = start + len(ids) // 4, size + len(ids)
                        if size > 8_000_000:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return files.repartition(max(1, manifest.count())).mapInArrow(run, schema)
