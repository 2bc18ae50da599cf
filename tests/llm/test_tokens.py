"""Token ids against the tokenizers library, and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.fs
import pytest
from tokenizers import Tokenizer

from marketgraph.llm import byte_bpe, id_planes

# Odd texts made up for the tests: nulls, control tokens, long runs, rare characters.
TEXTS = [None, "", "a", "I'll  go\n\n x", "<|endoftext|>a <|endoftext|>", " \t ", "é" * 50 + "aaaa" * 300,
         "漢字かな 한국어 1²³", "🙂" * 20, "x" * 3000, " \x1c\x85\xa0 a", "don't, 'S. a.b, a.. ..a, ,,", "İstanbul, ΟΔΟΣ.", "a"]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_the_library(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    file = _file("byte_bpe_50k.json")
    rows = byte_bpe.decode(byte_bpe.encode(docs, file), file).collect()
    library = Tokenizer.from_file(file)
    assert len(rows) == len(TEXTS)
    assert sorted(byte_bpe.encode_and_decode(docs, file).collect(), key=lambda r: r["doc_id"]) == sorted(
        rows, key=lambda r: r["doc_id"])
    for row in rows:
        ids = library.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_id_planes_keep_order_and_ids(spark, workdir):
    docs = spark.createDataFrame([(i * 7 % 101, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    file = _file("word_bpe_49k.json")
    manifest = id_planes.write_ids(docs, workdir, file, end_id=2)
    rows = {r["doc_id"]: r for r in id_planes.read_ids(manifest, "bigint").collect()}
    library, start = Tokenizer.from_file(file), 0
    for key, text in sorted((i * 7 % 101, t) for i, t in enumerate(TEXTS)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (rows[key]["start"], np.frombuffer(rows[key]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_remembered_words_have_the_ids_of_whole_texts(monkeypatch):
    monkeypatch.setattr(id_planes, "MAX_CACHED_WORDS", 40)
    monkeypatch.setattr(id_planes, "TOGETHER", 7)
    rng = np.random.default_rng(4)
    letters = list("abcdefgXYZéßİΣñ日本1.,'-|<>\u0301")
    file = _file("word_bpe_49k.json")
    with open(file, encoding="utf-8") as source:
        words = id_planes._Words(source.read())
    library = Tokenizer.from_file(file)
    for _ in range(40):
        texts = [" ".join("".join(rng.choice(letters, rng.integers(0, 9))) for _ in range(30)) for _ in range(3)]
        texts += ["<|ENDOFTEXT|> <|endoftext|>. x", "Abc. " + "long" * 30 + ". " + "long" * 30]
        for text, ids in zip(texts, words.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(words.known) <= 41


def test_id_planes_of_no_documents(spark, workdir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert id_planes.read_ids(id_planes.write_ids(docs, workdir, _file("word_bpe_49k.json"), 2), "bigint").count() == 0


def test_plane_file_across_blocks_and_cut_short(workdir, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(id_planes, "BLOCK", 10)
    fs, path = pyarrow.fs.FileSystem.from_uri(f"{workdir}/one.planes")
    writer = id_planes.PlaneWriter(fs.open_output_stream(path), pa.int64())
    docs = {i: np.arange(i * 5, dtype="<u4").tobytes() for i in range(9)}
    for key, ids in docs.items():
        writer.add(key, ids)
    writer.close()
    assert dict(id_planes.read_documents(fs.open_input_file(path))) == docs
    with open(path, "rb") as whole, open(f"{path}.cut", "wb") as cut:
        cut.write(whole.read()[:-5])
    with pytest.raises(ValueError):
        next(id_planes.read_documents(fs.open_input_file(f"{path}.cut")))
