"""Removal of repeated passages against a comparison of all windows."""

from __future__ import annotations

import random

from marketgraph.llm.repeated_passages import remove_repeats


def _slow(rows, window):
    """Words left of each row, by comparing every window with those of all smaller ids."""
    words = [(own, (text or "").split()) for own, text in rows]
    first = {}
    for own, text in sorted((w for w in words if w[0] is not None), key=lambda w: w[0]):
        for i in range(len(text) - window + 1):
            first.setdefault(tuple(text[i:i + window]), own)
    left = []
    for own, text in words:
        gone = set()
        for i in range(len(text) - window + 1):
            if own is not None and first[tuple(text[i:i + window])] < own:
                gone.update(range(i, i + window))
        left.append((own, len(text), len(gone), " ".join(w for i, w in enumerate(text) if i not in gone)))
    return sorted(left, key=str)


def _found(df):
    return sorted(((r["doc_id"], r["n_words"], sum(s["end"] - s["start"] for s in r["removed"]), r["kept_text"])
                   for r in df.collect()), key=str)


def test_equals_a_comparison_of_all_windows(spark):
    rng = random.Random(5)
    # Made-up texts over few words, so that passages overlap, repeat within a text and differ in single words.
    words = ["a", "b", "é", "wörd", "x1", "日本", "The", "the"]
    passage = [rng.choice(words) for _ in range(60)]
    rows = []
    for number in range(60):
        text = [rng.choice(words) for _ in range(rng.randrange(0, 40))]
        start = rng.randrange(0, 40)
        text += passage[start:start + rng.randrange(5, 60)] + [rng.choice(words) for _ in range(rng.randrange(0, 20))]
        rows.append((number * 7 % 61, " ".join(text)))
    rows += [(100, " \t".join(passage)), (101, "\n".join(passage)), (101, " ".join(passage)), (102, ""), (103, None),
             (None, " ".join(passage)), (-5, " ".join(passage[:30])), (104, "a " * 3000), (105, "a " * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert _found(remove_repeats(docs, window=12, phrase=3, shard_bytes=2_000)) == _slow(rows, 12)
    assert _found(remove_repeats(docs, window=12, phrase=3)) == _slow(rows, 12)


def test_window_length_decides(spark):
    shared = " ".join(f"w{i}" for i in range(50))
    rows = [(1, f"start {shared}"), (2, f"{shared} end"), (3, shared.rsplit(" ", 1)[0])]
    left = {r["doc_id"]: r["kept_text"] for r in remove_repeats(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert left == {1: rows[0][1], 2: "end", 3: rows[2][1]}


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(empty).collect() == []
    clash = spark.createDataFrame([(1, "one two", 7, 8)], "doc_id long, text string, shard int, id int")
    assert [tuple(r) for r in remove_repeats(clash).collect()] == [(1, 2, [], "one two")]
