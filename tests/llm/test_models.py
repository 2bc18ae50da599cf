"""Learned scores on small labelled texts made up for the tests: held-out accuracy and odd rows."""

from __future__ import annotations

import gc
import random

import numpy as np

from marketgraph.llm import quality_model, toxicity

DOCS = "doc_id long, text string, score string"


def _texts(seed: int, n: int, spoil) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    out = []
    for i in range(n):
        own = [rng.choice(words) for _ in range(rng.randint(20, 60))]
        out.append((spoil(rng, own), 1) if i % 3 == 0 else (" ".join(own), 0))
    return out


def test_quality_model_separates_held_out_texts(spark):
    data = _texts(1, 300, lambda rng, words: " ".join(w + rng.choice(["&&&", "###"]) for w in words))
    rows = [(i, text, "old") for i, (text, _) in enumerate(data)] + [(900, None, "old"), (901, "", None), (901, "", None)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, 1 - y) for i, (_, y) in enumerate(data[:200])] + [(None, 1), (5000, None)],
                                   "doc_id long, quality int")
    model = quality_model.train(docs, labels, "quality")
    found = {r["doc_id"]: r["score"] for r in quality_model.score_quality(docs, model).collect()}
    assert all((found[i] >= 0.5) == (data[i][1] == 0) for i in range(200, 300))
    assert found[900] == found[901] and 0 <= found[900] <= 1


def test_quality_features_read_long_words_to_their_end():
    long = "ab" * 200
    shapes = [quality_model.features([text])[0][0, 1] for text in (long, f"{long}#", f"{long}#A")]
    assert len(set(shapes)) == 3
    assert long not in quality_model._HASHES


def test_quality_features_match_a_plain_version():
    text = "One two two THREE4 x&& one"
    words = text.split()
    slots, starts, counts = quality_model.features(["", text])
    assert counts.tolist() == [0, 6] and starts.tolist() == [0, 0]
    for column in (0, 2):  # words, and pairs of neighbours
        plain = words if column == 0 else list(zip(words, [*words[1:], None]))
        same = [[a == b for b in plain] for a in plain]
        assert (slots[:, column][:, None] == slots[:, column]).tolist() == same
    repeats = slots[:, 4] == slots[1, 4]
    assert repeats.tolist() == [False, True, False, False, False, False]


def test_quality_model_without_labels_or_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    model = quality_model.train(docs, spark.createDataFrame([], "doc_id long, quality int"), "quality")
    assert quality_model.scores(model, ["any text"]).tolist() == [0.5]
    assert quality_model.score_quality(docs, model).count() == 0


def _insulted(rng, words):
    # Insults made up for the test.
    return " ".join([*words[:10], rng.choice(["grobnik", "schlumpf", "vexwort"]), *words[10:]])


def test_toxicity_model_finds_gapped_insults(spark):
    data = _texts(2, 400, _insulted)
    docs = spark.createDataFrame([(i, text, None) for i, (text, _) in enumerate(data)] + [(900, None, None)], DOCS)
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(data[:300])], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert sum((found[i]["score"] >= 0.5) == bool(data[i][1]) for i in range(300, 400)) >= 98
    assert found[900]["score"] < 0.5 and found[900]["witness"] is None
    gapped = ["you g r o b n i k", "you gr.ob-nik", "a schl_umpf", "GROBNIK", "you schlu mpf", "vexw0rt"]
    assert all(score >= 0.5 for score in model.judge(gapped)[0])


def test_toxicity_finds_insults_of_two_words_and_of_three_letters():
    def insulted(rng, words):
        # Insults made up for the test.
        return " ".join([*words[:10], rng.choice(["kuh kopf", "zwx"]), *words[10:]])

    data = _texts(4, 600, insulted)
    model = toxicity.fit([text for text, _ in data[:450]], [y for _, y in data[:450]])
    scores = model.judge([text for text, _ in data[450:]])[0]
    assert sum((score >= 0.5) == bool(y) for score, (_, y) in zip(scores, data[450:])) >= 145


def test_toxicity_reads_long_runs_to_their_end():
    data = _texts(2, 400, _insulted)
    model = toxicity.fit([text for text, _ in data], [y for _, y in data])
    clean = "_".join(text.replace(" ", "_") for text, y in data[:60] if not y)
    assert len(clean) > 5_000
    # Insults made up for the test, in front of, within and after a long run without white space.
    runs = [f"schlumpf_{clean}", f"{clean}_gr.ob-nik_{clean}", f"{clean}schlumpf", f"{clean[:20]}grobnik"]
    assert [score >= 0.5 for score in model.judge([*runs, clean])[0]] == [True] * 4 + [False]


def test_toxicity_without_toxic_texts_gives_the_base_rate():
    model = toxicity.fit(["some words", ""], [0, 0])
    scores, sentences = model.judge(["x", ""])
    assert sentences == ["x", None]
    assert scores[0] == scores[1] < 0.5


def test_toxicity_frees_the_memory_of_each_text_at_once():
    model = toxicity.ToxicityModel(np.zeros(1 << toxicity.BITS, np.float32), 0.0, np.ones(2), np.zeros(2))
    gc.collect()
    gc.disable()
    try:
        model.judge(["a few words"] * 20)
        assert gc.collect() == 0
    finally:
        gc.enable()
