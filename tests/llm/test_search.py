"""Ranked search against scores worked out item by item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from marketgraph.llm import lexical_search
from marketgraph.llm.lexical_search import rank_documents


def _slow(docs, items, top):
    def terms(text):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    counts = [(own, Counter(terms(text))) for own, text in docs]
    filled = sum(1 for _, c in counts if c)
    length = sum(c.total() for _, c in counts)
    frequency = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    ranked = []
    for item, own_terms in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * filled + 2) / (2 * frequency[t] + 1))) for t in own_terms if frequency[t]}
        scores = []
        for own, c in counts:
            size = 50 + 50 * c.total() * filled // length
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * size)) for t, w in weight.items())
            if score > 0 and own is not None:
                scores.append((-score, own))
        ranked += [(item, n, own, -score) for n, (score, own) in enumerate(sorted(scores)[:top], 1)]
    return sorted(ranked, key=str)


def test_equals_scores_of_every_document(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["The", "of", "Éa", "straße", "x1", "日本"] + [f"rare{i}" for i in range(60)]
    weights = [400, 200, 50, 20, 10, 5] + [1] * 60
    docs = [(i, rng.choice(" ,\n-").join(rng.choices(vocabulary, weights, k=rng.randrange(1, 60)))) for i in range(300)]
    # Repeated rows, ties, and texts without terms.
    docs += [(301, docs[5][1]), (302, docs[5][1]), (303, docs[5][1]), (303, docs[5][1]), (304, None), (305, ""), (306, "?!"),
             (None, docs[5][1]), (-1, "the " * 5000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=8))) for i in range(12)]
    items += [(0, "rare3 rare3"), (None, "of x1"), (50, None), (51, "unknown words")]
    tables = (spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
              spark.createDataFrame(items, "item_id int, text string"))
    for slice_size, bundle in ((8192, 256), (40, 5)):
        monkeypatch.setattr(lexical_search, "SLICE_DOCUMENTS", slice_size)
        monkeypatch.setattr(lexical_search, "BUNDLE_ITEMS", bundle)
        found = sorted((tuple(r) for r in rank_documents(*tables, top=7).collect()), key=str)
        assert found == _slow(docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rank_documents(docs.limit(0), items).collect() == []
    assert rank_documents(docs, items.limit(0)).collect() == []
