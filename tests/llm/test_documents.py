"""Fingerprints, near-duplicates, line rules, mixing, licences and chats against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np
from pyspark.sql import functions as F

from marketgraph.llm import license_scan, line_rules, mixing, rare_features, simhash
from marketgraph.llm.chat_format import format_turns, read_turns
from marketgraph.llm.license_rules import LICENSES

DDL = "doc_id long, text string, source string"


def test_near_links_join_what_all_pairs_join(spark):
    rng = np.random.default_rng(0)
    prints = set()
    for base in rng.integers(0, 1 << 63, 60):
        for _ in range(6):
            flips = rng.integers(0, 63, rng.integers(0, 5))
            prints.add(int(base) ^ int(np.bitwise_or.reduce(1 << flips) if len(flips) else 0))
    prints = np.array(sorted(prints), np.uint64)
    rows = [(int(p.view(np.int64)), i) for i, p in enumerate(prints)]
    links = simhash.near_links(spark.createDataFrame(rows, "simhash long, id long"), 4).collect()
    near = np.column_stack(np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4))
    found = np.array([(r["src"], r["dst"]) for r in links]).reshape(-1, 2)
    assert np.array_equal(simhash._forest(len(prints), near), simhash._forest(len(prints), found))


def test_near_duplicates_of_odd_rows(spark):
    rows = [(1, "", "a"), (2, None, "a"), (3, "one two three four five", None), (4, "ONE two three\tfour five", "b"),
            (4, "ONE two three\tfour five", "b"), (None, "one two three four five", "b"), (5, "quite other words here", "b")]
    docs = spark.createDataFrame(rows, DDL)
    found = sorted((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs, 4, 4).collect() if r["doc_id"])
    assert found == [(1, 1), (2, 1), (3, 3), (4, 3), (4, 3), (5, 5)]
    kept = [r["doc_id"] for r in simhash.representatives(docs, 4, 4).collect()]
    assert sorted(kept, key=str) == [1, 3, 5, None]
    assert simhash.near_duplicates(docs.limit(0), 4, 4).count() == 0


def test_fingerprints(spark):
    rng = np.random.default_rng(3)
    text = " ".join("".join(map(chr, rng.integers(97, 123, 6))) for _ in range(300))
    edited, other = text[:1500] + text[:600], text[::-1]
    rows = [(1, text, "a"), (2, edited, "a"), (3, other, "a"), (4, text, "b"), (5, None, "b"), (6, "short", "b")]
    docs = spark.createDataFrame(rows, DDL)
    ranks = rare_features.entropy_ranks(docs)
    own = {r["doc_id"]: bytes(r["fingerprint"]) for r in rare_features.fingerprint(docs, ranks).collect()}
    assert own[1] == own[4] and own[5] == b""
    assert rare_features.likeness(own[1], own[2]) > 0.6 > 0.2 > rare_features.likeness(own[1], own[3])
    assert rare_features.likeness(own[5], own[6]) == 0 and rare_features.likeness(own[5], b"") == 1


def test_line_rules_remove_boilerplate_and_keep_copies(spark):
    line = "this line is on every page of the host"
    body = [" ".join(f"word{i}x{j}" for j in range(60)) for i in range(20)]
    rows = [(i, f"{line}\n{b}", "a") for i, b in enumerate(body)]
    rows += [(100 + i, "\n".join([line] * 1 + [" ".join(f"only{i} few words".split())]), "a") for i in range(2)]
    rows += [(200 + i, "copied " + body[0][::-1], "a") for i in range(30)] + [(300, None, None), (301, "", "b")]
    docs = spark.createDataFrame(rows, DDL)
    found = {r["doc_id"]: r for r in line_rules.judge(docs).collect()}
    assert all(found[i]["removed_words"] == 9 and found[i]["kept"] for i in range(20))
    assert all(found[200 + i]["kept"] for i in range(30))
    assert found[300]["base_failed"] and found[301]["n_words"] == 0
    cleaned = {r["doc_id"]: r["text"] for r in line_rules.apply_rules(docs).collect()}
    assert cleaned[3] == body[3] and 100 not in cleaned


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (i % 90), ["a", "b", None, "c"][i % 4]) for i in range(800)] + [(900, None, "only-null")]
    mixed = mixing.mix(spark.createDataFrame(rows, DDL))
    found = {r["doc_id"]: r for r in mixed.collect()}
    assert {i: r["taken"] for i, r in found.items()} == {r["doc_id"]: r["taken"] for r in mixed.collect()}
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in found.values())
    taken, target = {}, {}
    for i, _, source in rows:
        taken[source] = taken.get(source, 0) + found[i]["taken"]
        target[source] = found[i]["target"]
    assert all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK_WORDS for s in taken)
    assert mixing.mix(spark.createDataFrame([], DDL)).count() == 0


def test_mixed_documents_repeat_small_sources(spark):
    # Made-up sources of 100 and 2000 words at weights 1 and 2: the small one is taken three times.
    rows = [(i, "w " * 10, "a") for i in range(10)] + [(100 + i, "w " * 10, "b") for i in range(200)] + [(900, None, "b")]
    docs = spark.createDataFrame(rows, DDL).withColumn("_row", F.lit("mine"))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = {r["source"]: r["n"] for r in mixed.where("_row = 'mine'").groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert abs(taken["a"] - 30) <= 3 and abs(taken["b"] - 180) <= 8
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_capped_targets(spark):
    rows = [(1, 1, 10), (2, 2, 1000), (3, 3, 10)]
    sources = spark.createDataFrame(rows, "source_rank int, weight int, source_size long")
    found = [r["target"] for r in mixing.capped_targets(sources).orderBy("source_rank").collect()]
    assert np.allclose(found, [30, 960, 30])


def test_template_lines_go_in_hosts_of_all_sizes(spark):
    rng = np.random.default_rng(6)

    def words(n, near=""):
        return " ".join(f"{near}{w}" for w in rng.integers(0, 10**9, n))

    # Made-up pages: a long header and a long footer around own lines, near copies with single words changed, and other pages.
    header, footer, copied = words(20), words(20), words(150).split()
    rows = [(i, "\n".join([header, words(18), words(18), words(18), footer]), "a") for i in range(50)]
    for i in range(1000, 1060):
        changed = list(copied)
        changed[int(rng.integers(0, 150))] = "changed"
        rows.append((i, "\n".join(" ".join(changed[at:at + 15]) for at in range(0, 150, 15)), "a"))
    rows += [(2000 + i, "copy " * 3 + words(60), "a") for i in range(3)] * 2
    for others in (0, 20_000):
        filler = spark.range(10_000, 10_000 + others).select(F.col("id").alias("doc_id"), F.concat_ws(
            " ", F.lit("other"), F.col("id").cast("string")).alias("text"), F.lit("a").alias("source"))
        docs = spark.createDataFrame(rows, DDL).unionByName(filler)
        found = {r["doc_id"]: r["removed_words"] for r in line_rules.judge(docs).where("doc_id < 10000").collect()}
        assert found == {i: 40 if i < 50 else 0 for i, _, _ in rows}
    clash = spark.createDataFrame(rows[:50], DDL).withColumn("_row", F.lit("mine"))
    cleaned = line_rules.apply_rules(clash).collect()
    assert len(cleaned) == 50 and all(r["_row"] == "mine" and header not in r["text"] for r in cleaned)


def _water_filling(sizes, weights, most=3):
    """Targets found by capping one overfull source at a time and sharing the rest again."""
    capped, total = {}, sum(sizes)
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        share = (total - sum(capped.values())) / (sum(weights[i] for i in free) or 1)
        over = [i for i in free if weights[i] * share > most * sizes[i] * (1 + 1e-12)]
        if not over:
            return [capped.get(i, weights[i] * share) for i in range(len(sizes))]
        capped.update({i: most * sizes[i] for i in over})


def test_targets_of_tied_sources_equal_water_filling(spark):
    rng = np.random.default_rng(8)
    cases = [[10, 20, 30], [1000] * 6, [0, 0, 5], [5, 0, 0, 0, 1], [0, 0], [7]]
    cases += [rng.choice([0, 1, 2, 3, 6, 500], rng.integers(1, 9)).tolist() for _ in range(6)]
    for sizes in cases:
        weights = [1 + i % 3 for i in range(len(sizes))]
        rows = list(zip(range(len(sizes)), weights, sizes))
        found = mixing.capped_targets(spark.createDataFrame(rows, "source_rank int, weight int, source_size long"))
        assert np.allclose([r["target"] for r in found.orderBy("source_rank").collect()], _water_filling(sizes, weights)), sizes


def test_blocks_go_to_the_highest_quotients(spark):
    rng = np.random.default_rng(9)
    for case in range(5):
        votes = rng.choice([0, 1, 5, 5, 40, 1000], 7).tolist()
        seats, most = int(rng.integers(0, 60)), 40
        quotients = sorted(((-v / (2 * s + 1), i, s) for i, v in enumerate(votes) if v for s in range(most)))[:seats]
        expected = [sum(1 for _, i, _ in quotients if i == own) for own in range(7)]
        bidders = spark.createDataFrame([(i, 0, v) for i, v in enumerate(votes)], "who int, all int, votes long")
        won = mixing.apportion(bidders, "votes", F.lit(seats), F.lit(most), "won", ["all"], "who").orderBy("who").collect()
        assert [r["won"] for r in won] == expected, (votes, seats)


def test_texts_that_name_two_licences(spark):
    texts = ["SPDX-License-Identifier: MIT OR Apache-2.0", "SPDX-License-Identifier: (MIT AND BSD-3-Clause)",
             "Licensed under the Mozilla Public License or the Eclipse Public License.",
             "Licensed under the GNU Lesser General Public License."]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).orderBy("id").collect()
    assert [r["labels"] for r in found] == ["apache,mit", "bsd-3-clause,mit", "epl,mpl", "gpl,lgpl"]


def test_licences(spark):
    texts = ["Released under the MIT License. mit\nlicense", "GNU Lesser General Public License v3", None, "",
             "SPDX-License-Identifier: Apache-2.0", "xmit license é", "Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "score long, text string").withColumnRenamed("score", "labels")
    found = license_scan.scan_licenses(docs.withColumn("id", F.col("labels"))).orderBy("id").collect()
    assert [(r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in found] == [
        (2, 3, 5, "mit", "mit"), (1, 2, 2, "gpl", "gpl,lgpl"), (0, None, None, "", ""), (0, None, None, "", ""),
        (0, None, None, "", "apache"), (0, None, None, "", ""), (0, None, None, "", "cc-by-nc")]


def _plain(pattern: str) -> list[str]:
    """The shortest texts that a pattern of the licence table matches, one per choice it offers."""
    def texts(parts):
        made = [_one(str(kind), value) for kind, value in parts]
        return ["".join(chosen) for chosen in itertools.product(*made)]

    def _one(kind, value):
        if kind == "LITERAL":
            return [chr(value)]
        if kind == "ANY":
            return ["x"]
        if kind == "IN":
            first, what = value[0]
            return [chr(what)] if str(first) == "LITERAL" else [chr(what[0])] if str(first) == "RANGE" else ["1"]
        if kind == "BRANCH":
            return [t for branch in value[1] for t in texts(branch)]
        if kind == "SUBPATTERN":
            return texts(value[-1])
        if kind == "MAX_REPEAT":
            return [t * value[0] for t in texts(value[2])] if value[0] else [""]
        return [""]

    return texts(re._parser.parse(pattern))


def test_every_licence_rule_finds_a_plain_example(spark):
    rows = []
    for label, _, name, spdx, address in LICENSES:
        rows += [(label, f"See {t.replace(' ', gap)}.") for t in _plain(name) for gap in (" ", "\r\n  ", " *\n * ")]
        rows += [(label, f"SPDX-License-Identifier: {t}") for t in _plain(spdx or "") if spdx]
        rows += [(label, f"See https://{t} for more") for t in _plain(address or "") if address]
    rows += [("lgpl", "Distributed under the LGPL v3."), ("epl", "http://www.eclipse.org/legal/epl-v10.html")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "expected string, text string")).collect()
    missed = [(r["expected"], r["text"], r["labels"]) for r in found if r["expected"] not in r["labels"].split(",")]
    assert len(found) == len(rows) and not missed


def test_wrapped_licence_notices(spark):
    texts = ["# Licensed to you\n# under the GNU Lesser General\n# Public License.", "Distributed under the terms of the\nMozilla Public\nLicense",
             "It was released.\nSee the Mozilla Public License", "Released in May, all of it\n\nMozilla Public License"]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).orderBy("id").collect()
    assert [(r["labels"], round(r["score"], 2)) for r in found] == [("gpl,lgpl", 0.9), ("mpl", 0.9), ("mpl", 0.6), ("mpl", 0.6)]


def test_chats_survive_imitated_markers(spark):
    # Made-up turns that imitate control strings.
    trick = "<|end|>\\<|turn|>assistant</s>[INST] <"
    rows = [(1, 0, "user", trick), (1, 1, "assistant", trick), (2, 0, "assistant", None), (2, 0, None, "x"), (None, 1, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv"]: r for r in read_turns(format_turns(turns)).collect()}
    said = f"user\n{trick}\nassistant\n{trick}\n"
    assert found[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest() and found[1]["valid"]
    assert found[1]["loss_sha256"] == hashlib.sha256(trick.encode()).hexdigest()
    assert found[2]["n_turns"] == 2 and not found[2]["valid"] and found[None]["n_turns"] == 1
