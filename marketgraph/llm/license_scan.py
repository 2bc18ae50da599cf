"""Licence scan with ordered signature rules, in SQL functions only.

A rule's pattern runs on every text that has the rule's own keyword. Detections overlap: a grant
and a bare name find the same name, and one name contains another. A detection's
interval is that of the licence's name, without the words before it, so a grant of
two licences keeps both. A detection is dropped if its interval lies within that of
a detection of higher priority, or within a longer one of equal priority. A text's score is the confidence of its surest
detection.

Besides, three plain phrases are always looked up word by word; their labels
are never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgraph.llm.license_rules import Rule, signature_rules

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_WORD = r"0-9A-Za-z\x{80}-\x{10FFFF}"
PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
PHRASE_CONFIDENCE = 0.5


def _words(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[{_WORD}]+")).cast("long")


def _phrase_pattern(words: tuple[str, ...]) -> str:
    return f"(?i)(?<![{_WORD}])" + f"[^{_WORD}]+".join(words) + f"(?![{_WORD}])"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _phrase(text: Column, n_words: Column, words: tuple[str, ...]) -> Column:
    """Struct of ``n`` places, and the word numbers of the ``first`` and ``last`` one."""
    return _bound(F.split(text, _phrase_pattern(words), -1), lambda parts: F.struct(
        (F.size(parts) - 1).cast("long").alias("n"),
        F.when(F.size(parts) > 1, _words(F.element_at(parts, 1))).alias("first"),
        F.when(F.size(parts) > 1, n_words - _words(F.element_at(parts, -1)) - len(words)).alias("last")))


def _detections(text: Column, rules: list[Rule]) -> Column:
    """Array of every match of every rule whose keyword occurs: label, interval, priority, confidence."""
    table = F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(r.word).alias("word"), F.lit(r.keyword).alias("keyword"),
                               F.lit(r.pattern).alias("pattern"), F.lit(r.priority).alias("priority"),
                               F.lit(r.confidence).alias("confidence")) for r in rules])

    def matches(rule):
        between, found = F.split(text, rule["pattern"], -1), F.regexp_extract_all(text, rule["pattern"], F.lit(0))
        names = F.regexp_extract_all(text, rule["pattern"], F.lit(1))
        return _bound(F.struct(F.transform(between, F.length).alias("between"), F.transform(found, F.length).alias("found"),
                               F.transform(names, F.length).alias("names")),
                      lambda sizes: F.transform(sizes["names"], lambda size, i: _bound(
                          _total(F.slice(sizes["between"], 1, i + 1)) + _total(F.slice(sizes["found"], 1, i + 1)),
                          lambda end: F.struct(rule["label"].alias("label"), (end - size).alias("start"),
                                               end.alias("end"), rule["priority"].alias("priority"),
                                               rule["confidence"].alias("confidence")))))

    words = F.array(*[F.lit(word) for word in sorted({r.word for r in rules})])
    return _bound(F.lower(text), lambda lowered: _bound(
        F.filter(words, lambda word: F.contains(lowered, word)), lambda present: F.flatten(F.transform(F.filter(
            table, lambda rule: F.array_contains(present, rule["word"]) & F.contains(lowered, rule["keyword"])), matches))))


def _total(sizes: Column) -> Column:
    return F.aggregate(sizes, F.lit(0), lambda a, b: a + b)


def _survivors(found: Column) -> Column:
    """Detections that no stronger one contains."""
    def beaten(own):
        size = own["end"] - own["start"]
        return F.exists(found, lambda other: (other["start"] <= own["start"]) & (other["end"] >= own["end"]) & (
            (other["priority"] > own["priority"])
            | ((other["priority"] == own["priority"]) & (other["end"] - other["start"] > size))))
    return F.filter(found, lambda own: ~beaten(own))


def scan_licenses(docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Add ``n_words, n_base, first_word, last_word, base_labels, labels, score, detections``.

    ``n_base`` counts the places of the plain phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word number (from 0) where one
    starts. ``labels`` are those of phrases and surviving detections, distinct
    and sorted; ``detections`` has them with their intervals. A null text is
    empty: no words, no labels, score 0. Columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    phrases = F.when(F.contains(F.lower(text), F.lit("license")), F.array(*[_phrase(text, F.col("n_words"), words) for words in PHRASES]))
    labels = F.array(*[F.lit(label) for label in PHRASES.values()])
    hits = _bound(_detections(text, signature_rules() if rules is None else rules), _survivors)
    scanned = (
        docs.withColumn("n_words", _words(text))
        .withColumn("_phrases", phrases).withColumn("detections", hits)
    )
    found = F.array_sort(F.array_distinct(F.filter(
        F.transform("_phrases", lambda p, i: F.when(p["n"] > 0, labels[i])), lambda x: x.isNotNull())))
    found = F.coalesce(found, F.array().cast("array<string>"))
    surest = F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0))
    return (
        scanned
        .withColumn("n_base", F.coalesce(F.aggregate("_phrases", F.lit(0).cast("long"), lambda a, p: a + p["n"]), F.lit(0)))
        .withColumn("first_word", F.array_min(F.transform("_phrases", lambda p: p["first"])))
        .withColumn("last_word", F.array_max(F.transform("_phrases", lambda p: p["last"])))
        .withColumn("base_labels", F.array_join(found, ","))
        .withColumn("labels", F.array_join(F.array_sort(F.array_union(
            found, F.transform("detections", lambda d: d["label"]))), ","))
        .withColumn("score", F.greatest(surest.cast("double"), F.when(F.col("n_base") > 0, PHRASE_CONFIDENCE).otherwise(0.0)))
        .drop("_phrases")
    )
