"""Toxicity: a gap-weighted subsequence kernel SVM with Nyström landmarks.

A text is read as a sequence of folded letters: without case, accents and
punctuation, with digits that stand for letters put back and one mark between
words. It is cut into short overlapping sentences of ``WINDOW`` symbols, one
from every symbol on, so insults of several words and insults with a space or
other characters inside lie whole in one of them. Two sentences are alike if
they share subsequences of 4, 6 or 9 symbols; each symbol that a subsequence
skips costs a factor ``DECAY``, and long ones count less. So ``idxiot``, ``id iot``, ``i.d.i.o.t`` and
``1diot`` stay close to ``idiot``.

Labels mark whole texts. A toxic text has at least one sentence that earned
the label: its witness. Training alternates between choosing each toxic text's
witness and fitting the SVM on witnesses against sentences of clean texts
(multiple-instance learning), the hardest ones included. Nyström landmarks
give each sentence a short vector of kernel values for the linear SVM. As the
kernel is an inner product over subsequences, the fitted sum over landmarks
folds into one weight per hashed subsequence, which makes scoring a table
lookup.

A text's score follows from its most toxic sentence and from how much of the
text is suspicious, calibrated on labelled texts.
"""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgraph.llm.quality_model import sample_labelled
from marketgraph.llm.texts import add_text_columns

DECAY = 0.6
WINDOW = 12
BITS = 20
MAX_TRAINING_ROWS = 3_000
LANDMARKS = 256
INSERTIONS = 2
WITNESSES = 4
# Witnesses that one fit of the SVM learns from; of more, a seeded sample is taken.
MAX_WITNESSES = 1_200
# Symbols that are scored at a time; a text's working memory doesn't grow with its length.
BLOCK = 1 << 16
# Length of a subsequence -> symbols within which it must lie.
_SPANS = {4: 6, 6: 7, 9: 9}
_SPAN = max(_SPANS.values())
_PATTERNS = [(0, *rest) for length, span in _SPANS.items() for rest in itertools.combinations(range(1, span), length - 1)]
_WEIGHTS = np.array([DECAY ** (p[-1] - len(p) + 1) * 4 / len(p) for p in _PATTERNS], np.float32)
_WITHOUT_GAPS = [i for i, p in enumerate(_PATTERNS) if p[-1] == len(p) - 1]
_BETWEEN = 31  # symbol between words
_PAD = np.full(WINDOW + _SPAN, _BETWEEN, np.uint8)
_SIGNS = dict(zip("013457@$!", "oieastasi"))  # digits and signs that are written in place of letters


def _symbol(char: str) -> int:
    """1 to 26 for letters of any case and accent, 27 to 30 for other scripts, 0 for what is skipped."""
    if char.isspace():
        return _BETWEEN
    for base in unicodedata.normalize("NFKD", char).lower():
        base = _SIGNS.get(base, base)
        if "a" <= base <= "z":
            return ord(base) - 96
    return 27 + ord(char) % 4 if char.isalpha() else 0


class _Symbols:
    """Symbol of every character, worked out when a character is first seen."""

    def __init__(self):
        self.table = np.full(0x110000, 255, np.uint8)

    def of(self, text: str) -> np.ndarray:
        """Symbols of a text: one mark between words, none between letters that stand alone, padded at its end."""
        parts = [_PAD[:1]]
        for i in range(0, len(text), 1 << 20):
            points = np.frombuffer(text[i:i + (1 << 20)].encode("utf-32-le", "surrogatepass"), np.uint32)
            found = self.table[points]
            if (found == 255).any():
                for point in np.unique(points[found == 255]).tolist():
                    self.table[point] = _symbol(chr(point))
                found = self.table[points]
            parts.append(found[found > 0])
        symbols = np.concatenate([*parts, _PAD])
        mark = symbols == _BETWEEN
        keep = np.ones(len(symbols), bool)
        keep[1:] = ~(mark[1:] & mark[:-1])
        symbols = symbols[keep]
        mark = symbols == _BETWEEN
        alone = np.zeros(len(symbols), bool)
        alone[1:-1] = mark[:-2] & mark[2:] & ~mark[1:-1]
        keep = np.ones(len(symbols), bool)
        keep[1:-1] = ~(mark[1:-1] & alone[:-2] & alone[2:])
        return np.concatenate([symbols[keep], _PAD])


_SYMBOLS = _Symbols()


def _slots(symbols: np.ndarray, patterns: list[int] | None = None) -> list[np.ndarray]:
    """For each pattern the hashed subsequence that starts at every symbol but the last ``_SPAN - 1`` (last axis)."""
    size = symbols.shape[-1] - _SPAN + 1
    at = [symbols[..., k:k + size].astype(np.uint32) for k in range(_SPAN)]
    hashed = {(0,): at[0] + np.uint32(1)}
    chosen = _PATTERNS if patterns is None else [_PATTERNS[i] for i in patterns]
    # A loop, as a function that calls itself would keep these arrays until the next garbage collection.
    for pattern in chosen:
        for length in range(2, len(pattern) + 1):
            if pattern[:length] not in hashed:
                hashed[pattern[:length]] = hashed[pattern[:length - 1]] * np.uint32(0x01000193) + at[pattern[length - 1]]
    return [(hashed[p] * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS) for p in chosen]


@dataclass(frozen=True)
class ToxicityModel:
    """Weight per hashed subsequence, the SVM's intercept, and the calibration of both values of :meth:`measure`."""

    weights: np.ndarray
    bias: float
    slopes: np.ndarray
    offsets: np.ndarray

    def margins(self, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Margins of a text's sentences in blocks, each with the place of its first sentence."""
        last = len(symbols) - WINDOW - _SPAN + 1
        for start in range(0, last, BLOCK):
            block = symbols[start:min(start + BLOCK, last) + WINDOW + _SPAN - 1]
            total = np.zeros(len(block) - _SPAN + 1, np.float32)
            for slots, weight in zip(_slots(block), _WEIGHTS):
                total += weight * self.weights.take(slots)
            running = np.concatenate([[0.0], np.cumsum(total, dtype=np.float64)])
            yield start, running[WINDOW:] - running[:-WINDOW] + self.bias

    def measure(self, symbols: np.ndarray) -> tuple[float, float, int]:
        """Largest margin of a text's sentences, how dense suspicious ones are, and where the most toxic one starts."""
        best, mass, place = -np.inf, 0.0, 0
        for start, margins in self.margins(symbols):
            top = int(margins.argmax())
            if margins[top] > best:
                best, place = float(margins[top]), start + top
            mass += float(np.maximum(margins + 0.5, 0).sum())
        return best, 100 * mass / (len(symbols) + 1000), place

    def probability(self, measures: np.ndarray) -> np.ndarray:
        """Score of texts from their largest margins and densities (two columns): the higher of what each says."""
        return (1 / (1 + np.exp(-np.clip(measures * self.slopes + self.offsets, -35, 35)))).max(axis=1)

    def judge(self, texts: list[str]) -> tuple[list[float], list[str | None]]:
        """Score of each text and its most toxic sentence in folded letters; a text without letters has none."""
        if not texts:
            return [], []
        measures, sentences = [], []
        for text in texts:
            symbols = _SYMBOLS.of(text)
            *measured, place = self.measure(symbols)
            measures.append(measured)
            letters = "".join(" " if s == _BETWEEN else chr(96 + s) if s <= 26 else "*"
                              for s in symbols[place:place + WINDOW].tolist()).strip()
            sentences.append(letters or None)
        return self.probability(np.array(measures)).tolist(), sentences


def _fit_svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Linear SVM with squared hinge loss by damped Newton steps on the rows inside the margin; last weight: intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3

    def loss(w):
        return w @ ridge @ w + cost @ np.maximum(1 - y * (x @ w), 0) ** 2

    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        step = np.linalg.solve(ridge + a.T @ x[inside], a.T @ y[inside]) - w
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _sentences(symbols: np.ndarray, starts) -> np.ndarray:
    """Sentences that start at these places, each with the symbols its last subsequences reach into."""
    return symbols[np.asarray(starts, np.int64)[:, None] + np.arange(WINDOW + _SPAN - 1)]


def _with_insertions(sentences: np.ndarray) -> np.ndarray:
    """The sentences with one symbol too many, a letter or a space, at ``INSERTIONS`` random places each."""
    rng = np.random.default_rng(2)
    made = np.repeat(sentences, INSERTIONS, axis=0)
    for row, place in zip(made, rng.integers(1, WINDOW - 2, len(made))):
        row[place + 1:] = row[place:-1].copy()
        row[place] = rng.integers(1, 27) if rng.random() < 0.5 else _BETWEEN
    return made


def _fit_sentences(witnesses: np.ndarray, clean: np.ndarray) -> ToxicityModel:
    """SVM on witnesses against clean sentences, through landmarks drawn from both."""
    rng = np.random.default_rng(0)
    witnesses = witnesses[rng.permutation(len(witnesses))[:MAX_WITNESSES]]
    distinct = np.unique(witnesses, axis=0)
    chosen = distinct[rng.permutation(len(distinct))[:LANDMARKS * 3 // 4]]
    landmarks = np.unique(np.vstack([chosen, clean[rng.permutation(len(clean))[:LANDMARKS - len(chosen)]]]), axis=0)
    slots = np.stack(_slots(landmarks))
    found, column = np.unique(slots, return_inverse=True)
    column = column.reshape(slots.shape)
    table = np.zeros((len(found) + 1, len(landmarks)), np.float32)
    np.add.at(table, (column, np.arange(len(landmarks))[None, :, None]), _WEIGHTS[:, None, None])
    table /= WINDOW * float(_WEIGHTS @ _WEIGHTS)
    row_of = np.full(1 << BITS, len(found), np.int32)
    row_of[found] = np.arange(len(found))

    def kernel(sentences):
        out = np.zeros((len(sentences), len(landmarks)))
        for i in range(0, len(sentences), 500):
            for own, weight in zip(_slots(sentences[i:i + 500]), _WEIGHTS):
                rows = row_of[own]
                at, place = np.nonzero(rows < len(found))
                if len(at):
                    first = np.flatnonzero(np.diff(at, prepend=-1))
                    out[i + at[first]] += weight * np.add.reduceat(table[rows[at, place]], first, axis=0)
        return out

    values, vectors = np.linalg.eigh(kernel(landmarks))
    keep = values > 1e-5 * values.max()
    project = vectors[:, keep] / np.sqrt(values[keep])
    inserted = _with_insertions(witnesses)
    x = kernel(np.vstack([witnesses, inserted, clean])) @ project
    y = np.repeat([1.0, -1.0], [len(witnesses) + len(inserted), len(clean)])
    cost = np.repeat([40.0, 40.0, 60.0], [len(witnesses), len(inserted), len(clean)])
    fitted = _fit_svm(x, y, cost)
    weights = np.zeros(1 << BITS, np.float32)
    weights[found] = table[:-1] @ (project @ fitted[:-1])
    return ToxicityModel(weights, float(fitted[-1]), np.zeros(2), np.zeros(2))


def _apart(scores: np.ndarray, least: float, most: int = WITNESSES) -> list[int]:
    """Places of the highest scores above ``least`` that lie at least a sentence apart."""
    places = []
    above = np.flatnonzero(scores > least)
    for place in above[np.argsort(-scores[above], kind="stable")].tolist():
        if all(abs(place - other) >= WINDOW for other in places):
            places.append(place)
            if len(places) == most:
                break
    return places


def _suspects(toxic: list[np.ndarray], clean: list[np.ndarray], least: float = 5.0) -> list[tuple[np.ndarray, list[int]]]:
    """Toxic texts with the places of the subsequences that set toxic texts apart most clearly.

    ``least`` is the standard score of the difference in shares; it is high
    because as many subsequences are compared as the texts have. Texts
    without such a subsequence are left out.
    """
    def presence(texts):
        seen = np.zeros(1 << BITS, np.int32)
        for text in texts:
            seen[np.unique(np.concatenate(_slots(text, _WITHOUT_GAPS)))] += 1
        return seen

    bad, good = presence(toxic), presence(clean)
    share_bad, share_good = bad / max(len(toxic), 1), good / max(len(clean), 1)
    pooled = (bad + good) / max(len(toxic) + len(clean), 1)
    z = (share_bad - share_good) / np.sqrt(np.maximum(pooled * (1 - pooled), 1e-9)
                                           * (1 / max(len(toxic), 1) + 1 / max(len(clean), 1)))
    z[(bad < 2) | (share_bad < 3 * share_good)] = 0
    found = []
    for text in toxic:
        clearest = np.max([z[s] for s in _slots(text, _WITHOUT_GAPS)], axis=0)[:len(text) - WINDOW - _SPAN + 1]
        places = _apart(clearest, least)
        if places:
            found.append((text, [max(place - 1, 0) for place in places]))
    return found


def fit(texts: list[str], labels: list[int], rounds: int = 2) -> ToxicityModel:
    """Learn from labelled texts; without toxic texts, or without anything they share, every text gets the base rate."""
    symbols = [_SYMBOLS.of(t) for t in texts]
    toxic = [s for s, y in zip(symbols, labels) if y]
    clean = [s for s, y in zip(symbols, labels) if not y]
    rate = (len(toxic) + 0.5) / (len(texts) + 1) if texts else 0.25
    suspects = _suspects(toxic, clean)
    if not suspects or not clean:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0, np.zeros(2), np.full(2, np.log(rate / (1 - rate))))
    rng = np.random.default_rng(1)
    against = [_sentences(s, rng.integers(0, len(s) - WINDOW - _SPAN + 1, 1)) for s in clean]
    witnesses = np.vstack([_sentences(s, places) for s, places in suspects])
    for _ in range(rounds):
        model = _fit_sentences(witnesses, np.unique(np.vstack(against), axis=0))
        against += [_sentences(s, [model.measure(s)[-1]]) for s in clean]
        chosen = []
        for text, _ in suspects:
            margins = np.concatenate([m for _, m in model.margins(text)])
            chosen.append(_sentences(text, _apart(margins, 0.0) or [int(margins.argmax())]))
        witnesses = np.vstack(chosen)
    model = _fit_sentences(witnesses, np.unique(np.vstack(against), axis=0))
    measures = np.array([model.measure(s)[:2] for s in symbols])
    slopes, offsets = np.transpose([_calibrate(column, np.array(labels, float)) for column in measures.T])
    return ToxicityModel(model.weights, model.bias, slopes, offsets)


def _calibrate(measure: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic fit of the label on one measure by damped Newton steps, with a small ridge; the slope stays positive."""
    x = np.column_stack([measure, np.ones(len(measure))])
    sign = 2 * label - 1

    def loss(w):
        return np.logaddexp(0, -sign * (x @ w)).sum() + 0.025 * w @ w

    w = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (p - label) + 0.05 * w)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return max(float(w[0]), 1e-3), float(w[1])


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id",
          text_col: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled rows, half of them toxic where there are as many.

    Rows with a null id or label teach nothing.
    """
    usable = labels.where(F.col(id_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("_label"))
    chosen = sample_labelled(usable.where("_label = 1"), id_col, max_rows // 2).unionByName(
        sample_labelled(usable.where("_label = 0"), id_col, max_rows - max_rows // 2))
    rows = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("_text")).join(
        F.broadcast(chosen), id_col).select("_text", "_label").toArrow()
    return fit(rows["_text"].to_pylist(), rows["_label"].to_pylist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher: toxic likelier) and ``witness``, the most toxic sentence in folded letters.

    Null texts count as empty; texts without letters have no witness.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(docs, "score double, witness string", lambda: shared.value.judge, text_col, keep)
