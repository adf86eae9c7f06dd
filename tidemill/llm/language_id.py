"""Language identification in two steps: the language family first, then the language within it.

Texts become frequencies of byte trigrams.  Linear support vector machines, one
for each pair of classes, tell families apart and then the close languages of
the winning family.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import keyed, text_slices

#: Families of common languages; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is nl no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "bg cs hr pl ru sk sl sr uk",
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs.split()}
DIMENSIONS = 4096
ROWS_AT_ONCE = 256
PIECE_BYTES = 60
LETTER = regex.compile(r"\p{L}")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def trigram_features(texts: list[bytes]) -> np.ndarray:
    """One row per text: square roots of its trigram frequencies in ``DIMENSIONS`` hashed slots (length 1, or all 0)."""
    size = np.array([len(t) + 2 for t in texts])
    data = LOWER[np.frombuffer(b"".join(b" " + t + b" " for t in texts), dtype=np.uint8)].astype(np.uint32)
    grams = ((data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)) >> np.uint32(20)
    row = np.repeat(np.arange(len(texts)), size)[:-2]
    inside = np.ones(len(grams), dtype=bool)
    ends = np.cumsum(size)[:-1]
    inside[np.r_[ends - 1, ends - 2]] = False
    counts = np.bincount((row * DIMENSIONS + grams)[inside], minlength=len(texts) * DIMENSIONS).reshape(-1, DIMENSIONS)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 20) -> np.ndarray:
    """Weights (the last one is the bias) of a linear SVM with squared hinge loss, by Newton steps; y is -1 or 1.

    Each step is solved by conjugate gradients, which need no copy of the products of all rows.
    """
    gram, y = x @ x.T, y.astype(x.dtype)
    gram += 1                                                   # the bias is the weight of a column of ones
    active, dual = np.ones(len(x), dtype=bool), np.zeros_like(y)
    for _ in range(steps):
        dual *= active
        rest = (y - gram @ dual) * active - penalty * dual
        way, size = rest.copy(), rest @ rest
        for _ in range(1000):
            if size <= 1e-10 * len(y):
                break
            ahead = (gram @ way) * active + penalty * way
            length = size / (way @ ahead)
            dual += length * way
            rest -= length * ahead
            size, before = rest @ rest, size
            way = rest + size / before * way
        inside = y * (gram @ dual) < 1
        if (inside == active).all() or not inside.any():
            break
        active = inside
    return np.r_[dual @ x, dual.sum()].astype(np.float32)


class PairwiseSvm:
    """Linear SVMs for all pairs of classes; the class with most votes wins, then the one with the larger margins."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        weights = []
        for a, b in self.pairs:
            of_a, of_b = labels == self.classes[a], labels == self.classes[b]
            both = of_a | of_b
            weights.append(fit_svm(x if both.all() else x[both], np.where(of_a[both], 1.0, -1.0)))
        self.weights = np.array(weights, dtype=np.float32).reshape(len(weights), x.shape[1] + 1)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winning class (an index) of each row and the probability of its narrowest win."""
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        votes = np.zeros((len(x), len(self.classes)))
        for (a, b), m in zip(self.pairs, margins.T):
            votes[:, a] += (m > 0) + np.tanh(m) / 100
            votes[:, b] += (m <= 0) - np.tanh(m) / 100
        best = votes.argmax(1)
        chance = np.ones(len(x))
        for (a, b), m in zip(self.pairs, margins.T):
            sure = 1 / (1 + np.exp(-4 * np.where(best == a, m, -m)))
            chance = np.where((best == a) | (best == b), np.minimum(chance, sure), chance)
        return best, chance


class LanguageModel:
    """Classifier of families, and of the languages within each."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        family = np.array([FAMILY_OF.get(lang, lang) for lang in langs])
        self.families = PairwiseSvm(x, family)
        self.languages = [PairwiseSvm(x[family == f], langs[family == f]) for f in self.families.classes]

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        x = trigram_features(texts)
        family, score = self.families.predict(x)
        lang = np.empty(len(x), dtype=object)
        for i, model in enumerate(self.languages):
            rows = np.flatnonzero(family == i)
            best, chance = model.predict(x[rows])
            lang[rows], score[rows] = np.array(model.classes, dtype=object)[best], score[rows] * chance
        return lang, score


def fit(labelled: DataFrame, per_language: int = 600) -> LanguageModel | None:
    """Learn from the columns ``text`` and ``lang``; rows without a language or a letter teach nothing.

    Training takes a random sample of about ``per_language`` texts of each
    language, chosen by a hash of the text.  Tasks turn whole texts into
    frequencies, so the driver holds a few kilobytes of each however long it
    is.  A short piece of each text is learned as well, so that short texts are
    known too.  None if there is nothing to learn from.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*(F.lit(v) for c in counts.items() for v in (c[0], min(1.0, per_language / c[1])))), F.col("lang"))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = [(lang, text.encode()) for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist())
                     if LETTER.search(text)]
            starts = [crc32(data) % max(1, len(data) - PIECE_BYTES) for _, data in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang for lang, _ in found], pa.string()),
                 pa.array([trigram_features([data]).tobytes() for _, data in found], pa.binary()),
                 pa.array([data[at:at + PIECE_BYTES] for at, (_, data) in zip(starts, found)], pa.binary())], ["lang", "whole", "piece"])

    rows = sorted(labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003).select("lang", "text")
                  .mapInArrow(examples, "lang string, whole binary, piece binary").collect())
    if not rows:
        return None
    langs, n = np.array([r["lang"] for r in rows] * 2, dtype=object), len(rows)
    # One array takes all frequencies, and the collected rows go before training: copies would be most of the driver's memory.
    x = np.empty((2 * n, DIMENSIONS), dtype=np.float32)
    for i, r in enumerate(rows):
        x[i] = np.frombuffer(r["whole"], dtype=np.float32)
    pieces = [bytes(r["piece"]) for r in rows]
    del rows, r
    for i in range(0, n, ROWS_AT_ONCE):
        x[n + i:n + min(n, i + ROWS_AT_ONCE)] = trigram_features(pieces[i:i + ROWS_AT_ONCE])
    return LanguageModel(x, langs)


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, from its whole text alone.

    A null text, one without a letter, or a missing model gives ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            texts = part.column("text").to_pylist()
            lang, score = np.full(len(texts), "und", dtype=object), np.zeros(len(texts))
            known = np.array([i for i, t in enumerate(texts) if shared.value and LETTER.search(t)], dtype=int)
            for i in range(0, len(known), ROWS_AT_ONCE):
                some = known[i:i + ROWS_AT_ONCE]
                lang[some], score[some] = shared.value.predict([texts[k].encode() for k in some])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(lang, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return keyed(docs).select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
