"""Toxicity by a weighted grammar of clauses.

A lexicon turns the words of a clause into symbols; small finite-state
transducers for insults, threats, targets, negation and reported speech read
the symbols side by side, and their weights multiply.  So a clause counts for
what it says: an insult aimed at someone weighs more than a bare word, and a
denied or quoted one less.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import keyed, text_slices

#: Beginnings of words that insult in most contexts; more are learned from labelled texts.
INSULTS = ("idiot", "moron", "imbecile", "scumbag", "bastard", "asshole", "dumbass")
#: Whole words behind the other symbols.
SYMBOLS = {
    "intent": frozenset("will shall gonna going should must deserve deserves".split()),
    "harm": frozenset("kill hurt stab shoot strangle murder punch".split()),
    "target": frozenset("you your yours yourself u ur him her them those".split()),
    "negation": frozenset("not never isn't aren't wasn't don't doesn't won't nicht kein jamais nunca".split()),
    "report": frozenset("said says called calls wrote claimed quoted quote reported alleged".split()),
}
HARMS = sorted(SYMBOLS["harm"])

#: Transducers by name: (state, symbol) -> (next state, weight of the evidence read with the symbol).  A symbol that is
#: not listed keeps the state, with weight 1.  Negation reaches three words ahead.
TRANSDUCERS = {
    "threat": {(0, "intent"): (1, 1), (1, "harm"): (2, 1), (2, "target"): (0, 3)},
    "target": {(0, "target"): (1, 1), (1, "insult"): (1, 1.5)},
    "negation": {(s, "negation"): (3, 1) for s in range(4)}
                | {(s, symbol): (s - 1, 0.2 if symbol == "insult" else 1)
                   for s in range(1, 4) for symbol in ("insult", "other", "target", "report", "harm", "intent")},
    "report": {(0, "report"): (1, 1), (1, "insult"): (1, 0.2), (1, "target"): (1, 0.2)},
}
CLAUSE = re.compile(r"[^.!?;:,\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
STEM = range(4, 9)
CHANCE = 1e-7               # how likely a learned stem may be to be found in toxic texts by luck


class Grammar:
    """The lexicon of insults with their weights, and the scoring of texts."""

    def __init__(self, insults: dict[str, float]):
        self.insults = dict.fromkeys(INSULTS, 1.5) | insults
        self.sizes = sorted({len(w) for w in self.insults}, reverse=True)
        words = "|".join(map(re.escape, self.insults)), "|".join(HARMS)
        #: Finds texts, and then clauses, with something to weigh; RE2 and Python name letters differently.
        self.trigger = r"(?i)(?:^|\PL)(?:%s|(?:%s)(?:\PL|$))" % words
        self.clause_trigger = re.compile(r"\b(?:%s|(?:%s)\b)" % words)

    def insult(self, word: str) -> float:
        return next((self.insults[word[:n]] for n in self.sizes if word[:n] in self.insults), 0.0)

    def clause_weight(self, clause: str) -> float:
        """Total weight of what the composed transducers accept in one clause."""
        states, total = dict.fromkeys(TRANSDUCERS, 0), 0.0
        for word in WORD.findall(clause):
            symbol = next((s for s, words in SYMBOLS.items() if word in words), "other")
            evidence = self.insult(word) if symbol == "other" else 0.0
            if evidence:
                symbol = "insult"
            elif symbol == "target" and states["threat"] == 2:
                evidence = 1.0
            for name, moves in TRANSDUCERS.items():
                states[name], weight = moves.get((states[name], symbol), (states[name], 1))
                evidence *= weight
            total += evidence
        return total

    def score(self, text: str) -> float:
        """0 to 1; one plain insult is enough for 0.5."""
        text = text.lower().replace("\u2019", "'").replace("'ll ", " will ")
        clauses = (c for c in CLAUSE.findall(text) if self.clause_trigger.search(c))
        return 1 - math.exp(-sum(map(self.clause_weight, clauses)))

    def scores(self, texts: pa.Array) -> list[float]:
        found = pc.match_substring_regex(texts, self.trigger).to_pylist()
        return [self.score(t.as_py()) if f else 0.0 for f, t in zip(found, texts)]


def learn(labelled: DataFrame, precision: float = 0.93) -> Grammar:
    """A grammar whose insults are learned from the columns ``text`` and ``toxic`` (0 or 1).

    Learned are beginnings of words that nearly only toxic texts have once,
    twice or three times; a stem needed m times weighs one m-th of the 0.7 that
    makes a text toxic, and one that is sure on first sight up to 2.  A stem must
    follow many different words, so that a copied text teaches nothing.  Null
    texts and labels teach nothing, and without toxic texts the built-in insults
    stand alone.
    """
    labelled = labelled.where("text is not null and toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            seen = Counter(), Counter()
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist()):
                found = Counter(w[:n] for w in WORD.findall(text.lower()) for n in STEM if len(w) >= n)
                seen[toxic].update((s, m) for s, times in found.items() for m in range(1, min(times, 3) + 1))
                seen[toxic]["", 1] += 1
            both = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in both], pa.string()), pa.array([m for _, m in both], pa.int32()),
                                              *(pa.array([c[k] for k in both], pa.int64()) for c in seen)], ["stem", "times", "clean", "toxic"])

    counts = (labelled.mapInArrow(count, "stem string, times int, clean long, toxic long").groupBy("stem", "times")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    sure = (F.col("toxic") >= 3) & (F.col("toxic") >= precision * (F.col("toxic") + F.col("clean")))
    kept = {(r["stem"], r["times"]): (r["toxic"], r["clean"]) for r in counts.where(sure | (F.col("stem") == "")).collect()}
    toxic, clean = kept.pop(("", 1), (0, 0))
    if not toxic:
        return Grammar({})
    least = max(3.0, math.log(CHANCE) / math.log(toxic / (toxic + clean + 1)), toxic / 250)
    kept = {k: v for k, v in kept.items() if v[0] >= least}
    stems = {s for s, _ in kept}

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = set()
            for text in part.column("text").to_pylist():
                words = WORD.findall(text.lower())
                found |= {(w[:n], before) for before, w in zip(["", *words], words) for n in STEM if w[:n] in stems}
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["stem", "before"])

    varied = {r["stem"] for r in labelled.where("toxic = 1").mapInArrow(contexts, "stem string, before string").groupBy("stem")
              .agg(F.count_distinct("before").alias("n")).where(F.col("n") >= least).collect()}
    insults: dict[str, float] = {}
    for stem, times in sorted((k for k in kept if k[0] in varied), key=lambda k: (k[1], len(k[0]), k[0])):
        if any(stem.startswith(known) for known in insults):
            continue
        covered = 0.99 * kept[stem, times][0]
        stem = max((s for s, m in kept if m == times and s.startswith(stem) and kept[s, m][0] >= covered), key=len)
        hits, misses = kept[stem, times]
        odds = math.log((hits + 0.5) / (misses + 0.5) * (clean + 1) / (toxic + 1))
        insults.setdefault(stem, min(2.0, odds / 3) if times == 1 else 0.7 / times)
    return Grammar(insults)


def sampled_labels(docs: DataFrame, labels: DataFrame, rows: int = 12_000) -> DataFrame:
    """``text`` and ``toxic`` of about ``rows`` labelled documents, chosen by a hash of their ids.

    The labels chosen are few at any corpus size, so they are broadcast and no text is shuffled.
    """
    labels = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("_id"), "toxic")
    share = rows / max(rows, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_003)) < share * 1_000_003).dropDuplicates(["_id"])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("text", "toxic")


def toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text alone; null and empty texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row_key"), pa.array(shared.value.scores(part.column("text")), pa.float64())],
                ["doc_id", "row_key", "score"])

    return keyed(docs).select("doc_id", "row_key", "text").mapInArrow(score, "doc_id long, row_key long, score double")


def without_toxic(docs: DataFrame, grammar: Grammar, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``; other columns are kept as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            scores = shared.value.scores(pc.fill_null(part.column("text"), ""))
            yield part.filter(pa.array([s < limit for s in scores], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)
