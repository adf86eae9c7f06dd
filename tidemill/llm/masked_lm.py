"""Document scores by masked pseudo-likelihood.

A small network sees two words on either side of a hidden one and predicts it;
the sum of these log-probabilities over all words scores a document.  Every word
has a vector of its own where it is seen, and a path of its own through a binary
tree (frequent words near the root) where it is predicted.  At each fork the
context decides, so the probabilities of all words add up to one.

The network is trained inside Spark tasks on every word of all documents, each
hidden once, and the tasks' changes are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import keyed, saved, text_slices
from tidemill.llm.words import split_words, word_hashes

SLOTS = 1 << 19             # words that share a slot share their vectors
SIDES = (-2, -1, 1, 2)
WIDTH = 16                  # numbers in a vector; one more holds a fork's bias
ROUNDS = 2                  # in each, one of so many successive words is hidden
RATE = 0.3
BATCH = 4096
WORDS_AT_ONCE = 1 << 13
MOST_SURE = 12.0            # log-odds at one fork
WORDS_PER_TASK = 8_000_000
PRODUCT_ROWS = 256          # larger products would start threads beside the task's own
BLOCK = 64                  # rows of weights that travel together


def hashed_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``slots``, the slots of all words of the text in order."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words, starts = split_words(part.column("text"))
            slots = (word_hashes(words) % np.uint64(SLOTS)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(slots))],
                                             ["doc_id", "slots"])

    return keyed(docs).select("doc_id", "text").mapInArrow(split, "doc_id long, slots array<int>")


def slots_and_starts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All slots of a batch, and where each text's begin (one more entry at the end)."""
    lists = batch.column("slots")
    starts = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), starts - starts[0]


def slot_counts(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The slots in use and how many words of all documents fall into each."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, dtype=np.int64)
        for batch in batches:
            total += np.bincount(slots_and_starts(batch)[0], minlength=SLOTS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "n"])

    found = words.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    return found["slot"].to_numpy(), found["n"].to_numpy()


def rows_at(rows: np.ndarray, at: np.ndarray | slice) -> np.ndarray:
    """``rows[at]``, without a copy where ``at`` means all."""
    return rows if isinstance(at, slice) else rows.take(at, 0)


def code_tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Huffman's tree over leaves with ascending ``counts``: each node's parent (-1 at the root), side (0 or 1) and count."""
    n = len(counts)
    weight, parent, side = counts.tolist(), [-1] * (2 * n - 1), [0] * (2 * n - 1)
    leaf, fork = 0, n
    for new in range(n, 2 * n - 1):
        total = 0
        for which in (0, 1):
            if leaf < n and (fork >= new or weight[leaf] <= weight[fork]):
                child, leaf = leaf, leaf + 1
            else:
                child, fork = fork, fork + 1
            parent[child], side[child] = new, which
            total += weight[child]
        weight.append(total)
    return np.array(parent, np.int32), np.array(side, np.int8), np.array(weight, np.float64)


def hidden_words(starts: np.ndarray, turn: int) -> np.ndarray:
    """The positions of the words hidden in round ``turn``: over all rounds, each word of each text once."""
    place = np.arange(starts[-1]) - np.repeat(starts[:-1], np.diff(starts))
    return np.flatnonzero(place % ROUNDS == turn)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` in the task's own thread."""
    return np.concatenate([a[i:i + PRODUCT_ROWS] @ b for i in range(0, len(a), PRODUCT_ROWS)])


class MaskedModel:
    """The tree and the weights: one row for each word, then each fork, the void beyond a text, and the hidden layer."""

    def __init__(self, slots: np.ndarray, counts: np.ndarray, seed: int = 1):
        order = np.lexsort((slots, counts))
        self.leaf_of = np.zeros(SLOTS, np.int32)                               # leaf 0 is for words never seen
        self.leaf_of[slots[order]] = np.arange(1, len(slots) + 1)
        self.parent, self.side, weight = code_tree(np.r_[1, counts[order]])
        words = len(slots) + 1
        self.void = len(self.parent)
        self.layer = slice(self.void + 1, self.void + 1 + len(SIDES) * WIDTH)
        random = np.random.default_rng(seed)
        self.weights = random.normal(0, 0.25, (self.layer.stop + 1, WIDTH + 1)).astype(np.float32)
        self.weights[words:self.void] = 0
        # Without a context, every fork gives its sides their shares of the corpus.
        child = np.flatnonzero(self.parent >= 0)
        np.add.at(self.weights[:, WIDTH], self.parent[child], np.log(weight[child]) * (2 * self.side[child] - 1))

    def __getstate__(self) -> dict:
        """Tasks receive the weights in half precision, as every executor stores a copy."""
        return self.__dict__ | {"weights": self.weights.astype(np.float16)}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state, weights=state["weights"].astype(np.float32))

    def context(self, leaves: np.ndarray, starts: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The words beside those at the positions ``at``, one column per side."""
        text = np.searchsorted(starts, at, side="right")
        low, high = starts[text - 1], starts[text]
        return np.stack([np.where((at + s >= low) & (at + s < high), leaves[np.clip(at + s, 0, len(leaves) - 1)], self.void)
                         for s in SIDES], axis=1)

    def hidden(self, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the network sees, and its hidden layer with a constant 1 for the forks' biases."""
        seen = self.weights.take(beside, 0)[:, :, :WIDTH].reshape(len(beside), -1)
        layer = self.weights[self.layer, :WIDTH]
        inner = np.tanh(product(seen, layer) + self.weights[-1, :WIDTH])
        return seen, np.c_[inner, np.ones(len(inner), np.float32)]

    def forks(self, leaves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """From the leaves up to the root: which words still have a fork above them (a slice while all do), the fork, and the side they are on."""
        at, node = slice(None), leaves
        while True:
            above = self.parent.take(node)
            on = np.flatnonzero(above >= 0)
            if not len(on):
                return
            if len(on) < len(node):
                at = on if isinstance(at, slice) else at.take(on)
                node, above = node.take(on), above.take(on)
            yield at, above, self.side.take(node)
            node = above

    def score(self, slots: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The summed log-probability of each text's words."""
        leaves, odds = self.leaf_of[slots], np.ones(len(slots))                # one in how many
        for i in range(0, len(slots), WORDS_AT_ONCE):
            some = np.arange(i, min(i + WORDS_AT_ONCE, len(slots)))
            part = odds[i:i + WORDS_AT_ONCE]
            inner = self.hidden(self.context(leaves, starts, some))[1]
            for at, fork, side in self.forks(leaves[some]):
                lean = np.einsum("ij,ij->i", rows_at(inner, at), self.weights.take(fork, 0))
                lean *= 1 - 2 * side
                part[at] *= 1 + np.exp(np.minimum(lean, MOST_SURE, out=lean), out=lean)
        return -np.diff(np.r_[0.0, np.cumsum(np.log(odds))][starts])

    def train(self, slots: np.ndarray, starts: np.ndarray, turn: int, random: np.random.Generator, squares: np.ndarray) -> None:
        """Gradient descent on the words hidden in round ``turn``; ``squares`` slows down rows that changed much (Adagrad)."""
        leaves = self.leaf_of[slots]
        chosen = random.permutation(hidden_words(starts, turn))
        for i in range(0, len(chosen), BATCH):
            some = chosen[i:i + BATCH]
            beside = self.context(leaves, starts, some)
            seen, inner = self.hidden(beside)
            back = self.learn_forks(leaves[some], inner, squares)[:, :WIDTH] * (1 - inner[:, :WIDTH] ** 2)
            to_seen = product(back, self.weights[self.layer, :WIDTH].T).reshape(-1, WIDTH)
            to_layer = sum(seen[k:k + PRODUCT_ROWS].T @ back[k:k + PRODUCT_ROWS] for k in range(0, len(seen), PRODUCT_ROWS))
            order = np.argsort(beside, axis=None, kind="stable")
            row = beside.ravel()[order]
            first = np.flatnonzero(np.diff(row, prepend=-1))
            self.change(row[first], np.add.reduceat(np.ascontiguousarray(to_seen.take(order, 0).T), first, axis=1).T, squares)
            self.change(np.arange(self.layer.start, len(self.weights)), np.r_[to_layer, back.sum(0, keepdims=True)], squares)

    def learn_forks(self, leaves: np.ndarray, inner: np.ndarray, squares: np.ndarray) -> np.ndarray:
        """One step for all forks above ``leaves``, given the hidden layer; returns how that layer should change.

        Words are put in the order of the tree, so that those below one fork are neighbours on every level.
        """
        steps = [(np.arange(len(leaves))[at], fork, side) for at, fork, side in self.forks(leaves)]
        depth = np.zeros(len(leaves), np.int64)
        for at, _, _ in steps:
            depth[at] += 1
        forks, sides = np.zeros((len(steps), len(leaves)), np.int32), np.zeros((len(steps), len(leaves)), np.int8)
        for i, (at, fork, side) in enumerate(steps, 1):
            forks[depth[at] - i, at], sides[depth[at] - i, at] = fork, side
        order = np.lexsort(sides[::-1])
        back = np.zeros_like(inner)
        for level in range(len(steps)):
            order = order[depth[order] > level]
            fork = forks[level, order]
            first = np.flatnonzero(np.diff(fork, prepend=-1))
            weights, above = self.weights.take(fork, 0), inner.take(order, 0)
            error = (1 / (1 + np.exp(-np.einsum("ij,ij->i", above, weights))) - sides[level, order]).astype(np.float32)
            weights *= error[:, None]
            back[order] += weights
            self.change(fork[first], np.add.reduceat(np.multiply(above.T, error, order="C"), first, axis=1).T, squares)
        return back

    def change(self, row: np.ndarray, change: np.ndarray, squares: np.ndarray) -> None:
        """Move the weights of each ``row``, named once, against ``change``."""
        total = squares.take(row) + np.einsum("ij,ij->i", change, change) / (WIDTH + 1)
        squares[row] = total
        moved = self.weights.take(row, 0)
        moved[:, :change.shape[1]] -= change * (RATE / np.sqrt(total + 1e-8))[:, None]
        self.weights[row] = moved


def trained(words: DataFrame) -> MaskedModel:
    """Count all words, then train on every word of every document.

    Each task starts a round with the shared weights.  Of every row of weights
    the changes are averaged over the tasks that changed it; they are added up in
    Spark, and only their averages come to the driver.
    """
    slots, counts = slot_counts(words)
    model = MaskedModel(slots, counts)
    parts = words.coalesce(max(1, int(counts.sum()) // WORDS_PER_TASK))
    for turn in range(ROUNDS):
        shared = words.sparkSession.sparkContext.broadcast(model)

        def train(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            mine, random = shared.value, np.random.default_rng(turn)
            before, squares = mine.weights, np.zeros(len(mine.weights), np.float32)
            mine.weights = before.copy()
            for batch in batches:
                mine.train(*slots_and_starts(batch), turn, random, squares)
            change, mine.weights = mine.weights - before, before
            # a last column counts the tasks that changed the row
            change = np.c_[change, squares > 0].astype(np.float16)
            change = np.pad(change, ((0, -len(change) % BLOCK), (0, 0))).reshape(-1, BLOCK * (WIDTH + 2))
            used = np.flatnonzero(change.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([change[i].tobytes() for i in used], pa.binary())], ["block", "change"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block, total = None, None
            for batch in batches:
                for b, change in zip(batch.column("block").to_pylist(), batch.column("change")):
                    change = np.frombuffer(change.as_buffer(), np.float16)
                    if b != block:
                        if block is not None:
                            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([total.tobytes()], pa.binary())], ["block", "change"])
                        block, total = b, np.zeros(len(change), np.float32)
                    total += change
            if block is not None:
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([total.tobytes()], pa.binary())], ["block", "change"])

        kind = "block long, change binary"
        sums = parts.mapInArrow(train, kind).repartition("block").sortWithinPartitions("block").mapInArrow(add, kind).toArrow()
        for block, change in zip(sums["block"].to_pylist(), sums["change"]):
            rows = model.weights[block * BLOCK:(block + 1) * BLOCK]
            change = np.frombuffer(change.as_buffer(), np.float32).reshape(BLOCK, -1)[:len(rows)]
            rows += change[:, :-1] / np.maximum(change[:, -1:], 1)
        shared.destroy()
    return model


def scored(words: DataFrame, model: MaskedModel) -> DataFrame:
    """The result of ``pseudo_likelihood`` for words that are hashed already."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, starts = slots_and_starts(batch)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(shared.value.score(slots, starts))],
                                             ["doc_id", "n_words", "log_likelihood"])

    return (words.mapInArrow(score, "doc_id long, n_words long, log_likelihood double")
            .withColumn("per_word", F.try_divide("log_likelihood", "n_words")))


def fit(docs: DataFrame) -> MaskedModel:
    """A model of the texts of ``docs``; null and empty ones teach nothing, and repeated rows count as often as they come."""
    return trained(saved(hashed_words(docs)))


def pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` (summed) and ``per_word`` (its mean) of every row.

    The whole text counts.  Null and empty texts have no word: their sum is 0
    and their mean null.  Repeated rows get the same score each.  Other columns
    are not read.
    """
    return scored(hashed_words(docs), model)


def own_likelihood(docs: DataFrame) -> DataFrame:
    """``pseudo_likelihood`` of ``docs`` by a model of these same texts, whose words are hashed only once."""
    words = saved(hashed_words(docs))
    return scored(words, trained(words))
