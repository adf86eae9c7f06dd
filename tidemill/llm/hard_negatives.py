"""Hard negatives: for an anchor and one of its nearest rows of the same label, the nearest rows of other labels that stay a margin below it.

Every vector is turned by one random rotation and coded by the signs of its
coordinates, then by the signs of what that code leaves over, and so on.  A code
is stored with its alignment to the vector, and the length of the last rest.
An anchor's product with a code is a sum of bit counts.  By the Cauchy-Schwarz
inequality the true product lies within the lengths of the rests around that
estimate, so a row outside the wanted range can be left out for certain.  All
others get their exact integer product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.llm.common import saved
from tidemill.session import new_run_id, work_path

LEVELS = 4                      # sign codes of each vector
QUERY_BITS = 8                  # of each coordinate of a turned anchor
BLOCK_BYTES = 4 << 20           # of anchors looked for in one pass over the table
PAIRS_AT_ONCE = 1 << 19
LONGEST = 2.0 ** 31             # products of shorter vectors fit a long


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, from ``size`` dimensions to the next multiple of 64."""
    full = -(-size // 64) * 64
    return np.linalg.qr(np.random.default_rng(11).standard_normal((full, full)))[0][:size]


def packed(positive: np.ndarray) -> np.ndarray:
    """Rows of booleans as 64-bit words."""
    return np.packbits(positive, axis=1).view(np.uint64)


def sign_codes(turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sign words of each level, their alignments, and the length of what all levels leave over."""
    rest, words, alignments = turned.copy(), [], []
    for _ in range(LEVELS):
        words.append(packed(rest >= 0))
        alignments.append(np.abs(rest).mean(1))
        rest -= np.where(rest >= 0, 1, -1) * alignments[-1][:, None]
    return np.stack(words, 1), np.stack(alignments, 1), np.sqrt((rest * rest).sum(1))


@dataclass(frozen=True)
class Anchors:
    """Anchors of one pass, prepared for estimates: bit planes of their turned coordinates, rounded to ``step``."""

    vectors: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    planes: np.ndarray              # bit, anchor, word
    totals: np.ndarray              # of the rounded coordinates
    step: np.ndarray
    length: np.ndarray
    lost: np.ndarray                # length of what rounding leaves over

    @classmethod
    def of(cls, vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Anchors:
        turned = vectors.astype(float) @ rotation(vectors.shape[1])
        half = 1 << (QUERY_BITS - 1)
        step = np.maximum(np.abs(turned).max(1), 1e-300) / (half - 1)
        whole = np.rint(turned / step[:, None]).astype(np.int64)
        planes = np.stack([packed((whole + half) >> bit & 1) for bit in range(QUERY_BITS)])
        return cls(vectors, ids, labels, planes, whole.sum(1), step, np.sqrt((turned * turned).sum(1)),
                   np.sqrt(((turned - whole * step[:, None]) ** 2).sum(1)))

    def estimates(self, words: np.ndarray, alignments: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Products of every anchor with every coded row, and how far the true ones may lie from them."""
        total = np.zeros((len(self.ids), len(words)))
        for level in range(words.shape[1]):
            code = words[None, :, level]
            # the sum of the coordinates where the code is positive, from one bit count a plane
            above = np.bitwise_count(code).sum(2, dtype=np.int32) * -(1 << (QUERY_BITS - 1))
            above = np.repeat(above, len(self.ids), axis=0)
            for bit, plane in enumerate(self.planes):
                above += np.bitwise_count(code & plane[:, None]).sum(2, dtype=np.int32) << bit
            total += (2 * above - self.totals[:, None]) * alignments[None, :, level]
        coded = np.sqrt(self.planes.shape[2] * 64) * alignments.sum(1)
        within = self.lost[:, None] * coded + self.length[:, None] * rest
        return total * self.step[:, None], within * (1 + 1e-9) + 1e-9 * self.length[:, None] * (coded + rest)


class Best:
    """The ``k`` greatest scores of each query so far, ties by the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.id, self.score = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.least = np.full(queries, -np.inf)

    def hopeful(self, estimate: np.ndarray, within: np.ndarray, possible: np.ndarray, certain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs that may still be among the best: as good as the k-th best so far, and as k rows that count for certain."""
        least = self.least
        if estimate.shape[1] >= self.k:
            sure = np.where(certain, estimate - within, -np.inf)
            least = np.maximum(least, np.partition(sure, -self.k, axis=1)[:, -self.k])
        return np.nonzero(possible & (estimate + within >= least[:, None]))

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(both) for both in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.least[query[last]] = score[last]
        self.query, self.id, self.score = query[rank < self.k], ids[rank < self.k], score[rank < self.k]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(self.query), pa.array(self.id), pa.array(self.score)], ["query", "id", "score"])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def coded_rows(rows: DataFrame, size: int) -> DataFrame:
    """The rows with their sign codes, alignments and rest."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for batch in (b.slice(i, 4096) for b in batches for i in range(0, b.num_rows, 4096)):
            words, alignments, rest = sign_codes(_matrix(batch.column("vector"), size) @ turn)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(rest) + 1) * (v.size // len(rest)), pa.int32()), v.ravel())
                     for v in (words.view(np.int64), alignments)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *lists, pa.array(rest)], [*batch.schema.names, "words", "alignments", "rest"])

    return rows.mapInArrow(code, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in rows.schema)}, words array<long>, alignments array<double>, rest double")


def hard_negatives(items: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """The hardest acceptable negatives of every anchor and positive.

    ``items`` has ``vec_id``, ``label`` and ``vector``, whole numbers; other columns are
    ignored.  A row's score is its product with the anchor, and higher scores come first,
    ties by smaller vec_id.  An anchor's positives are the first rows of its label, its own
    id aside.  For each, the first rows of another label follow whose score is between
    ``low`` and ``high`` percent of the positive's.  Result: ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``; a positive
    without such rows has no line.

    Rows with a null id or label, or a vector that is null, empty, holds a null or is 2^31
    long or longer, take no part.  Rows repeated in full count once; rows that share only an
    id are anchors and candidates of their own.  Vectors of the most common length are
    compared (of equally common ones the longest).

    Anchors come in blocks of ``BLOCK_BYTES``, each compared with the whole table in two
    passes.  No row is shuffled for that: a task returns its own best rows only.
    """
    sound = F.forall("vector", lambda v: v.isNotNull()) & (F.aggregate("vector", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")) < LONGEST ** 2)
    rows = (items.select(F.col("vec_id").cast("long"), "label", F.col("vector").cast("array<long>"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & F.coalesce(sound, F.lit(False))).distinct())
    rows = saved(rows)
    lengths = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("anchor").alias("anchors")).orderBy(F.desc("n"), F.desc("size")).first()
    spark, folder = rows.sparkSession, work_path(rows.sparkSession, "hard_negatives", new_run_id())
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if lengths is None or not lengths["anchors"]:
        return spark.createDataFrame([], schema)
    size = lengths["size"]
    index = saved(coded_rows(rows.where(F.size("vector") == size), size))
    blocks = -(-lengths["anchors"] * size * 8 // BLOCK_BYTES)
    block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks))
    for number in range(blocks):
        some = index.where(F.col("anchor") & (block == number)).select("vec_id", "label", "vector").toArrow()
        if some.num_rows:
            anchors = Anchors.of(_matrix(some["vector"].combine_chunks(), size), some["vec_id"].to_numpy(), np.array(some["label"].to_pylist()))
            _of_block(index, anchors, size, positives, negatives, low, high).write.parquet(f"{folder}/block={number}")
    return spark.read.schema(schema).parquet(f"{folder}/block=*")


def _of_block(index: DataFrame, anchors: Anchors, size: int, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    spark, count = index.sparkSession, len(anchors.ids)
    shared = spark.sparkContext.broadcast(anchors)
    near = best_rows(index, shared, size, positives)
    found = near.orderBy("query", "rank").toPandas()            # ``positives`` rows an anchor
    wanted = np.full((positives, count), -1)                    # the score of each positive; below 0 no row is in range
    wanted[found["rank"] - 1, found["query"]] = found["score"]
    chosen = best_rows(index, shared, size, negatives, wanted, low, high)
    place = F.col("query") % count
    of_anchor = spark.createDataFrame([(q, int(i)) for q, i in enumerate(anchors.ids)], "query int, anchor_id long")
    of_positive = spark.createDataFrame(found.assign(query=found["query"] + (found["rank"] - 1) * count)[["query", "id", "score"]],
                                        "query long, positive_id long, positive_score long")
    return (chosen.join(F.broadcast(of_positive), "query").withColumn("query", place).join(F.broadcast(of_anchor), "query")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


def best_rows(index: DataFrame, shared, size: int, k: int, wanted: np.ndarray | None = None, low: int = 0, high: int = 0) -> DataFrame:
    """``query``, ``rank``, ``id`` and ``score`` of the best rows of each query.

    Without ``wanted`` a query is an anchor, looking among the other rows of its label.
    With it, there is one for each entry, looking among rows of other labels for scores
    from ``low`` to ``high`` percent of the entry.
    """
    aims = index.sparkSession.sparkContext.broadcast(wanted)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, wanted = shared.value, aims.value
        count = len(anchors.ids)
        best = [Best(count, k) for _ in range(1 if wanted is None else len(wanted))]
        step = max(1, PAIRS_AT_ONCE // count)
        for batch in (b.slice(i, step) for b in batches for i in range(0, b.num_rows, step)):
            ids, vectors = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), size)
            words = _matrix(batch.column("words"), LEVELS * (-(-size // 64))).view(np.uint64).reshape(len(ids), LEVELS, -1)
            estimate, within = anchors.estimates(words, _matrix(batch.column("alignments"), LEVELS), batch.column("rest").to_numpy())
            same = anchors.labels[:, None] == np.array(batch.column("label").to_pylist())
            if wanted is None:
                right = same & (anchors.ids[:, None] != ids)
                anchor, row = best[0].hopeful(estimate, within, right, right)
                best[0].add(anchor, ids[row], np.einsum("ij,ij->i", anchors.vectors[anchor], vectors[row]))
                continue
            for aim, of_aim in zip(wanted, best):
                least, most = (aim * low / 100)[:, None], (aim * high / 100)[:, None]
                possible = ~same & (estimate + within >= least) & (estimate - within <= most)
                certain = ~same & (estimate - within >= least) & (estimate + within <= most)
                anchor, row = of_aim.hopeful(estimate, within, possible, certain)
                score = np.einsum("ij,ij->i", anchors.vectors[anchor], vectors[row])
                fits = (aim[anchor] * low <= 100 * score) & (100 * score <= aim[anchor] * high)
                of_aim.add(anchor[fits], ids[row[fits]], score[fits])
        for number, of_aim in enumerate(best):
            of_aim.query = of_aim.query + number * count
            yield of_aim.batch()

    first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (index.mapInArrow(search, "query long, id long, score long")
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k))
