"""Near-duplicate embeddings: exact cosine links within each label.

Vectors are turned so that their first coordinates hold most variance (PCA) and
dealt to tiles, cells of a tree that halves those coordinates.  Two tiles meet
only if their cells are close enough for a link.  A meeting adds up products
over the leading coordinates first, bounds the rest by the vectors' remaining
lengths, and drops every pair that can no longer reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import saved, whole_groups
from tidemill.llm.components import connected, local_groups

TILE_ROWS = 2048
SAMPLE_ROWS = 20_000
LEADING = 8
SLACK = 1e-9                # rounding of turned coordinates; pairs this close to the threshold get the full product


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Axes of the unit vectors, the one with most variance first, from sums over all rows."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = unit(matrix(batch.column("vector"), size))
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["products"])

    sums = vectors.select("vector").mapInArrow(products, "products array<double>").select(F.posexplode("products")).groupBy("pos").agg(F.sum("col").alias("sum")).toPandas()
    total = np.zeros(size * size)
    total[sums["pos"]] = sums["sum"]
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def unit(x: np.ndarray) -> np.ndarray:
    x = x / np.maximum(np.abs(x).max(1, keepdims=True), 1e-300)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


class Tiles:
    """Cells that halve the leading coordinates of a sample in turn; each cell is a box, open at the rim."""

    def __init__(self, sample: np.ndarray, count: int):
        self.low, self.high = [], []
        dims = min(LEADING, sample.shape[1])
        self._split(sample[:, :dims], np.full(dims, -np.inf), np.full(dims, np.inf), count, 0)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _split(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray, count: int, depth: int) -> None:
        if count <= 1 or len(rows) < 2:
            self.low.append(low)
            self.high.append(high)
            return
        d = depth % len(low)
        cut = np.median(rows[:, d])
        below, above = high.copy(), low.copy()
        below[d] = above[d] = cut
        self._split(rows[rows[:, d] < cut], low, below, count // 2, depth + 1)
        self._split(rows[rows[:, d] >= cut], above, high, count - count // 2, depth + 1)

    def distances(self, x: np.ndarray) -> np.ndarray:
        """The distance of each row to each cell; 0 inside."""
        x = x[:, None, :self.low.shape[1]]
        return np.sqrt((np.maximum(np.maximum(self.low - x, x - self.high), 0) ** 2).sum(2))

    def home(self, x: np.ndarray) -> np.ndarray:
        x = x[:, None, :self.low.shape[1]]
        return ((x >= self.low) & (x < self.high)).all(2).argmax(1)


def linked_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of ``x`` and ``y`` (unit vectors in turned coordinates) whose cosine may reach the threshold."""
    dims = x.shape[1]
    steps = [0, *(s for s in (LEADING, 4 * LEADING) if s < dims), dims]
    rest = [(np.sqrt((x[:, s:] ** 2).sum(1)), np.sqrt((y[:, s:] ** 2).sum(1))) for s in steps[1:]]
    for start in range(0, len(x), 256):
        some = x[start:start + 256]
        total = some[:, :steps[1]] @ y[:, :steps[1]].T
        a, b = np.nonzero(total + np.outer(rest[0][0][start:start + 256], rest[0][1]) >= threshold - SLACK)
        total = total[a, b]
        for low, high, (of_x, of_y) in zip(steps[1:], steps[2:], rest[1:]):
            total = total + np.einsum("ij,ij->i", some[a, low:high], y[b, low:high])
            open_ = total + of_x[start + a] * of_y[b] >= threshold - SLACK
            a, b, total = a[open_], b[open_], total[open_]
        yield start + a, b


def linked(embeddings: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links between vectors of the same label whose cosine is at least ``threshold``.

    One row per input row: ``vec_id``, ``n_links`` (vectors linked directly),
    ``component_id`` (the smallest vec_id reachable, itself included) and
    ``kept`` (whether that is the vector itself).  Vectors with a null label, and
    those that are null, empty, zero or hold a null or non-finite component, link
    with nothing; so do vectors of different lengths.  Equal vectors are compared once for
    all and count as links of each other.  An empty table gives an empty result.
    """
    label, vector = F.col("label"), F.col("vector")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(vector, lambda v: v != 0)
    distinct = saved(rows.where(label.isNotNull() & F.coalesce(sound, F.lit(False)))
                     .groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("n")))
    met = [_meetings(distinct.where(F.size("vector") == size), size, threshold)
           for (size,) in distinct.select(F.size("vector")).distinct().collect()]
    if not met:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = met[0]
    for more in met[1:]:
        links = links.unionByName(more)
    links = saved(links)
    found = (distinct.join(links.groupBy("first").agg(F.sum("links").alias("links")), "first", "left")
             .join(connected(links.select(F.col("first").alias("a"), F.col("to").alias("b"))), F.col("first") == F.col("node"), "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
                     F.coalesce("component", "first").alias("component")))
    component = F.coalesce("component", "vec_id")
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))


def _meetings(distinct: DataFrame, size: int, threshold: float) -> DataFrame:
    """``first``, ``links`` and ``to``: what each vector is linked to in each meeting of two tiles, and one end of it."""
    axes = principal_axes(distinct, size)
    counts = {r["label"]: r["count"] for r in distinct.groupBy("label").count().where(F.col("count") > TILE_ROWS).collect()}
    share = min(1.0, SAMPLE_ROWS / max(1, sum(counts.values())))
    sample = distinct.where(F.col("label").isin(list(counts)) & (F.pmod(F.xxhash64("vector"), F.lit(1_000_003)) < share * 1_000_003)
                            ).select("label", "vector").toPandas() if counts else pd.DataFrame({"label": [], "vector": []})
    tiles = {lab: Tiles(unit(np.stack(part)) @ axes, -(-counts[lab] // TILE_ROWS)) for lab, part in sample.groupby("label")["vector"]}
    context = distinct.sparkSession.sparkContext
    plan, radius = context.broadcast((axes, tiles)), np.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each vector to its own tile, and to the meeting of that tile with every other one within reach."""
        axes, tiles = plan.value
        for batch in (b.slice(i, 2048) for b in batches for i in range(0, b.num_rows, 2048)):
            turned, labels = unit(matrix(batch.column("vector"), size)) @ axes, np.array(batch.column("label").to_pylist(), dtype=object)
            row, home, other = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0, int)]
            for lab in set(labels):
                of_label = np.flatnonzero(labels == lab)
                if lab not in tiles:
                    near, at = np.ones((len(of_label), 1), dtype=bool), np.zeros(len(of_label), dtype=int)
                else:
                    near, at = tiles[lab].distances(turned[of_label]) <= radius, tiles[lab].home(turned[of_label])
                    near[np.arange(len(at)), at] = True
                a, b = np.nonzero(near)
                row.append(of_label[a])
                home.append(at[a])
                other.append(b)
            row, home, other = map(np.concatenate, (row, home, other))
            some = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(home), pa.array(other)], [*some.schema.names, "home", "other"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        axes = plan.value[0]
        for several in whole_groups(batches, "meeting"):
            keys = several["meeting"].to_numpy()
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                group = several.slice(start, end - start)
                raw = matrix(group["vector"].combine_chunks(), size)
                first, n, home = (group[c].to_numpy() for c in ("first", "n", "home"))
                here, there = np.flatnonzero(home == home.min()), np.flatnonzero(home == home.max())
                if home.min() == home.max() and group["other"][0].as_py() != home[0]:
                    continue                                                  # the other tile sent nothing
                scaled = raw / np.abs(raw).max(1, keepdims=True)
                length, turned = np.sqrt((scaled * scaled).sum(1)), unit(raw) @ axes
                links, groups = np.zeros(len(raw), dtype=np.int64), np.arange(len(raw))
                for a, b in linked_pairs(turned[here], turned[there], threshold):
                    a, b = here[a], there[b]
                    a, b = (a[a < b], b[a < b]) if here[0] == there[0] else (a, b)
                    sure = np.einsum("ij,ij->i", scaled[a], scaled[b]) / (length[a] * length[b]) >= threshold
                    a, b = a[sure], b[sure]
                    np.add.at(links, a, n[b])
                    np.add.at(links, b, n[a])
                    groups = local_groups(len(raw), np.r_[np.arange(len(raw)), a], np.r_[groups, b])
                tied = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(first[tied]), pa.array(links[tied]), pa.array(first[groups[tied]])],
                                                 ["first", "links", "to"])

    kind = distinct.schema["label"].dataType.simpleString()
    dealt = distinct.mapInArrow(deal, f"label {kind}, vector array<double>, first long, n long, home long, other long")
    meeting = F.xxhash64("label", F.least("home", "other"), F.greatest("home", "other"))
    return (dealt.withColumn("meeting", meeting).drop("label").repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(meet, "first long, links long, to long"))
