"""Repeated lines: every line that nearly equals an earlier one is removed from its document.

Lines are compared in lower case and without regard to spacing.  Equal lines
are grouped by a hash.  Fingerprints made of the least hashes of their character
runs find candidates for near equality, edit distance verifies them, and of each
connected group one line stays, the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import WHITE, beside, keyed, packed, saved, text_slices, whole_groups
from tidemill.llm.components import connected, local_groups
from tidemill.llm.edits import Lines
from tidemill.llm.words import run_hashes, scrambled, word_hashes

LAST_ID = (1 << 63) - 1
BROADCAST_ROWS = 200_000
PLACE_ROWS = 1_000_000      # of three numbers each
PAIRS_AT_ONCE = 1 << 20
FACTOR = 0x9E3779B97F4A7C15
SHORT = 50
# Run length in bytes, the least and most characters of the lines that use it, and their number of keys.
# The ranges overlap, so that two lines whose lengths differ by a fifth always share one.
RUNS = ((3, 5, SHORT, 10), (12, 40, 1 << 31, 9))
GRAM, GRAM_BITS = 3, 2048
ONE_EDIT = 10               # shorter lines may differ in one character only
ORDERS = scrambled(np.arange(1, 1 + max(keys for *_, keys in RUNS), dtype=np.uint64)) | np.uint64(1)


def run_keys(lines: pa.Array, length: int, keys: int) -> np.ndarray:
    """``keys`` keys for each line of at least ``length`` bytes.

    Each joins the least run hash before a point near the middle of the line
    with the least one after it, in a random order.  So a single phrase that two
    other lines have in common does not bring them together.
    """
    size = pc.binary_length(lines).to_numpy().astype(np.int64)
    data = np.frombuffer(b"".join(lines.cast(pa.binary()).to_pylist()), dtype=np.uint8)
    hashes = np.r_[run_hashes(data.astype(np.uint64) + np.uint64(1), length, FACTOR), np.uint64(0)]
    stop = np.cumsum(size) - length + 1
    start, runs = stop + length - 1 - size, size - length + 1
    found = []
    for i, order in enumerate(ORDERS[:keys]):
        middle = start + np.minimum(np.maximum(runs * (3 + i % 3) // 8, 1), runs)
        least = np.minimum.reduceat(hashes * order, np.c_[start, middle, stop].ravel())
        found.append(scrambled(least[::3] * np.uint64(FACTOR) + least[1::3] + order))
    return np.array(found).T


def line_keys(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys that nearly equal lines are likely to share: the positions of their lines, and the keys."""
    size = pc.utf8_length(lines).to_numpy()
    at, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for length, least, most, count in RUNS:
        some = np.flatnonzero((size >= least) & (size <= most))
        if len(some):
            at.append(np.repeat(some, count))
            keys.append(run_keys(lines.take(pa.array(some)), length, count).ravel())
    # Lines one edit apart are equal once a character is left out of one or both.
    some = np.flatnonzero((size >= RUNS[0][1] - 1) & (size < ONE_EDIT))
    for i, line in zip(some.tolist(), lines.take(pa.array(some)).to_pylist()):
        found = {line, *(line[:k] + line[k + 1:] for k in range(len(line)))}
        at.append(np.full(len(found), i))
        keys.append(np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found)))
    return np.concatenate(at), np.concatenate(keys)


def gram_bits(lines: pa.Array) -> np.ndarray:
    """Which runs of ``GRAM`` characters each line has, as bits; one edit changes at most ``2 * GRAM`` of them."""
    rows = []
    for i in range(0, len(lines), 1 << 13):
        some = lines.slice(i, 1 << 13).to_pylist()
        size = np.fromiter(map(len, some), np.int64, len(some))
        points = np.frombuffer("".join(some).encode("utf-32-le"), np.uint32).astype(np.uint64)
        hashes = run_hashes(points + np.uint64(1), GRAM, FACTOR)
        text = np.repeat(np.arange(len(some)), size)[:len(hashes)]
        inside = np.arange(len(hashes)) + GRAM <= np.cumsum(size)[text]
        bits = np.zeros((len(some), GRAM_BITS), bool)
        bits[text[inside], (hashes % np.uint64(GRAM_BITS)).astype(np.int64)[inside]] = True
        rows.append(np.packbits(bits, axis=1).view(np.uint64))
    return np.concatenate(rows)


def repeated_lines(docs: DataFrame, similarity: float) -> DataFrame:
    """``row_key`` and ``lines``, the positions of the lines to remove, for rows that have such."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            lists = pc.split_pattern(part.column("text"), "\n")
            begin = lists.offsets.to_numpy().astype(np.int64)
            begin -= begin[0]
            texts = pc.ascii_trim(pc.replace_substring_regex(pc.utf8_lower(lists.flatten()), WHITE + "+", " "), " ")
            lines = np.flatnonzero(pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
            texts = texts.take(pa.array(lines))
            whole = word_hashes(texts)
            # Keys come with one of equal lines, so that a common line adds few.
            first = np.unique(whole, return_index=True)[1]
            owner, keys = line_keys(texts.take(pa.array(first)))
            owner = first[owner]
            order = np.argsort(owner, kind="stable")
            ends = np.r_[0, np.cumsum(np.bincount(owner, minlength=len(lines)))].astype(np.int32)
            text = np.searchsorted(begin, lines, side="right") - 1
            at = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [part.column("order").take(at), part.column("row_key").take(at), pa.array((lines - begin[text]).astype(np.int32)),
                 pa.array(whole.view(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[order].view(np.int64)))],
                ["order", "row_key", "line", "whole", "keys"])

    lines = saved(docs.select("order", "row_key", "text")
                  .mapInArrow(prints, "order long, row_key long, line int, whole long, keys array<long>"))
    place = F.struct("order", "row_key", "line")
    shared = saved(lines.select(F.explode("keys").alias("key"), "whole").repartition("key").sortWithinPartitions("key")
                   .mapInArrow(_in_company, "key long, whole long"))
    # Most lines come once and share no key: they stay, and need not be looked at again.
    candidates = shared.select("whole").distinct().withColumn("candidate", F.lit(True))
    distinct = saved(lines.groupBy("whole").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                     .join(candidates, "whole", "left").where("n > 1 OR candidate").drop("candidate"))

    # First each line meets only one of those that share a key, so that links stay as few as lines.
    links = saved(_met(shared).distinct())
    texts = _texts(docs, distinct, links)
    near = _compared(texts, links, similarity)
    known = connected(near).toDF("whole", "group")
    # Keys whose lines are in several groups by now: their lines are compared until no two groups are left to join.
    apart = saved(shared.join(known, "whole", "left").select("key", "whole", F.coalesce("group", "whole").alias("group"))
                  .repartition("key").sortWithinPartitions("key").mapInArrow(_in_groups, "key long, whole long, group long"))
    # Only the groups found before are joined up by these links, not their lines once more.
    joined = connected(_joined(apart.join(texts, "whole"), similarity))
    known = (known.join(joined, F.col("group") == F.col("node"), "left").select("whole", F.coalesce("component", "group").alias("group"))
             .unionByName(joined.select(F.col("node").alias("whole"), F.col("component").alias("group"))).dropDuplicates(["whole"]))

    groups = distinct.join(known, "whole", "left").withColumn("group", F.coalesce("group", "whole"))
    stays = groups.groupBy("group").agg(F.min("first").alias("stays"), F.sum("n").alias("all")).where("all > 1").drop("all")
    repeated = saved(groups.join(stays, "group").select("whole", "stays"))
    return saved(beside(lines.drop("keys"), repeated, "whole", "inner", BROADCAST_ROWS).where(place != F.col("stays"))
                 .groupBy("row_key").agg(F.collect_set("line").alias("lines")))


def _in_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct rows whose ``key`` belongs to more than one line."""
    for part in whole_groups(batches, "key"):
        key, whole = part["key"].to_numpy(), part["whole"].to_numpy()
        order = np.lexsort((whole, key))
        key, whole = key[order], whole[order]
        new = np.r_[True, (key[1:] != key[:-1]) | (whole[1:] != whole[:-1])]
        key, whole = key[new], whole[new]
        same = key[1:] == key[:-1]
        kept = np.r_[False, same] | np.r_[same, False]
        yield pa.RecordBatch.from_arrays([pa.array(key[kept]), pa.array(whole[kept])], ["key", "whole"])


def _in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows whose ``key`` belongs to more than one group."""
    for part in whole_groups(batches, "key"):
        key, group = part["key"].to_numpy(), part["group"].to_numpy()
        start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        several = np.minimum.reduceat(group, start) != np.maximum.reduceat(group, start)
        kept = pa.array(np.repeat(several, np.diff(np.r_[start, len(key)])))
        yield from part.select(["key", "whole", "group"]).filter(kept).to_batches()


def _met(shared: DataFrame) -> DataFrame:
    """Links (a < b) of each line to one that shares a key, the same for all lines of that key."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, "key"):
            whole, key = part["whole"].to_numpy(), part["key"].to_numpy()
            start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            # The one that all meet is another for each key.
            order = np.lexsort((scrambled((whole ^ key).view(np.uint64)), key))
            met = whole[order[np.repeat(start, np.diff(np.r_[start, len(key)]))]]
            a, b = np.minimum(whole, met)[whole != met], np.maximum(whole, met)[whole != met]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return shared.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def _texts(docs: DataFrame, distinct: DataFrame, links: DataFrame) -> DataFrame:
    """``whole`` and ``text`` of the linked lines."""
    ends = links.select(F.explode(F.array("a", "b")).alias("whole")).distinct()
    needed = saved(distinct.join(ends, "whole").select("whole", "first.row_key", "first.line"))
    line = F.lower(F.get(F.split("text", "\n"), F.col("line")))
    return saved(beside(docs.select("row_key", "text"), needed, "row_key", "inner", PLACE_ROWS)
                 .select("whole", F.trim(F.regexp_replace(line, WHITE + "+", " ")).alias("text")).dropDuplicates(["whole"]))


def _compared(texts: DataFrame, links: DataFrame, similarity: float) -> DataFrame:
    """Those of ``links`` whose edit distance is within ``1 - similarity`` of the longer line's length."""
    pairs = links.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices([batch], "text_a"):
                n = part.num_rows
                lines = Lines(pa.concat_arrays([part.column("text_a"), part.column("text_b")]))
                alike = pa.array(lines.alike(np.arange(n), np.arange(n, 2 * n), similarity))
                yield part.select(["a", "b"]).filter(alike)

    return saved(pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"))


def _joined(rows: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between groups that have alike lines with a common key, fewer than there are groups in a task.

    Lines are compared where their texts are, so no pair leaves a task but those that join two groups.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_groups(batches, "key"):
            names, group = np.unique(part["group"].to_numpy(), return_inverse=True)
            joined = joined_groups(_column(part, "text"), part["key"].to_numpy(), group, similarity)
            moved = np.flatnonzero(joined != np.arange(len(joined)))
            yield pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[joined[moved]])], ["a", "b"])

    return saved(rows.select("key", "group", "text").repartition("key").sortWithinPartitions("key").mapInArrow(join, "a long, b long"))


def joined_groups(texts: pa.Array, key: np.ndarray, group: np.ndarray, similarity: float) -> np.ndarray:
    """For groups 0..n-1 of lines sorted by ``key``: the least of the groups that alike lines with a common key join each to.

    Each line meets the next one of its key, then the two after that, then four,
    and so on to the last.  Lines whose groups are joined by then need not meet.
    """
    lines, size = Lines(texts), pc.utf8_length(texts).to_numpy()
    short = np.flatnonzero(size <= SHORT)
    row = np.zeros(len(size), np.int64)
    row[short] = np.arange(len(short))
    bits = gram_bits(texts.take(pa.array(short))) if len(short) else None
    last = np.searchsorted(key, key, side="right") - 1
    joined, at, step = np.arange(group.max() + 1), np.arange(len(key)), 1
    while len(at := at[at + step <= last[at]]):
        count = np.minimum(last[at] - at - step + 1, step)
        for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(count) // PAIRS_AT_ONCE)) + 1):
            ends = np.cumsum(count[some])
            a = np.repeat(at[some], count[some])
            b = a + step + np.arange(ends[-1]) - np.repeat(ends - count[some], count[some])
            longer = np.maximum(size[a], size[b])
            most = np.floor(longer * (1 - similarity) + 1e-9)
            still = (joined[group[a]] != joined[group[b]]) & (abs(size[a] - size[b]) <= most)
            a, b, longer, most = a[still], b[still], longer[still], most[still]
            near = longer > SHORT
            for part in np.array_split(np.flatnonzero(~near), len(near) // (1 << 14) + 1):
                if len(part):
                    differ = np.bitwise_count(bits[row[a[part]]] ^ bits[row[b[part]]]).sum(1, dtype=np.int64)
                    near[part] = differ <= 2 * GRAM * most[part]
            a, b = a[near], b[near]
            alike = lines.alike(a, b, similarity)
            joined = local_groups(len(joined), np.r_[np.arange(len(joined)), group[a[alike]]], np.r_[joined, group[b[alike]]])
        step *= 2
    return joined


def _column(part: pa.Table, name: str) -> pa.Array:
    """A column of a table in one piece."""
    chunks = part[name].chunks
    return chunks[0] if len(chunks) == 1 else pa.concat_arrays(chunks)


def without_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and their number as ``n_removed``.

    A line of any length goes if an earlier one (by doc_id, then position)
    equals it or nearly does, directly or through a chain of lines: their edit
    similarity is ``similarity`` or more.  Only blank lines always stay.  No row
    goes, though a copied document may lose all its lines.  Null texts stay
    null, a null id comes last, and rows repeated in full keep the same lines.
    An existing column ``n_removed`` is replaced.
    """
    docs = docs.drop("n_removed")
    texts = keyed(docs).withColumn("order", F.coalesce("doc_id", F.lit(LAST_ID)))
    cuts = repeated_lines(texts, similarity)
    text = F.col("row.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("lines", i)), "\n")
    found = beside(packed(docs), cuts, "row_key", "left", BROADCAST_ROWS)
    return found.select(*(F.when(F.col("lines").isNull(), text).otherwise(kept).alias(c) if c == "text" else F.col("row").getField(c).alias(c)
                          for c in docs.columns), F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_removed"))
