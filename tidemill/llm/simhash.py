"""Near duplicates by SimHash: fingerprints of word shingles, searched with BK-trees.

Fingerprints that differ in few bits agree on some of their bit blocks.  The
agreed blocks name a shard, and a shard's fingerprints form a BK-tree: children
hang on their integer Hamming distance to the parent, and a search follows only
the edges within its radius.  All trees of a task are built and searched level
by level together.  No tree is broadcast, as their number grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import keyed, packed, saved, text_slices, whole_groups
from tidemill.llm.components import connected, local_groups

SEED = 42
PAIRS_AT_ONCE = 1 << 20


def text_fingerprint(text: str, words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 if it has no word.

    A-Z count as lower case.  Every occurrence of a shingle votes with the bits
    of its XXH64, and a bit is set if over half of the votes have it.
    """
    joined = b" ".join(text.encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32).tolist()
    starts, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(joined)]
    ends = ends[words - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    votes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts, ends)], dtype=">u8")
    counts = np.zeros(64, dtype=np.int64)
    for part in range(0, len(votes), 1 << 16):
        counts += np.unpackbits(votes[part:part + (1 << 16)].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(votes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``doc_id``, ``row_key`` and ``print`` (the fingerprint as a signed long) of every row; a null text counts as empty."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            prints = [text_fingerprint(t, words) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row_key"), pa.array(prints, pa.int64())],
                                             ["doc_id", "row_key", "print"])

    return keyed(docs).select("doc_id", "row_key", "text").mapInArrow(of_batches, "doc_id long, row_key long, print long")


def block_keys(n_prints: int, bits: int) -> list[int]:
    """Bit masks such that prints within ``bits`` bits agree on one mask's bits at least.

    The 64 bits form ``bits + agree`` blocks, of which ``agree`` are untouched.
    More prints need more agreeing bits, to keep shards at about a hundred.
    """
    for agree in (1, 2, 3):
        blocks = np.array_split(np.arange(64), bits + agree)
        masks = [sum(1 << int(b) for block in some for b in block) for some in combinations(blocks, agree)]
        if n_prints >> min(m.bit_count() for m in masks) < 128:
            break
    return masks


def build_trees(prints: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One BK-tree per shard over uint64 ``prints``: each item's parent and distance to it; roots are their own parents."""
    first = np.r_[True, shard[1:] != shard[:-1]]
    parent = np.flatnonzero(first)[np.cumsum(first) - 1]
    distance = np.zeros(len(prints), dtype=np.int64)
    moving = np.flatnonzero(~first)
    while len(moving):
        distance[moving] = np.bitwise_count(prints[moving] ^ prints[parent[moving]])
        edge = parent[moving] * 65 + distance[moving]
        _, taken, which = np.unique(edge, return_index=True, return_inverse=True)
        child = moving[taken][which]
        stay = child == moving
        moving, child = moving[~stay], child[~stay]
        parent[moving] = child
    return parent, distance


def near_pairs(prints: np.ndarray, shard: np.ndarray, bits: int, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For the items ``queries``: all pairs (query, other) of their shards whose prints differ in at most ``bits`` bits.

    ``shard`` is sorted.  Searches run in bundles,
    so that at most ``PAIRS_AT_ONCE`` or one shard's nodes are open at a time.
    """
    n = len(prints)
    parent, distance = build_trees(prints, shard)
    child = np.flatnonzero(parent != np.arange(n))
    edge = parent[child] * 65 + distance[child]
    order = np.argsort(edge)
    child, edge = child[order], edge[order]
    start = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]])
    size = np.diff(np.r_[start, n])
    root, size = np.repeat(start, size), np.repeat(size, size)
    for query in np.split(queries, np.flatnonzero(np.diff(np.cumsum(size[queries]) // PAIRS_AT_ONCE)) + 1):
        node, found = root[query], []
        while len(query):
            away = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
            near = (away <= bits) & (query != node)
            found.append((query[near], node[near]))
            low = np.searchsorted(edge, node * 65 + np.maximum(away - bits, 0))
            count = np.searchsorted(edge, node * 65 + np.minimum(away + bits, 64), side="right") - low
            ends = np.cumsum(count)
            query = np.repeat(query, count)
            node = child[np.arange(len(query)) + np.repeat(low - ends + count, count)]
        if found:
            yield tuple(map(np.concatenate, zip(*found)))


def linked_groups(prints: np.ndarray, shard: np.ndarray, bits: int) -> np.ndarray:
    """The least item of each item's group, where prints of one shard within ``bits`` bits are linked."""
    every = np.arange(len(prints))
    groups = every
    for query, other in near_pairs(prints, shard, bits, every):
        groups = local_groups(len(prints), np.r_[every, query], np.r_[groups, other])
    return groups


def shard_column(print_col: str, n_prints: int, bits: int) -> Column:
    """One row per shard that a fingerprint belongs to, as a shard key."""
    masks = [m - (1 << 64) if m >> 63 else m for m in block_keys(n_prints, bits)]
    return F.explode(F.array(*(F.xxhash64(F.lit(i), F.col(print_col).bitwiseAND(F.lit(m))) for i, m in enumerate(masks))))


def _first_rows(prints: DataFrame, bits: int) -> DataFrame:
    """Each distinct ``print`` with ``first``, the first row of its group: by doc_id, null ids last, then by row_key."""
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    distinct = saved(prints.groupBy("print").agg(F.min(place).alias("first")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trees in whole_groups(batches, "shard"):
            found = trees["print"].to_numpy()
            groups = linked_groups(found.view(np.uint64), trees["shard"].to_numpy(), bits)
            tied = np.flatnonzero(groups != np.arange(len(groups)))
            yield pa.RecordBatch.from_arrays([pa.array(found[tied]), pa.array(found[groups[tied]])], ["a", "b"])

    links = (distinct.select("print", shard_column("print", distinct.count(), bits).alias("shard"))
             .repartition("shard").sortWithinPartitions("shard").mapInArrow(link, "a long, b long"))
    groups = distinct.join(connected(links), F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("group"))
    return groups.drop("first").join(groups.groupBy("group").agg(F.min("first").alias("first")), "group").select("print", "first")


def near_groups(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``bits`` differing bits.

    One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id reachable.  Null and empty texts have
    fingerprint 0, which links like any other.  Only distinct fingerprints are
    compared, so copies cost nothing; a null doc_id never names a group that
    has another id.  An empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, words))
    return prints.join(_first_rows(prints, bits), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, words: int = 3, bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id.

    Rows without an id, or with the id of an unlike text, are documents of their own.
    """
    staying = _first_rows(saved(fingerprints(docs, words)), bits).select(F.col("first.row_key").alias("row_key")).distinct()
    return packed(docs).dropDuplicates(["row_key"]).join(staying, "row_key").select("row.*")
