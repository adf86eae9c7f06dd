"""Passages that repeat across documents: every window of words seen in an earlier document is cut.

Consecutive windows that share a minimiser (the least hash of the short word
runs inside them) travel as one packed string to the minimiser's bucket, where
sorting finds the first document of each window.  Equal windows always share
their minimiser, so no repeat is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import beside, keyed, saved, text_slices, whole_groups
from tidemill.llm.words import least_in_runs, run_hashes, scrambled, split_words, word_hashes

MARK = 8                   # words in the short runs that serve as minimisers
FACTORS = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
FILTER_SLOTS = 1 << 26     # bits in the filter of shared minimisers, whatever the corpus holds
HOT_ROWS = 2000            # windows of a minimiser with more rows are counted one by one
BROADCAST_ROWS = 100_000
LAST_ID = (1 << 63) - 1


class Windows:
    """All windows of ``length`` words of some texts, and the runs of them that share a minimiser."""

    def __init__(self, texts: pa.Array, length: int):
        self.words, self.starts = split_words(texts)
        self.hashes = word_hashes(self.words)
        mark = min(MARK, length)
        least = least_in_runs(run_hashes(self.hashes, mark, FACTORS[0]), length - mark + 1)
        per_text = np.maximum(np.diff(self.starts) - length + 1, 0)
        text = np.repeat(np.arange(len(per_text)), per_text)
        at = np.arange(len(text)) + np.repeat(self.starts[:-1] - np.cumsum(per_text) + per_text, per_text)
        least = least[at]
        new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])][:len(text)])
        self.text, self.at = text[new], at[new]             # of each run: its text, and its first window's first word
        self.n = np.diff(np.r_[new, len(text)])             # and its number of windows
        self.minimiser = least[new].view(np.int64)


def first_seen(hashes: np.ndarray, at: np.ndarray, owner: np.ndarray, length: int) -> np.ndarray:
    """For windows starting at ``at``: whether an equal window has a smaller owner."""
    one, two = (run_hashes(hashes, length, f)[at] for f in FACTORS)
    order = np.lexsort((owner, two, one))
    one, two, owner = one[order], two[order], owner[order]
    new = np.flatnonzero(np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])][:len(at)])
    repeated = np.empty(len(at), dtype=bool)
    repeated[order] = owner > np.repeat(owner[new], np.diff(np.r_[new, len(at)]))
    return repeated


def slots_in(table: DataFrame) -> np.ndarray:
    """A bit array of fixed size with the slot of every ``minimiser`` set."""
    slot = F.pmod("minimiser", F.lit(FILTER_SLOTS)) + 1
    rows = table.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    bits = np.zeros(FILTER_SLOTS // 8, dtype=np.uint8)
    for part, piece in rows:
        bits[(part - 1) * 4096:part * 4096] = np.frombuffer(piece, dtype=np.uint8)
    return bits


def slot_set(bits: np.ndarray, minimisers: np.ndarray) -> np.ndarray:
    slot = minimisers % FILTER_SLOTS
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``row_key``, ``first`` and ``n``: runs of windows (by their first word) that an earlier document has too."""
    context = docs.sparkSession.sparkContext

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = Windows(part.column("text"), length)
            yield pa.RecordBatch.from_arrays([part.column("order").take(pa.array(found.text)), pa.array(found.minimiser)],
                                             ["order", "minimiser"])

    shared = saved(docs.select("order", "text").mapInArrow(marks, "order long, minimiser long").groupBy("minimiser")
                   .agg(F.min("order").alias("least"), F.max("order").alias("most"), F.count("*").alias("rows"))
                   .where("least < most").select("minimiser", (F.col("rows") > HOT_ROWS).alias("hot")))
    plain, hot = (context.broadcast(slots_in(shared.where(F.col("hot") == kind))) for kind in (False, True))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = Windows(part.column("text"), length)
            runs = np.flatnonzero(slot_set(plain.value, found.minimiser) & ~slot_set(hot.value, found.minimiser))
            at, n, text = found.at[runs], found.n[runs], pa.array(found.text[runs])
            size = n + length - 1
            ends = np.cumsum(size)
            words = found.words.take(pa.array(np.arange(size.sum()) + np.repeat(at - ends + size, size)))
            offsets = pa.array(np.r_[0, ends].astype(np.int32))
            packed = pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.minimiser[runs]), part.column("row_key").take(text), part.column("order").take(text),
                 pa.array(at - found.starts[found.text[runs]]), packed], ["minimiser", "row_key", "order", "first", "packed"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in whole_groups(batches, "minimiser"):
            words, starts = split_words(bucket["packed"].combine_chunks())
            n = np.diff(starts) - length + 1
            row = np.repeat(np.arange(len(n)), n)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            codes = scrambled(words.dictionary_encode().indices.to_numpy().astype(np.uint64) + np.uint64(1))
            again = np.flatnonzero(first_seen(codes, starts[row] + nth, bucket["order"].to_numpy()[row], length))
            row, nth = row[again], nth[again]
            new = np.flatnonzero(np.r_[True, (np.diff(nth) != 1) | (np.diff(row) != 0)][:len(row)])
            yield pa.RecordBatch.from_arrays(
                [bucket["row_key"].combine_chunks().take(pa.array(row[new])),
                 pa.array(bucket["first"].to_numpy()[row[new]] + nth[new]), pa.array(np.diff(np.r_[new, len(row)]))],
                ["row_key", "first", "n"])

    found = (docs.mapInArrow(pack, "minimiser long, row_key long, order long, first long, packed string")
             .repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(count, "row_key long, first long, n long"))
    if not hot.value.any():
        return found

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            all_ = Windows(part.column("text"), length)
            runs = np.flatnonzero(slot_set(hot.value, all_.minimiser))
            n = all_.n[runs]
            at = np.arange(n.sum()) + np.repeat(all_.at[runs] - np.cumsum(n) + n, n)
            text = np.repeat(all_.text[runs], n)
            one, two = (run_hashes(all_.hashes, length, f)[at].view(np.int64) for f in FACTORS)
            yield pa.RecordBatch.from_arrays(
                [pa.array(one), pa.array(two), part.column("row_key").take(pa.array(text)),
                 part.column("order").take(pa.array(text)), pa.array(at - all_.starts[text])],
                ["one", "two", "row_key", "order", "first"])

    windows = saved(docs.mapInArrow(single, "one long, two long, row_key long, order long, first long"))
    least = windows.groupBy("one", "two").agg(F.min("order").alias("least"))
    hot_found = windows.join(least, ["one", "two"]).where("order > least").select("row_key", "first", F.lit(1).cast("long").alias("n"))
    return found.unionByName(hot_found)


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Every document without the words of windows that also start in a document with a smaller id.

    One row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``text``,
    the kept words joined by single spaces.  Windows are judged on the input,
    so a passage stays in its first document only.  Null texts count as empty;
    texts shorter than a window keep all words; a null id comes after all
    others; rows with the same id never cut each other.
    """
    texts = keyed(docs).withColumn("order", F.coalesce("doc_id", F.lit(LAST_ID)))
    cuts = saved(repeated_windows(texts, length).distinct().groupBy("row_key").agg(
        F.collect_list("first").alias("first"), F.collect_list("n").alias("n")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words, starts = split_words(part.column("text"))
            steps = np.zeros(len(words) + 1, dtype=np.int64)
            first, n = part.column("first"), part.column("n")
            row = pc.list_parent_indices(first).to_numpy()
            begin = starts[row] + first.flatten().to_numpy()
            np.add.at(steps, begin, 1)
            np.add.at(steps, begin + n.flatten().to_numpy() + length - 1, -1)
            stays = np.cumsum(steps)[:-1] == 0
            kept = np.r_[0, np.cumsum(stays)][starts]
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), words.filter(pa.array(stays))), " ")
            size = np.diff(starts)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(size), pa.array(size - np.diff(kept)), text],
                                             ["doc_id", "n_words", "n_removed", "text"])

    return (beside(texts.drop("order"), cuts, "row_key", "left", BROADCAST_ROWS)
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string"))
