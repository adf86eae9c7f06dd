"""Document fingerprints by winnowing: a few hashes of each text, chosen so that any long shared passage shares one.

Every run of ``gram`` characters has a rolling hash.  Each window of ``window``
consecutive runs keeps its least hash, the rightmost of equal ones, with its
position.  Two texts that share ``gram + window - 1`` characters in a row
therefore have a fingerprint hash in common, and its positions tell where.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import text_slices
from tidemill.llm.words import least_in_runs, run_hashes

FACTOR = 0x9E3779B97F4A7C15         # odd multiplier of the rolling hash
PART = 1 << 22                      # runs looked at together, so that long texts need little memory
PLACE = np.uint64(PART - 1)


def winnow(text: str, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions (in characters, from 0) of a text's fingerprint.

    A text shorter than ``gram`` characters is one run, and one with fewer than
    ``window`` runs is one window.  An empty text has no fingerprint.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if not len(points):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)
    gram = min(gram, len(points))
    runs = len(points) - gram + 1
    window = min(window, runs)
    hashes, places = [], []
    for start in range(0, runs - window + 1, PART - window + 1):
        some = run_hashes(points[start:start + PART + gram - 1].astype(np.uint64) + np.uint64(1), gram, FACTOR)
        # windows compare the leading 42 bits; the place from the right decides between equal ones
        order = some & ~PLACE | (PLACE - np.arange(len(some), dtype=np.uint64))
        least = least_in_runs(order, window)
        chosen = (PLACE - (least[np.r_[True, least[1:] != least[:-1]]] & PLACE)).astype(np.int64)
        hashes.append(some[chosen])
        places.append(chosen + start)
    place, first = np.unique(np.concatenate(places), return_index=True)
    return np.concatenate(hashes)[first].view(np.int64), place.astype(np.int32)


def fingerprinted(docs: DataFrame, columns: dict, gram: int = 24, window: int = 16) -> DataFrame:
    """Add the fingerprint of each text column: ``columns`` maps a text column to the name of its result.

    A fingerprint is a struct of two arrays of equal length: ``hashes`` and
    ``places``, the position of each hash in the text.  A null text counts as
    empty and has empty arrays.  Texts of any length are read in full; rows,
    their other columns and repeats stay as they are.  A result takes the place
    of an input column of the same name.
    """
    names, texts = list(columns.values()), [f"text_{i}" for i in range(len(columns))]
    kind = "struct<hashes: array<long>, places: array<int>>"
    rest = [c for c in docs.columns if c not in names]
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("row"), *[F.coalesce(f"`{c}`", F.lit("")).alias(t) for c, t in zip(columns, texts)])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, texts[0]):
            prints = []
            for t in texts:
                found = [winnow(text.as_py(), gram, window) for text in part.column(t)]
                ends = pa.array(np.cumsum([0, *(len(h) for h, _ in found)]), pa.int32())
                prints.append(pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(ends, np.concatenate(values)) for values in zip(*found)], ["hashes", "places"]))
            yield pa.RecordBatch.from_arrays([part.column("row"), *prints], ["row", *names])

    schema = f"row {packed.schema['row'].dataType.simpleString()}, " + ", ".join(f"`{n}` {kind}" for n in names)
    return packed.mapInArrow(of_batches, schema).select("row.*", *[F.col(f"`{n}`") for n in names])


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints have in common, 0 to 1: twice the shared hashes by all hashes, each counted once."""
    of_a, of_b = F.array_distinct(a["hashes"]), F.array_distinct(b["hashes"])
    both = F.size(of_a) + F.size(of_b)
    return F.when(both == 0, F.lit(1.0)).otherwise(2 * F.size(F.array_intersect(of_a, of_b)) / both)


def digest(fingerprint: Column) -> Column:
    """A text of 64 hex digits for a fingerprint; fingerprints with the same distinct hashes have the same."""
    return F.sha2(F.to_json(F.struct(F.array_sort(F.array_distinct(fingerprint["hashes"])))).cast("binary"), 256)
