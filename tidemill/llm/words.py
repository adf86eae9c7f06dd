"""Words of many texts at once, as Arrow and numpy arrays.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and the position of each text's first word (one more entry at the end)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, ends = lists.flatten(), lists.offsets.to_numpy()
    filled = pc.greater(pc.binary_length(flat), 0)
    counts = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    return flat.filter(filled), counts[ends - ends[0]]


def word_hashes(words: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    of_distinct = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in coded.dictionary.to_pylist()),
                              dtype=np.uint64, count=len(coded.dictionary))
    return of_distinct[coded.indices.to_numpy()] if len(words) else of_distinct


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int, factor: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive items (runs may cross texts; the caller leaves those out)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    # Runs of 1, 2, 4, ... items are doubled, then the binary parts of the length are joined.
    out, done, part, size = None, 0, hashes, 1
    while size <= length:
        power = np.uint64(pow(factor, size, 1 << 64))
        if length & size:
            piece = part[done:done + n]
            out = piece if out is None else out * power + piece
            done += size
        if size * 2 <= length:
            part = part[:-size] * power + part[size:]
        size *= 2
    return scrambled(out)


def least_in_runs(values: np.ndarray, length: int) -> np.ndarray:
    """The least value in every run of ``length`` consecutive values."""
    n = len(values) - length + 1
    if n <= 0:
        return values[:0]
    size = 1
    while size * 2 <= length:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:n], values[length - size:length - size + n])
