"""Edit distances of many pairs of lines at once, by bit-parallel columns (Myers' algorithm) over numpy arrays."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

ROWS = 64                   # characters of one line that fit into a number
PAIRS = 2048
LONG = 2048                 # longer lines are compared one pair at a time
MASKS = 1 << 21
KEPT = 0.7                  # share of pairs still open below which the others are left out
NEAR = 24                   # most alike lines are settled by ways that shift this little
POINTS = 0x110000
ONE = np.uint64(1)


class Lines:
    """The characters of an array of lines, ready for comparison."""

    def __init__(self, lines: pa.Array):
        texts = lines.to_pylist()
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        seen = np.zeros(POINTS, bool)
        seen[points] = True
        self.void = int(seen.sum())                                            # the number below a line's end
        self.points = (np.cumsum(seen, dtype=np.int32) - 1)[points]            # characters numbered from 0
        self.size = np.fromiter(map(len, texts), np.int64, len(texts))
        self.start = np.cumsum(self.size) - self.size

    def columns(self, some: np.ndarray) -> np.ndarray:
        """One column for each of ``some`` lines, filled up with ``void`` below its end."""
        place = np.arange(self.size[some].max())[:, None]
        return np.where(place < self.size[some], self.points.take(self.start[some] + place, mode="clip"), self.void)

    def alike(self, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
        """Whether lines ``a[i]`` and ``b[i]`` (not empty) are at most ``1 - similarity`` of the longer one's length in edits apart."""
        a, b = np.where(self.size[a] <= self.size[b], (a, b), (b, a))
        most = np.floor(self.size[b] * (1 - similarity) + 1e-9).astype(np.int64)
        found = np.zeros(len(a), bool)
        left = np.flatnonzero(self.size[b] - self.size[a] <= most)
        left = left[np.argsort(self.size[b[left]], kind="stable")]
        short = int(np.searchsorted(self.size[b[left]], LONG, side="right"))
        for i in left[short:].tolist():
            one, two = (self.points[self.start[x]:self.start[x] + self.size[x]].tolist() for x in (a[i], b[i]))
            found[i] = within(one, two, int(most[i]))
        left = left[:short]
        for reach in (NEAR, LONG):
            for i in range(0, len(left), PAIRS):
                some = left[i:i + PAIRS]
                found[some] = all_within(self.columns(a[some]), self.columns(b[some]), self.size[a[some]], self.size[b[some]], most[some], reach, self.void)
            left = left[~found[left] & (most[left] > reach)]
        return found


def within(a: list, b: list, most: int) -> bool:
    """Whether two sequences are at most ``most`` edits apart."""
    same = len(os.path.commonprefix([a, b]))
    a, b = a[same:][::-1], b[same:][::-1]
    same = len(os.path.commonprefix([a, b]))
    a, b = a[same:], b[same:]
    if not a or not b or max(len(a), len(b)) <= most:
        return max(len(a), len(b)) <= most
    letters = np.array(a)
    masks = {c: int.from_bytes(np.packbits(letters == c, bitorder="little").tobytes(), "little") for c in set(a)}
    full, last = (1 << len(a)) - 1, len(a) - 1
    up, down, edits = full, 0, len(a)
    # every sixteenth of the way: is there still a way to go on?
    look, size, rest = len(b) // 16 + 1, len(a) // 8 + 1, np.arange(len(a), -1, -1)
    for j, c in enumerate(b, 1):
        equal = masks.get(c, 0)
        level = (((equal & up) + up) ^ up) | equal | down
        right, back = down | (full & ~(level | up)), up & level
        edits += (right >> last & 1) - (back >> last & 1)
        if edits - (len(b) - j) > most:
            return False
        below, right, back = equal | down, right << 1 | 1, back << 1
        up, down = full & (back | ~(below | right)), right & below
        if not j % look:
            rises, falls = (np.unpackbits(np.frombuffer(x.to_bytes(size, "little"), np.uint8), count=len(a), bitorder="little") for x in (up, down))
            so_far = j + np.r_[0, np.cumsum(rises.astype(np.int64) - falls)]
            if (so_far + abs(rest - (len(b) - j))).min() > most:
                return False
    return edits <= most


def all_within(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, most: np.ndarray, reach: int, void: int) -> np.ndarray:
    """``within`` for each pair of columns of ``a`` and ``b``, the longer ones, by ways that shift at most about ``reach`` places."""
    seen = np.zeros(void + 1, bool)
    seen[a], seen[b], seen[void] = True, True, True
    letters = np.flatnonzero(seen)
    rank = np.zeros(void + 1, np.int64)
    rank[letters] = np.arange(len(letters))
    found, step = np.zeros(len(most), bool), max(1, MASKS // len(letters))
    for i in range(0, len(most), step):
        some = slice(i, i + step)
        found[some] = _by_blocks(rank[a[:, some]], rank[b[:, some]], size_a[some], size_b[some], most[some], min(reach, int(most[some].max())), len(letters))
    return found


def _by_blocks(a, b, size_a, size_b, most, reach: int, letters: int) -> np.ndarray:
    """64 characters of ``a`` at a time meet those of ``b`` in reach; pairs drop out once every way to go on has too many edits."""
    found, left, width = np.zeros(len(most), bool), np.arange(len(most)), len(b)
    still = np.ones(len(left), bool)                                           # pairs that are not settled
    # edits up to the row above, before and after each character of b, and whether they rise or fall there
    edits = np.repeat(np.arange(width + 1, dtype=np.int32)[:, None], len(left), 1)
    rise, fall = np.ones((width, len(left)), np.uint64), np.zeros((width, len(left)), np.uint64)
    for top in range(0, len(a), ROWS):
        own, rows = np.arange(len(left)) * letters, np.minimum(size_a[left] - top, ROWS)
        masks = np.zeros(len(left) * letters, np.uint64)
        for i, letter in enumerate(a[top:top + ROWS, left]):
            masks[own + letter] |= ONE << np.uint64(i)
        masks[own + letters - 1] = 0                                           # the void equals nothing
        first, stop = max(0, top - reach), min(width, top + ROWS + reach)
        up, down, last = np.full(len(left), ~np.uint64(0)), np.zeros(len(left), np.uint64), (rows - 1).astype(np.uint64)
        for j in range(first, stop):
            equal = masks.take(own + b[j])
            below = equal | down
            equal |= fall[j]
            level = (((equal & up) + up) ^ up) | equal | down
            right, back = down | ~(level | up), up & level
            right_above, back_above = right << ONE | rise[j], back << ONE | fall[j]
            rise[j], fall[j] = right >> last & ONE, back >> last & ONE
            up, down = back_above | ~(below | right_above), right_above & below
        edits[first] += rows.astype(np.int32)
        edits[first + 1:stop + 1] = edits[first] + np.cumsum(rise[first:stop].astype(np.int32) - fall[first:stop].astype(np.int32), axis=0)
        edits[stop + 1:] = edits[stop] + np.arange(1, width - stop + 1, dtype=np.int32)[:, None]
        rise[stop:], fall[stop:] = 1, 0
        ended = size_a[left] <= top + ROWS
        at = np.flatnonzero(ended & still)
        found[left[at]] = edits[size_b[left[at]], at] <= most[left[at]]
        still &= ~ended & (edits[first:stop + 1].min(0) <= most[left])
        on = np.flatnonzero(still)
        if not len(on):
            break
        # Settled pairs are left out once they are many, as that copies all others.
        if len(on) < KEPT * len(left):
            left, b, edits, rise, fall, still = left[on], b[:, on], edits[:, on], rise[:, on], fall[:, on], still[on]
    return found
