"""SentencePiece encoding and decoding: the best path through a lattice of pieces.

Text is cut before every space, and each distinct part of a batch is encoded
once.  All its substrings up to the longest piece are joined with the table of
pieces; the matches are the edges of the part's lattice, and a fold over its
positions (Viterbi) keeps the most likely way to each.  Characters that no piece
covers become byte pieces, so decoding gives back every text exactly.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tidemill.llm.common import text_slices

SPACE = 0x2581              # stands for a space in pieces
NEVER = 0x110000            # stands for that character itself in a text, which only byte pieces can spell
BASE = np.uint64(0x9E3779B97F4A7C15)
CHARS_AT_ONCE = 1 << 19
BYTE_SCORE = -100.0


class PieceTable:
    """The pieces of a SentencePiece model: hashes to look them up, log-probabilities, and bytes.

    A unigram model states log-probabilities.  A model of ranked merges states
    ranks only; there, Zipf's law gives the piece of rank r a probability
    proportional to 1 / r.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        text = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
                 and "▁" not in text[i][1:]]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        score = np.array([model.get_score(i) for i in ids])
        if len(plain) > 1 and (score[plain] == np.round(score[plain])).all():
            rank = 2 - score[plain]
            score[plain] = -np.log(rank) - np.log((1 / rank).sum())
        self.longest = max((len(text[i]) for i in plain), default=1)
        hashes = np.array([self._hash(text[i]) for i in plain], dtype=np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(plain, dtype=np.int32)[order]
        self.likely = np.zeros(1 << 20, dtype=bool)
        self.likely[self.hashes >> np.uint64(44)] = True
        self.score = np.r_[score, BYTE_SCORE, -np.inf].astype(np.float32)     # two more: any character as bytes; no piece
        self.as_bytes, self.none = len(text), len(text) + 1
        data = [bytes([int(text[i][3:5], 16)]) if model.is_byte(i) else b"" if model.is_control(i) or model.is_unknown(i)
                else text[i].replace("▁", " ").encode() for i in ids]
        self.ends = np.cumsum([0, *map(len, data)])
        self.data = np.frombuffer(b"".join(data), dtype=np.uint8)

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for c in piece:
            value = (value * int(BASE) + ord(c) + 1) % (1 << 64)
        return value * int(BASE) % (1 << 64)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The piece of each substring, or ``none``."""
        hashes = hashes * BASE
        found = np.full(len(hashes), self.none, dtype=np.int32)
        maybe = np.flatnonzero(self.likely[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        same = self.hashes[at] == hashes[maybe]
        found[maybe[same]] = self.ids[at[same]]
        return found

    def encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all parts, each read with a space before it, and where each part's pieces begin."""
        size = pc.utf8_length(parts).to_numpy().astype(np.int64) + 1
        groups = np.flatnonzero(np.diff(np.cumsum(size) // CHARS_AT_ONCE)) + 1
        pieces, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for start, end in zip([0, *groups], [*groups, len(parts)]):
            if end > start:
                ids, n = self._encode(parts.slice(start, end - start), size[start:end])
                pieces.append(ids)
                counts.append(n)
        return np.concatenate(pieces), np.r_[0, np.cumsum(np.concatenate(counts))]

    def _encode(self, parts: pa.Array, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chars = np.frombuffer(("\0" + "\0".join(parts.to_pylist())).encode("utf-32-le"), dtype=np.uint32)
        first = np.cumsum(size) - size
        chars = np.where(chars == SPACE, NEVER, chars)
        chars[first] = SPACE
        room = np.repeat(first + size, size) - np.arange(len(chars))          # characters left in the part
        values = chars.astype(np.uint64) + np.uint64(1)

        # Explode substrings by length and join them with the pieces: edges[end, length - 1] is the piece that ends there.
        edges = np.full((len(chars) + 1, self.longest), self.none, dtype=np.int32)
        begin, hashes = np.arange(len(chars)), values.copy()
        for length in range(1, self.longest + 1):
            if length > 1:
                more = room[begin] >= length
                begin = begin[more]
                hashes = hashes[more] * BASE + values[begin + length - 1]
            found = self.lookup(hashes)
            edges[begin + length, length - 1] = np.where((found == self.none) & (length == 1), self.as_bytes, found)

        # Fold over positions, all parts side by side, the longest first; best[0] of a part is its first character's slot.
        order = np.argsort(-size, kind="stable")
        base, lengths = first[order], np.arange(1, self.longest + 1)
        alive = np.searchsorted(-size[order], -np.arange(1, size.max() + 1), side="right")
        back = np.zeros(len(chars) + 1, dtype=np.int64)
        best = np.zeros((len(size), self.longest), dtype=np.float32) - np.inf  # the last positions' scores, newest first
        best[:, 0] = 0
        for step, n in enumerate(alive, 1):
            at = base[:n] + step
            way = best[:n] + self.score[edges[at]]
            choice = way.argmax(1)
            back[at] = lengths[choice]
            best = np.c_[way[np.arange(n), choice], best[:n, :-1]]

        # Follow the chosen edges back from every part's end.
        chosen = np.zeros(len(chars) + 1, dtype=bool)
        at, start = first + size, first
        while len(at):
            chosen[at] = True
            at = at - back[at]
            going = at > start
            at, start = at[going], start[going]
        ends = np.flatnonzero(chosen)
        ids = edges[ends, back[ends] - 1]
        n = np.ones(len(ids), dtype=np.int64)
        spelt = np.flatnonzero(ids == self.as_bytes)
        if len(spelt):
            odd = chars[ends[spelt] - 1]
            odd = np.where(odd == NEVER, SPACE, odd).astype(np.uint32)
            n[spelt] = 1 + (odd >= 0x80) + (odd >= 0x800) + (odd >= 0x10000).astype(np.int64)
            spelling = np.frombuffer(odd.tobytes().decode("utf-32-le").encode(), dtype=np.uint8)
            filled = np.repeat(ids, n)
            filled[filled == self.as_bytes] = self.byte_ids[spelling]
        else:
            filled = ids
        totals = np.r_[0, np.cumsum(n)][np.searchsorted(ends, np.r_[first, len(chars)], side="right")]
        return filled, np.diff(totals)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of piece ids for each text; null stays null."""
        lists = pc.split_pattern(texts, " ")
        coded = lists.flatten().dictionary_encode()
        pieces, starts = self.encode_parts(coded.dictionary)
        part = coded.indices.to_numpy()
        n = np.diff(starts)[part]
        ends = np.cumsum(n)
        ids = pieces[np.arange(n.sum()) + np.repeat(starts[part] - ends + n, n)]
        offsets = lists.offsets.to_numpy()
        empty = pc.fill_null(pc.equal(pc.binary_length(texts), 0), True).to_numpy(zero_copy_only=False)
        if empty.any():                                                       # the one part of an empty text has no piece
            text = np.repeat(np.arange(len(texts)), np.diff(offsets))
            ids, n = ids[np.repeat(~empty[text], n)], np.where(empty[text], 0, n)
        offsets = np.r_[0, np.cumsum(n)][offsets - offsets[0]].astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=pc.is_null(texts))

    def decode(self, lists: pa.Array) -> list[str | None]:
        """The text of each list of pieces; null stays null."""
        ids, offsets = lists.flatten().to_numpy(), np.r_[0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())]
        n = np.diff(self.ends)[ids]
        ends = np.r_[0, np.cumsum(n)]
        data = self.data[np.arange(ends[-1]) + np.repeat(self.ends[ids] - ends[:-1], n)].tobytes()
        bounds = ends[offsets]
        return [None if null else data[a:b].decode("utf-8", "replace")[1:]
                for a, b, null in zip(bounds[:-1].tolist(), bounds[1:].tolist(), lists.is_null().to_pylist())]


def piece_table(model_file: str | None = None) -> PieceTable:
    """The table of ``model_file``, by default the 32k model in the folder that ``TOKENIZER_DIR`` names."""
    return PieceTable(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded(docs: DataFrame, pieces: PieceTable, text_col: str = "text", output: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of each whole text in place of ``text_col``; null stays null, an empty text has none.

    An existing column named ``output`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    rest = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in (text_col, output)), F.col(text_col).alias(output))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, output):
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], shared.value.encode(part.column(output))], part.schema.names)

    schema = rest.drop(output).schema.add(output, ArrayType(IntegerType()))
    return rest.mapInArrow(encode, schema)


def decoded(docs: DataFrame, pieces: PieceTable, pieces_col: str = "pieces", output: str = "text") -> DataFrame:
    """``docs`` with the text of each list of piece ids in place of ``pieces_col``; control pieces have no text."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    rest = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in (pieces_col, output)), F.col(pieces_col).alias(output))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(shared.value.decode(part.column(output)), pa.string())],
                                                 part.schema.names)

    return rest.mapInArrow(decode, rest.drop(output).schema.add(output, "string"))
