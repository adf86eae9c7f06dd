"""Text dumps of a database table, written and read in parallel.

One record per row ends with a line feed; its values stand in table order,
separated by commas.  NULL is written without quotes, numbers as plain digits,
and text in double quotes, with a quote inside doubled and everything else,
line breaks too, as it is.

A dump file is read in many pieces at once, cut anywhere.  Whether a piece begins
inside a quoted text follows from the number of quotes before it, so these are
counted first.  Each piece then gives the records it holds in full; the ends of
records that run over its borders are put together from neighbouring pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemill.functions.text import value_text
from tidemill.sources.base import TableSource

def write_dump(df: DataFrame, path: str) -> None:
    """Write a table as dump files into the new folder ``path``."""
    values = []
    for f in df.schema.fields:
        text = value_text(F.col(f"`{f.name}`"), f.dataType)
        if not isinstance(f.dataType, T.NumericType):
            text = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        values.append(F.coalesce(text, F.lit("NULL")))
    df.select(F.concat_ws(",", *values).alias("value")).write.text(path)


def split_records(text: bytes, inside: bool) -> tuple[bytes | None, bytes, bytes]:
    """Cut a run of lines into the end of a record begun before it, whole records, and the beginning of one that goes on.

    ``inside`` tells whether the text begins within quotes, the only way in which a
    line can begin within a record.  The first part is None if no record ends here.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    open_ = (np.cumsum(data == ord('"')) + inside) % 2
    ends = np.flatnonzero((data == ord("\n")) & (open_ == 0)) + 1
    if not len(ends):
        return None, b"", text
    first, last = int(ends[0]) if inside else 0, int(ends[-1])
    return text[:first], text[first:last], text[last:]


def record_values(records: bytes) -> tuple[pa.Array, np.ndarray]:
    """The values of whole records, unquoted and with NULL as null, and how many each record has."""
    data = np.frombuffer(records, dtype=np.uint8)
    outside = np.cumsum(data == ord('"')) % 2 == 0
    line_end = (data == ord("\n")) & outside
    ends = np.flatnonzero(line_end | (data == ord(",")) & outside)
    starts = np.r_[0, ends[:-1] + 1]
    quoted = data[starts] == ord('"')
    offsets = np.r_[starts[:1], ends + 1]
    raw = pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(records))
    raw = pc.utf8_slice_codeunits(raw, 0, -1)                                   # without the separator
    text = pc.replace_substring(pc.utf8_slice_codeunits(raw, 1, -1), '""', '"')
    plain = pc.if_else(pc.equal(raw, "NULL"), pa.scalar(None, pa.large_string()), raw)
    return pc.if_else(pa.array(quoted), text, plain), np.diff(np.r_[-1, np.flatnonzero(line_end[ends])])


END, WHOLE, BEGINNING = 0, 1, 2     # what a cut of a piece holds: part of a record begun before, whole records, or the start of one


def cut_pieces(batches: Iterator[pa.RecordBatch], inside: dict) -> Iterator[tuple[int, int, bytes]]:
    """Cut the text of each piece: its key, what the cut holds, and the cut itself.

    ``inside`` tells for each piece whether it begins within quotes.
    """
    piece, open_, held = None, False, b""
    for batch in batches:
        keys = batch.column("piece").to_numpy()
        for run in np.split(np.arange(len(keys)), np.flatnonzero(keys[1:] != keys[:-1]) + 1):
            if not len(run):
                continue
            if keys[run[0]] != piece:
                if held:
                    yield piece, END if open_ else BEGINNING, held
                piece, held = int(keys[run[0]]), b""
                open_ = inside[piece]
            lines = batch.column("value").slice(int(run[0]), len(run)).to_pylist()
            end, whole, held = split_records(held + "\n".join([*lines, ""]).encode(), open_)
            if end:
                yield piece, END, end
            if whole:
                yield piece, WHOLE, whole
            open_ = open_ and end is None
    if held:
        yield piece, END if open_ else BEGINNING, held


def as_columns(records: bytes, names: list[str]) -> pa.RecordBatch:
    values, counts = record_values(records)
    if (counts != len(names)).any():
        raise ValueError(f"a record of the dump has {counts[counts != len(names)][0]} values instead of {len(names)}")
    return pa.RecordBatch.from_arrays([values.take(pa.array(np.arange(i, len(values), len(names)))).cast(pa.string()) for i in range(len(names))], names)


def read_dump(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The rows of dump files as text columns, read in pieces of ``spark.sql.files.maxPartitionBytes``.

    Leave Spark's settings for reading files as they are until the result has been
    read.  A record with another number of values stops the read.
    """
    file, start = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    lines = spark.read.option("lineSep", "\n").text(path).select("value", F.xxhash64(file, start).alias("piece"), file.alias("file"), start.alias("start"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    counted = lines.groupBy("file", "start", "piece").agg(F.sum(quotes).alias("quotes")).withColumn("before", before).collect()
    inside = {r["piece"]: (r["before"] or 0) % 2 == 1 for r in counted}                     # one entry a piece
    # only pieces that begin or end within quotes hold parts of a record
    places = {r["piece"]: (r["file"], r["start"]) for r in counted if inside[r["piece"]] or r["quotes"] % 2 == 1}
    shared = spark.sparkContext.broadcast((inside, places))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (as_columns(text, names) for _, kind, text in cut_pieces(batches, shared.value[0]) if kind == WHOLE)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, places = shared.value
        for piece, kind, text in cut_pieces(batches, inside):
            if kind != WHOLE:
                file, start = places[piece]
                yield pa.RecordBatch.from_pydict({"file": [file], "start": [start], "kind": [kind], "text": [text.decode()]})

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (as_columns("".join(b.column("text").to_pylist()).encode(), names) for b in batches if b.num_rows)

    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    pieces = lines.select("value", "piece")
    records = pieces.mapInArrow(whole, schema)
    if not places:
        return records
    # a beginning and the ends after it make one record; there are two at most for each piece
    in_order = Window.partitionBy("file").orderBy("start", "kind")
    cut = (pieces.where(F.col("piece").isin(list(places))).mapInArrow(others, "file string, start long, kind long, text string")
           .withColumn("record", F.sum((F.col("kind") == BEGINNING).cast("int")).over(in_order)))
    parts = F.array_sort(F.collect_list(F.struct("start", "kind", "text")))
    cut_records = cut.groupBy("file", "record").agg(F.array_join(F.transform(parts, lambda p: p["text"]), "").alias("text"))
    return records.unionByName(cut_records.select("text").mapInArrow(joined, schema))


@dataclass(frozen=True)
class DumpSource(TableSource):
    """Dump files as the source of a load; ``columns`` names the values of a record in order."""

    columns: tuple = ()

    def scan(self, spark: SparkSession) -> DataFrame:
        return read_dump(spark, self.path, list(self.columns))
