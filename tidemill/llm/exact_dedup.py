"""Exact duplicates: texts that are equal once white space is deleted.

The normalised texts are range-partitioned at sampled splitters and sorted, so
equal texts lie next to each other and one streaming pass compares neighbours
in full.  Only built-in DataFrame functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.common import WHITE, saved

HOT_ROWS = 1000            # groups of copies up to this size always stay in one sort range
HOT_SHARE = 1000           # larger ones are split if they hold more than a thousandth of all rows
HOT_PARTS = 64

#: What ``exact_groups`` returns, over a view named documents.
EXACT_GROUPS_SQL = r"""
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS points,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256 FROM documents)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = first_value(doc_id) OVER best AS kept, text_sha256
FROM texts WINDOW best AS (PARTITION BY text_sha256 ORDER BY points DESC, doc_id)
"""


def digest(content: Column) -> Column:
    """The hash that brings equal texts together; it never decides that texts are equal."""
    return F.sha2(content.cast("binary"), 256)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of equal texts that each document belongs to, one row per input row.

    Columns: ``doc_id``, ``keep_id`` (the document that stays: most code points
    in the original text, then smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text).  Null texts count as empty, and
    all empty texts are one group.  Rows that repeat an id and its text share
    one decision, and a null id never wins over another.  An empty table gives
    an empty result; other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.char_length(text).alias("points"),
                       F.regexp_replace(text, WHITE, "").alias("content"))
    bare = bare.withColumn("text_sha256", digest(F.col("content")))
    prints = saved(bare.drop("content"))

    # Splitters are sampled from short beginnings, as whole texts would burden the driver; neighbours are compared in full.
    # A group with over a thousandth of all rows is dealt to several sort ranges; there are under 1000 such groups.
    hot = (prints.groupBy("text_sha256").count().where(F.col("count") > max(HOT_ROWS, prints.count() // HOT_SHARE))
           .select("text_sha256", F.lit(HOT_PARTS).alias("parts")))
    sorted_texts = (bare.join(F.broadcast(hot), "text_sha256", "left")
                    .withColumns({"part": F.pmod(F.xxhash64("doc_id"), F.col("parts")), "start": F.left("content", F.lit(16))}).drop("parts")
                    .repartitionByRange("start", "text_sha256", "part").sortWithinPartitions("start", "text_sha256", "part", "content"))

    order = F.struct(-F.col("points"), F.col("doc_id").isNull(), F.col("doc_id"))
    best, rows = F.min(order).alias("best"), F.count("*").alias("rows")
    runs = sorted_texts.groupBy("start", "text_sha256", "part", "content").agg(best, rows)
    # Texts differ under one hash if a sort range holds two runs of it, or if the runs of a dealt group differ between ranges.
    dealt = F.when(F.col("part").isNotNull(), F.col("content"))
    groups = saved(runs.groupBy("text_sha256").agg(
        F.min("best").getField("doc_id").alias("keep_id"), F.sum("rows").alias("group_size"),
        ((F.count_if(F.col("part").isNull()) > 1) | F.coalesce(F.min(dealt) != F.max(dealt), F.lit(False))).alias("differ")))
    found = prints.join(groups.where("not differ"), "text_sha256")

    differing = groups.where("differ").select("text_sha256")
    if not differing.isEmpty():
        texts = bare.join(differing, "text_sha256", "left_semi")
        by_text = texts.groupBy("text_sha256", "content").agg(best, rows).select(
            "text_sha256", "content", F.col("best.doc_id").alias("keep_id"), F.col("rows").alias("group_size"))
        found = found.drop("differ").unionByName(texts.join(by_text, ["text_sha256", "content"]).drop("content"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
