"""From raw documents to training input: five stages, each over all that the one before it kept.

Run it with ``run(spark, data_dir)``; ``data_dir`` holds documents.parquet and
labels.parquet.  Each stage's result is written below the shared checkpoint
folder and read again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemill.llm import line_dedup, mixing, pieces, simhash, toxicity
from tidemill.llm.common import table
from tidemill.session import new_run_id, work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a grammar learned from the labels does not find toxic."""
    labelled = toxicity.sampled_labels(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return toxicity.without_toxic(docs, toxicity.learn(labelled))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that nearly repeat an earlier one."""
    return line_dedup.without_repeated_lines(docs).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_copies(docs, words=3, bits=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the shares that the sources' weights give; some come more than once."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with piece ids in place of their text."""
    return pieces.encoded(docs, pieces.piece_table())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages."""
    docs, folder = table(spark, data_dir, "documents"), work_path(spark, "pipeline", new_run_id())
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
