"""Ready-made jobs over a folder of tables: each applies one corpus operation to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm import embedding_dedup, exact_dedup, language_id, line_dedup, masked_lm, mixing, passages, simhash, toxicity
from tidemill.llm import pieces as piece_encoding
from tidemill.llm.common import table


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one that stays."""
    return exact_dedup.exact_groups(table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return mixing.mixture(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that they link."""
    return simhash.near_groups(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document because they repeat a passage of an earlier one."""
    return passages.without_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all documents, by a grammar learned from four fifths of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    grammar = toxicity.learn(toxicity.sampled_labels(docs, labels.where(~held_out)))
    return toxicity.toxicity(docs, grammar).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model learned from three quarters of them."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def masked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a masked language model of the corpus finds each document."""
    return masked_lm.own_likelihood(table(spark, data_dir, "documents"))


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between embeddings of one label that point in nearly the same direction."""
    return embedding_dedup.linked(table(spark, data_dir, "embeddings"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once nearly repeated lines are cut."""
    return line_dedup.without_repeated_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document in pieces, and whether decoding them gives its text back."""
    pieces = piece_encoding.piece_table()
    coded = piece_encoding.encoded(table(spark, data_dir, "documents").select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), pieces)
    facts = coded.withColumns({"n_pieces": F.array_size("pieces"), "pieces_hash": F.xxhash64("pieces")})
    return piece_encoding.decoded(facts, pieces).select(
        "doc_id", "n_pieces", "pieces_hash", (F.xxhash64("text") == F.col("text_hash")).alias("restored"))
