"""Corpus jobs over a data folder's tables: one function for each operator, with the settings for production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.byte_bpe import decode, encode, read_ranks
from cabflow.llm.decontamination import find_contamination
from cabflow.llm.language_id import identify, learn_dictionaries
from cabflow.llm.line_dedup import remove_repeated_lines
from cabflow.llm.main_text import extract_main_text
from cabflow.llm.passage_quality import learn_quality, score_quality
from cabflow.llm.sharding import shard_by_size
from cabflow.llm.shingle_join import similar_documents
from cabflow.llm.substring_dedup import remove_repeated_strings
from cabflow.llm.vector_search import nearest_vectors
from cabflow.llm.whitening import whiten
from cabflow.llm.word_model import score_texts
from cabflow.sources.tables import read_table

SHARDS = 8
QUALITY_CUT = 0.3
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def ranks(tokenizers: str | None = None) -> dict[bytes, int]:
    """Token ranks from the folder ``tokenizers``, or else the one that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE))


def _fold(key: str, folds: int) -> Column:
    return F.crc32(F.col(key).cast("string")) % folds


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page as plain text, with its length."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a place in it for every document, the shards nearly equal in bytes."""
    docs = documents(spark, folder).select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                                           F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("_text"))
    return (shard_by_size(docs, ["_text"], "size", SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeated_strings(documents(spark, folder)).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates each document belongs to."""
    return similar_documents(documents(spark, folder))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without line runs that stand in earlier ones."""
    return remove_repeated_lines(documents(spark, folder).select("doc_id", "text"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    known = ranks()
    encoded = encode(documents(spark, folder), known)
    return decode(encoded, known).select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                                         F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder)
    model = learn_quality(docs, read_table(spark, folder, "labels").where(_fold("doc_id", 5) != 0))
    return score_quality(docs, model).select("doc_id", F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
                                             (F.col("score") >= QUALITY_CUT).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = documents(spark, folder)
    dictionaries = learn_dictionaries(docs.where(_fold("doc_id", 3) != 1))
    return identify(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", F.coalesce(_fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that stand in documents, word for word or edited."""
    return find_contamination(documents(spark, folder), read_table(spark, folder, "benchmark"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings' coordinates along their four main components, with equal variance in each.

    ``deviation`` is null where it doesn't fit a long.
    """
    return whiten(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, by single words and by word pairs learned from nine tenths of them."""
    held_out = F.coalesce(_fold("doc_id", 10) == 0, F.lit(False))
    return score_texts(documents(spark, folder), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
