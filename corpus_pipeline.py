"""Prepares a document table for training: five stages, each written as Parquet and read by the next.

Documents without a recognisable language go; later copies of line runs are cut
out; one document of each group of near-duplicates stays; documents that hold
benchmark items go; what is left becomes token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.byte_bpe import decode, encode
from cabflow.llm.decontamination import remove_contaminated
from cabflow.llm.jobs import documents, ranks
from cabflow.llm.language_id import identify, learn_dictionaries
from cabflow.llm.line_dedup import remove_repeated_lines
from cabflow.llm.shingle_join import similar_documents
from cabflow.llm.tables import saved
from cabflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear; all of them if no document names its language."""
    dictionaries = learn_dictionaries(docs)
    return identify(docs, dictionaries).where("accepted").select(*docs.columns) if dictionaries else docs


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without later copies of line runs; a document that was nothing but copies goes."""
    cut = remove_repeated_lines(docs).where("removed_lines = 0 OR text RLIKE '\\\\S'")
    return cut.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Documents without an id aren't compared with others.  Of rows with the same id (or none) and text one stays.
    """
    copies = similar_documents(docs).where("component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    shared = saved(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_shared")), "shared-ids")
    if shared.isEmpty():
        return kept
    same = F.col("doc_id").eqNullSafe(F.col("_shared"))
    return kept.join(shared, same, "left_anti").union(kept.join(shared, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids (packed, 32 bits) of every document, and whether they decode to its text."""
    known = ranks()
    encoded = encode(docs.withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")), 256)), known, keep=("doc_id", "lang", "source", "_digest"))
    return (decode(encoded, known, keep=("doc_id", "lang", "source", "_digest", "token_ids", "token_ends"))
            .select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", "token_ends",
                    (F.sha2("decoded", 256) == F.col("_digest")).alias("round_trip")))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", cut_repeated_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark copies", drop_benchmark_copies),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
