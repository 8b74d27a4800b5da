"""Prepares a text corpus for training: quality filter, line and document deduplication,
benchmark decontamination, and packing into token sequences.

    from corpus_pipeline import run
    run(spark, "/data/corpus")      # folder with documents, labels and benchmark tables

Each stage takes (spark, docs, base_dir). All but the last return rows with the columns
of `documents`; the last returns the packed pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.decontamination import contamination
from ledgerlens.llm.lines import drop_repeated_lines
from ledgerlens.llm.near_duplicates import near_duplicates
from ledgerlens.llm.packing import pack_documents, tokenizer_file
from ledgerlens.llm.quality import fit_quality, grade_documents
from ledgerlens.llm.storage import broadcast_if_small, stored
from ledgerlens.sources.tables import table_path


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` without the documents whose doc_id is in `rejected`; rows without id stay."""
    ids = stored(rejected.select(F.col("doc_id").alias("_rejected")).distinct(), "rejected")
    return docs.join(broadcast_if_small(ids), F.col("doc_id") == F.col("_rejected"), "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds toxic or poor."""
    model = fit_quality(docs, spark.read.parquet(table_path(base_dir, "labels")))
    return _without(docs, grade_documents(docs, model).where(~F.col("kept")))


def drop_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take repeated lines out of the texts, and drop documents of which nothing is left."""
    cleaned = drop_repeated_lines(docs, count_as="_removed").where("_removed = 0 or text rlike '[^ \\t\\n\\r]'")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("_removed") > 0, F.length("text"))
                                     .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark text in at least one word of twenty."""
    items = spark.read.parquet(table_path(base_dir, "benchmark"))
    return _without(docs, contamination(docs, items).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the remaining documents into token sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality_classifier", keep_good),
    ("line_dedup", drop_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written to the shared
    folder and read again by the next."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name)
    return docs
