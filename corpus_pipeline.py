"""Clean a document table for language-model training, one written stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleflow.llm import decontaminate, passages, pieces, quality, simhash
from candleflow.session import run_folder
from candleflow.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and depleted documents, and lines that a host's documents share too often."""
    return quality.keep_good_documents(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_first_of_groups(docs)


def passages_once(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds."""
    return passages.cut_passages(docs, passages.repeated_passages(docs))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the texts into piece ids, checked by decoding them."""
    return pieces.tokenize(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each_group),
    ("repeated passages", passages_once),
    ("benchmark decontamination", without_benchmarks),
    ("pieces", as_pieces),
]

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the document table; each result is written and read again.

    Meanwhile Spark deletes each job's shuffle files as soon as the job ends.
    Else they would fill the disks until the last stage is done.
    """
    docs = read_table(spark, data_dir, "documents")
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        for name, stage in STAGES:
            folder = run_folder(spark, name.replace(" ", "_"))
            stage(spark, docs, data_dir).write.parquet(folder)
            docs = spark.read.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return docs
