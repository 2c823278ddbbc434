"""Prepare a folder's documents for training: filter, deduplicate, decontaminate, mix, tokenize.

Each stage takes a session, the documents its predecessor kept and the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlens.llm.decontaminate import without_test_items
from costlens.llm.jaccard_join import one_of_each_group
from costlens.llm.jobs import END_ID, tokenizer_file
from costlens.llm.mixing import mixed_documents
from costlens.llm.quality import keep_prose
from costlens.llm.storage import keep, limit_batches
from costlens.llm.token_files import write_token_files


def prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier takes for prose."""
    limit_batches(spark)
    return keep_prose(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    limit_batches(spark)
    return one_of_each_group(docs)


def untested(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no item of the benchmark."""
    limit_batches(spark)
    return without_test_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as a mix of their sources takes them."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each document lies in the token files."""
    limit_batches(spark)
    return write_token_files(docs, tokenizer_file(), END_ID).read(spark).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", prose),
    ("near duplicates", one_of_each),
    ("decontamination", untested),
    ("source mix", mixed),
    ("token files", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn over the documents; each is written and read again before the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
