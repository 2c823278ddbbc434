"""The operators applied to whole tables of a folder: each job takes a session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.collocations import collocations
from costlens.llm.decontaminate import find_test_items
from costlens.llm.jaccard_join import similar_groups
from costlens.llm.mixing import mix_sources
from costlens.llm.neighbours import near_vectors
from costlens.llm.quality import score_quality
from costlens.llm.repeats import remove_repeats
from costlens.llm.secrets import find_secrets, secret_digest
from costlens.llm.token_files import write_token_files
from costlens.llm.top_products import top_products
from costlens.llm.toxicity import score_toxicity
from costlens.llm.url_filter import Rule, judge_urls
from costlens.llm.variants import group_variants

SITE_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, plain or encoded."""
    return secret_digest(find_secrets(_table(spark, folder, "documents")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with source weights 5, 2, 1 takes of every document."""
    mixed = mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' urls the site rules and the unwanted words allow."""
    return judge_urls(_table(spark, folder, "pages"), SITE_RULES)


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's token ids lie in the token files, and their checksum."""
    files = write_token_files(_table(spark, folder, "documents"), tokenizer_file(), END_ID)
    return files.read(spark).withColumnRenamed("id", "doc_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return similar_groups(_table(spark, folder, "documents"), words=4, percent=85)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learnt from the labelled ones."""
    return score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every document is prose or junk."""
    return score_quality(_table(spark, folder, "documents"))


def leaked_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which items of the benchmark."""
    return find_test_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that stand elsewhere too."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of at least 0.93."""
    return near_vectors(_table(spark, folder, "embeddings"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words one letter apart in all documents, each with the frequent form it stands for."""
    return group_variants(_table(spark, folder, "documents"))


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth one."""
    return top_products(_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def frequent_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return collocations(_table(spark, folder, "documents"))
