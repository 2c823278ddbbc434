"""The stages of the corpus pipeline over small tables."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from costlens.llm.storage import portions

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")


def test_all_stages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = corpus_pipeline.run(spark, sf001)
    places = sorted((x.start, x.n_tokens) for x in got.collect())
    # The token files hold the documents one after another.
    assert len(places) > 50 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    kept = docs.join(got.select("doc_id").distinct(), "doc_id")
    assert kept.count() == kept.select("text").distinct().count() == got.select("doc_id").distinct().count()
    leaked = kept.join(spark.read.parquet(f"{sf001}/benchmark.parquet").withColumnRenamed("text", "item"), F.col("text").contains(F.col("item")))
    assert leaked.isEmpty()


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_portions_keep_every_row():
    batch = pd.DataFrame({"text": ["a" * 5, None, "b" * 50, "", "c" * 9, "d" * 2], "n": range(6)})
    parts = list(portions(iter([batch, batch.iloc[:0]]), most=10))
    assert [n for p in parts for n in p["n"]] == list(range(6)) and max(p["text"].str.len().sum() for p in parts) <= 55
