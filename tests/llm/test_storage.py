"""Disk that operators on texts take while they run."""

import time

import pandas as pd
from pyspark.sql import functions as F

from costlens.llm.storage import keep, limit_batches


def test_kept_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before = shuffled()
    kept = keep(spark.range(20_000).groupBy((F.col("id") % 5_000).alias("part")).count(), "counts")
    until = time.time() + 10
    while shuffled() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled() - before
    assert kept.count() == 5_000


def test_batches_of_long_texts_have_fewer_rows(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.unset(setting)
    try:
        limit_batches(spark)
        texts = spark.range(0, 10_000, 1, 1).select(F.repeat(F.lit("x"), 2_000).alias("text"))
        sizes = texts.mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n int").toPandas()["n"]
        assert sizes.sum() == 10_000 and sizes.max() < 3_000
        spark.conf.set(setting, "1000000")
        limit_batches(spark)
        assert spark.conf.get(setting) == "1000000"
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)
