"""Tables and files that an operator writes part-way, in storage the whole cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from costlens.plans.workspace import ensure_checkpoint_dir


#: Spark's setting for removing a query's shuffle files when the query ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's setting for the most bytes in a batch of rows that a Python task gets, and what suits texts.
_BATCH_BYTES, TEXT_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder name that no other run uses, below the session's checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def limit_batches(spark: SparkSession) -> None:
    """From now on, Python tasks of this session get batches of a few megabytes, unless it has a limit already.

    By default a batch has 10,000 rows however long their texts are, and both Spark and Python hold it whole.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(TEXT_BATCH))


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to shared storage and return it read back.

    Later steps then neither repeat the work nor depend on the executors that did it.  The
    shuffle files of the work are removed at once: a chain of steps needs the disk of one.
    """
    spark, path = df.sparkSession, fresh_folder(df.sparkSession, name)
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(_FREE_SHUFFLES) if before is None else spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def portions(batches: Iterator[pd.DataFrame], most: int = 4_000_000, column: str = "text") -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in portions with about ``most`` characters, so that memory does not depend on how long texts are.

    A longer text is a portion of its own.
    """
    for batch in batches:
        size = batch[column].str.len().fillna(0).to_numpy("i8") if len(batch) else np.empty(0, "i8")
        portion = (np.cumsum(size) - size) // most
        for _, rows in batch.groupby(portion, sort=False):
            yield rows
