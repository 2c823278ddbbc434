"""Shared pieces of the streaming jobs: sources, triggers and replay-safe batch tables.

Sources are file streams with a declared schema (never inferred).  Jobs
whose result is a keyed table write each micro-batch's updated rows to a
folder named by the batch id, overwriting it: when Spark replays a batch
after a restart it rewrites the same folder, so a batch is never counted
twice.  The current table is the newest batch's row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from costlens.operators.records import RECORD_SCHEMA
from costlens.sources import fs

EXPORT_LINE_SCHEMA = (
    "line_id bigint, file_name string, line_no int, date string, team string, "
    "resource_category string, resource_name string, cost string, utilization string, "
    "is_weekend string, month string, quarter string, currency string"
)

BATCH = "_batch"
COMPACTED = "_compacted"


def read_stream(spark: SparkSession, source: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def cost_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving cost records (the twelve columns of the feed)."""
    return read_stream(spark, source, RECORD_SCHEMA, max_files_per_trigger)


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now (in as many batches as the source allows), then stop."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replay-safe write of one micro-batch's rows."""
    df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
        batch_path(root, batch_id)
    )


def committed_batches(spark: SparkSession, root: str, after: int = -1) -> list[str]:
    """Folders of the committed batches under ``root`` with a batch id above ``after``."""
    return [
        f"{root}/{d}"
        for d in fs.list_dirs(spark, root)
        if d.startswith("batch=")
        and int(d[len("batch="):]) > after
        and fs.exists(spark, f"{root}/{d}/_SUCCESS")
    ]


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    paths = committed_batches(spark, root)
    full = f"{schema}, {BATCH} bigint"
    if not paths:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(*paths)


COMPACT_AFTER = 64


def _last_compaction(spark: SparkSession, root: str) -> tuple[int, str | None]:
    folder = f"{root}/{COMPACTED}"
    done = [
        int(d[len("upto="):])
        for d in fs.list_dirs(spark, folder)
        if d.startswith("upto=") and fs.exists(spark, f"{folder}/{d}/_SUCCESS")
    ]
    if not done:
        return -1, None
    upto = max(done)
    return upto, f"{folder}/upto={upto:012d}"


def _newest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the greatest batch id, batch id kept."""
    others = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(BATCH)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def latest_per_key(
    spark: SparkSession,
    root: str,
    schema: str,
    keys: Sequence[str],
    compact_after: int = COMPACT_AFTER,
) -> DataFrame:
    """The newest batch's row of every key of an update-mode result table.

    Reads the last compaction (the newest row per key up to some batch) and
    the batches committed after it.  Once ``compact_after`` batches have
    piled up past it, their merge with it is written as a new compaction, so
    a long-running stream's result is read from one compaction and a bounded
    number of batch folders.  Nothing is deleted; rewriting a compaction
    after a stop produces the same rows.
    """
    full = f"{schema}, {BATCH} bigint"
    upto, base = _last_compaction(spark, root)
    newer = committed_batches(spark, root, after=upto)
    paths = ([base] if base else []) + newer
    if not paths:
        rows = spark.createDataFrame([], full)
    else:
        rows = spark.read.schema(full).parquet(*paths)
    latest = _newest_rows(rows, keys)
    if len(newer) >= compact_after:
        last = max(int(p.rsplit("batch=", 1)[1]) for p in newer)
        target = f"{root}/{COMPACTED}/upto={last:012d}"
        latest.write.mode("overwrite").parquet(target)
        latest = spark.read.schema(full).parquet(target)
    return latest.drop(BATCH)


def keyed_updates(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing update-mode rows replay-safely under ``root``."""

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, root, batch_id)

    return sink
