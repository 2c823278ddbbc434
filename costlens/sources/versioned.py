"""Tables replaced in one step: every load writes a new, immutable version.

A version is a folder ``v<number>`` written by one Spark job; it becomes
visible only when the job has committed (Hadoop's ``_SUCCESS`` marker).
Readers always open the newest committed version, so a failed load leaves the
previous table in place and a concurrent reader never sees half a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlens.sources import fs


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    names = [d for d in fs.list_dirs(spark, table_dir) if d.startswith("v") and d[1:].isdigit()]
    return [d for d in names if fs.exists(spark, f"{table_dir}/{d}/_SUCCESS")]


def replace_table(df: DataFrame, table_dir: str, fmt: str = "parquet", parts: tuple[str, ...] = ()) -> str:
    """Write ``df`` as the new current version of the table; returns its folder.

    ``parts`` names columns whose values get a folder each.
    """
    spark = df.sparkSession
    names = [d for d in fs.list_dirs(spark, table_dir) if d.startswith("v") and d[1:].isdigit()]
    nxt = max([int(d[1:]) for d in names], default=0) + 1
    path = f"{table_dir}/v{nxt:08d}"
    df.write.mode("errorifexists").format(fmt).partitionBy(*parts).save(path)
    return path


def read_current(spark: SparkSession, table_dir: str, fmt: str = "parquet") -> DataFrame:
    versions = committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version of {table_dir}")
    return spark.read.format(fmt).load(f"{table_dir}/{versions[-1]}")
