"""Loading cost exports (headed CSV) into the typed cost table.

``load_cost_table`` reads every field as text and parses the nine table columns
by name.  A strict load fails as a whole, before anything is written, when any
present value does not parse; otherwise such rows are set aside, as text, in a
table of rejects.  The new table is written as a new version, so a failed load
leaves the previous one in place.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from costlens.functions.parsing import PARSERS, parse_error
from costlens.functions.text import with_line_breaks
from costlens.sources.versioned import replace_table

TABLE_COLUMNS = (
    "date",
    "team",
    "resource_category",
    "resource_name",
    "cost",
    "utilization",
    "is_weekend",
    "month",
    "quarter",
)

TABLE_SCHEMA = (
    "date date, team string, resource_category string, resource_name string, cost double, "
    "utilization int, is_weekend boolean, month int, quarter string"
)


class CostLoadError(ValueError):
    """A value of the export does not cast; nothing was loaded."""


def _read_csv(spark: SparkSession, path: str, infer: bool) -> DataFrame:
    df = spark.read.option("header", True).option("escape", '"').option("inferSchema", infer).csv(path)
    names = [f"`{f.name.replace('`', '``')}`" for f in df.schema]
    return df.select(*[with_line_breaks(F.col(n)).alias(f.name) if f.dataType == StringType() else F.col(n) for n, f in zip(names, df.schema)])


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """Scan a headed CSV export with every column as text (no inference).

    Every record is one line; line breaks within a text are read from their escapes.
    """
    return _read_csv(spark, path, infer=False)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Scan a headed CSV export with column types inferred from the values."""
    return _read_csv(spark, path, infer=True)


def typed_costs(text: DataFrame) -> DataFrame:
    """Parse the nine table columns of a text export, by name; extra columns are dropped."""
    return text.select(*[PARSERS[c](F.col(c)).alias(c) for c in TABLE_COLUMNS])


def first_cast_failure(text: DataFrame) -> tuple[str, str] | None:
    """(column, value) of one value that does not cast, or None; one aggregate pass."""
    picks = [
        F.first(F.when(parse_error(c, F.col(c)), F.col(c)), ignorenulls=True).alias(c)
        for c in TABLE_COLUMNS
    ]
    flags = [F.max(parse_error(c, F.col(c)).cast("int")).alias(f"_{c}") for c in TABLE_COLUMNS]
    row = text.agg(*flags, *picks).first()
    for c in TABLE_COLUMNS:
        if row[f"_{c}"]:
            return c, row[c]
    return None


def rejects_dir(table_dir: str) -> str:
    """Where the rows are that the loads of a table set aside."""
    return f"{table_dir.rstrip('/')}_rejects"


def load_cost_table(spark: SparkSession, path: str, table_dir: str, strict: bool = True) -> DataFrame:
    """Load the export at ``path`` as the new version of the cost table and return it.

    A strict load raises :class:`CostLoadError` naming an uncastable value; then nothing is
    written.  With ``strict=False`` rows that hold one go to the table at :func:`rejects_dir`.
    """
    text = read_export_text(spark, path)
    if strict:
        failure = first_cast_failure(text)
        if failure is not None:
            col, value = failure
            raise CostLoadError(f"column {col!r}: value {value!r} does not cast; nothing was loaded")
    else:
        uncastable = reduce(or_, (parse_error(c, F.col(c)) for c in TABLE_COLUMNS))
        replace_table(text.where(uncastable), rejects_dir(table_dir))
        text = text.where(~uncastable)
    written = replace_table(typed_costs(text), table_dir)
    return spark.read.parquet(written)


def load_raw_csv(spark: SparkSession, path: str, table_dir: str) -> DataFrame:
    """Replace the raw table with the export as it is, types inferred.

    Returns one row, ``records_loaded``, the number of data lines loaded.
    """
    raw = read_raw_csv(spark, path)
    written = replace_table(raw, table_dir)
    return spark.read.parquet(written).agg(F.count(F.lit(1)).alias("records_loaded"))
