"""Headed CSV exports for dashboards and for the hand-off to the loader.

Values are formatted in Spark before writing: NULL is an empty field,
booleans are ``True``/``False``, dates ``yyyy-MM-dd`` and doubles plain
decimal text without an exponent (the shortest text that reads back as the
same double).  Leading and trailing spaces of text are kept.  Line breaks within a
text are escaped: with one record on one line, any part of a large file can be
read by itself.  Row counts are collected while writing, with an observation, not
by a second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlens.functions.text import on_one_line

CSV_OPTIONS = {
    "escape": '"',  # a quote within a field is doubled, as standard CSV readers expect
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
}


def plain_decimal(x: Column) -> Column:
    """Shortest decimal text of a double, without exponent (``12.5``, ``12345678.0``)."""
    text = F.regexp_replace(x.cast("decimal(38,18)").cast("string"), "0+$", "")
    return F.when(x.isNotNull(), F.regexp_replace(text, "[.]$", ".0"))


def csv_ready(df: DataFrame) -> DataFrame:
    """Turn every column into its export text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c, "True").when(~c, "False")
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = plain_decimal(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.StringType):
            c = on_one_line(c)
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as a headed CSV folder; returns the number of data lines written."""
    obs = Observation()
    observed = csv_ready(df).observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return int(obs.get["rows"])


def export_frames(frames: dict[str, DataFrame], root: str) -> dict[str, int]:
    """Write each frame to ``root/<name>`` and return the row count of each."""
    return {name: write_csv(df, f"{root.rstrip('/')}/{name}") for name, df in frames.items()}
