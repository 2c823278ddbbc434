"""Join strategies for attaching small, derived tables to the cost facts.

Many reports compute a statistic per group (a series baseline, a newest month,
an expanded event calendar) and join it back to the rows it came from.  The
derived side is small by construction, but its size is only known once it has
been computed.  ``attach`` measures it first and broadcasts it only when it is
under a row bound, so the large side is never shuffled; above the bound it
falls back to a shuffle join, where adaptive execution splits hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.plans.workspace import ensure_checkpoint_dir

# Default largest row count of a derived table that is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 500_000
BROADCAST_ROWS_CONF = "spark.costlens.broadcastMaxRows"


def broadcast_row_bound(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_ROWS_CONF, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def materialize(df: DataFrame, count: bool = True) -> tuple[DataFrame, int]:
    """Compute a small derived table once and return it with its row count.

    The rows are written to the session's checkpoint folder.  Unlike cached rows they are never
    taken for a later computation over the same path, whose files may have changed, and they
    hold no memory.  ``count=False`` skips counting (-1 is returned).
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    return df, (df.count() if count else -1)


def broadcast_if_small(df: DataFrame, rows: int, max_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when its measured row count is within the bound."""
    bound = broadcast_row_bound(df) if max_rows is None else max_rows
    return F.broadcast(df) if rows <= bound else df


def attach(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str] | Column,
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join ``small`` (derived, expected small) onto ``big`` with a checked broadcast."""
    small, rows = materialize(small)
    small = broadcast_if_small(small, rows, max_rows)
    return big.join(small, on=list(on) if not isinstance(on, Column) else on, how=how)
