"""Resources whose cost records stop arriving: deleted ones, and broken cost feeds.

A resource's silence has a deadline, some days after its latest usage date.  The clock is the
latest arrival of any record, kept by Spark as the watermark, and a timer reports the resource
when the clock reaches the deadline, although no record of the resource comes any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from costlens.functions.numeric import CENTS, with_cents
from costlens.streaming.common import cost_stream, run_available

SILENT_DAYS = 8
DAY = 86_400_000_000
#: The watermark stays this far (microseconds) behind the clock, so that records that arrive with the very latest one still count.
BEHIND = 1_000_000

REPORT_SCHEMA = "resource_name string, last_date date, reported_at timestamp, total_cost double"
_STATE = "last_day int, cents long, reported boolean"
_REPORT = "resource_name string, last_day int, deadline long, cents long"


def _deadline(day: int) -> int:
    return (day + SILENT_DAYS) * DAY


def follow(state: tuple | None, arrivals: np.ndarray) -> tuple[tuple | None, list[tuple[int, int]]]:
    """Go through a resource's ``arrivals`` (time, usage day, cents; by time) from ``state``.

    Returns the new state (latest usage day, cents so far, whether that day is settled) and the
    silences that ended, as usage day and cents up to then.  A day that arrives after its own
    deadline is settled at once: nobody was waiting for it.
    """
    found = []
    last, total, settled = state or (None, 0, True)
    for time, day, cents in arrivals.tolist():
        if not settled and time >= _deadline(last):
            found.append((last, total))
            settled = True
        total += cents
        if last is None or day > last:
            last, settled = day, time >= _deadline(day)
    return (None if last is None else (last, total, settled)), found


def _on_arrival(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    held = state.getOption
    if state.hasTimedOut:
        last, total, _ = held
        held, found = (last, total, True), [(last, total)]
    else:
        arrivals = np.concatenate([b[["time", "day", "cents"]].to_numpy("i8") for b in ([x.dropna(subset=["day"]) for x in batches])])
        held, found = follow(held, arrivals[np.argsort(arrivals[:, 0], kind="stable")]) if key[0] is not None else (None, [])
    if held is not None:
        last, total, settled = held
        # The timer goes off once the watermark is past it, which is when the clock reaches the deadline.
        timer = (_deadline(last) - BEHIND) // 1000 - 1
        if not settled and timer <= state.getCurrentWatermarkMs():
            found, settled = [*found, (last, total)], True
        state.update((last, total, settled))
        if not settled:
            state.setTimeoutTimestamp(max(timer, 1))
    yield pd.DataFrame([(key[0], day, _deadline(day), cents) for day, cents in found], columns=["resource_name", "last_day", "deadline", "cents"])


def silent_resources(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> DataFrame:
    """One report for each time that a resource's records stopped for 8 days after their latest usage date.

    Files must come in the order of ``ingested_at``.  Records without a resource name or a date
    only move the clock; repeated ones count each time.  ``total_cost`` is the resource's cost of
    all records before the deadline.  The result does not depend on how records are dealt to
    batches, and restarts neither lose nor repeat a report.
    """
    arrivals = with_cents(cost_stream(spark, source, max_files)).withWatermark("ingested_at", f"{BEHIND // 1000} milliseconds")
    rows = arrivals.select(
        "resource_name",
        "ingested_at",
        F.unix_micros("ingested_at").alias("time"),
        F.unix_date("date").alias("day"),
        F.coalesce(CENTS, F.lit(0)).alias("cents"),
    )
    reports = rows.groupBy("resource_name").applyInPandasWithState(_on_arrival, _REPORT, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    out = reports.select(
        "resource_name",
        F.date_from_unix_date("last_day").alias("last_date"),
        F.timestamp_micros("deadline").alias("reported_at"),
        (F.col("cents") / F.lit(100.0)).alias("total_cost"),
    )
    table = f"{work}/silences"
    run_available(out.writeStream.format("parquet").option("path", table), f"{work.rstrip('/')}/_checkpoint")
    return spark.read.schema(REPORT_SCHEMA).parquet(table)
