"""Z-score cost anomalies against per-series baselines.

The baseline of a series is the mean and sample standard deviation of all of
its costs, outliers included.  It is computed by a grouped aggregate (partial
aggregation on the map side, one small row per series) and attached back to
the rows with a size-checked broadcast join, so the cost rows themselves are
never shuffled by series and a hot series cannot overload one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.calendar import year_month
from costlens.functions.numeric import CENTS, money_sum, round2, with_cents
from costlens.functions.summary import cost_count, cost_deviation, mean_cost
from costlens.plans.joins import attach, broadcast_if_small, materialize

SERIES = ("team", "resource_category")
SEVERITIES = ("WARNING", "CRITICAL")

ANOMALY_COLUMNS = (
    "date",
    "team",
    "resource_category",
    "resource_name",
    "cost",
    "baseline_mean",
    "anomaly_threshold",
    "z_score",
    "severity",
)


def series_baseline(facts: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Mean ``m``, sample deviation ``s`` and row count ``n`` of non-NULL cost per series.

    Series with a NULL key are left out, as are series whose deviation is
    undefined (one row) or zero (constant cost): no row can stand out there.
    """
    facts = with_cents(facts)
    present = facts.where(F.col(CENTS).isNotNull() & _keys_present(keys))
    stats = present.groupBy(*keys).agg(
        mean_cost(facts).alias("m"),
        cost_deviation(facts).alias("s"),
        cost_count(facts).alias("n"),
    )
    return stats.where(F.col("s") > 0)


def _keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def flag_anomalies(
    rows: DataFrame,
    m: Column,
    s: Column,
    cost: Column,
    warn: float = 2.0,
    critical: float = 3.0,
) -> DataFrame:
    """Keep rows with ``cost > m + warn*s`` and add the rounded scores and severity."""
    return rows.where(cost > m + warn * s).withColumns(
        {
            "baseline_mean": round2(m),
            "anomaly_threshold": round2(m + warn * s),
            "z_score": round2((cost - m) / s),
            "severity": F.when(cost > m + critical * s, "CRITICAL").otherwise("WARNING"),
        }
    )


def cost_anomalies(
    facts: DataFrame,
    keys: Sequence[str] = SERIES,
    warn: float = 2.0,
    critical: float = 3.0,
    by: Sequence[str] = (),
    sort: bool = True,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Cost rows far above the mean of their series, with z-score and severity.

    One-sided and strict: a row is kept when ``cost > m + warn*s`` and is
    ``CRITICAL`` when ``cost > m + critical*s``.  The threshold shown is always
    the warning one.  ``by`` adds leading key columns (for example a billing
    account) that are kept in the output.  Sorted by cost, highest first.  With a
    ``summary`` of the rows by series, the baselines come from that.
    """
    facts = with_cents(facts)
    series = (*by, *keys)
    stats = series_baseline(facts if summary is None else summary, series)
    rows = facts.where(F.col(CENTS).isNotNull() & _keys_present(series))
    joined = attach(rows, stats, series)
    out = flag_anomalies(joined, F.col("m"), F.col("s"), F.col("cost"), warn, critical)
    out = out.select(*by, *_anomaly_columns(keys))
    # the sort samples its input first: dealt out, the few rows found are read again, not the facts
    return highest_first(out.repartition(*series), keys, by) if sort else out


def highest_first(found: DataFrame, keys: Sequence[str] = SERIES, by: Sequence[str] = ()) -> DataFrame:
    """Anomalies sorted by cost, highest first; ties by their other columns."""
    ties = [F.col(c).asc_nulls_last() for c in (*by, "date", *keys, "resource_name")]
    return found.orderBy(F.col("cost").desc(), *ties)


def _anomaly_columns(keys: Sequence[str]) -> list[str]:
    cols = ["date", *keys]
    if "resource_name" not in keys:
        cols.append("resource_name")
    return cols + ["cost", "baseline_mean", "anomaly_threshold", "z_score", "severity"]


def resource_cost_anomalies(facts: DataFrame) -> DataFrame:
    """Anomalies against the baseline of each individual resource."""
    return cost_anomalies(facts, keys=("team", "resource_category", "resource_name"))


def monthly_anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Number and cost of anomalies per usage month and severity."""
    return anomalies.groupBy(
        year_month(F.col("date")).alias("year_month"), "severity"
    ).agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        money_sum(F.round(F.col("cost") * 100).cast("long")).alias("anomaly_cost"),
    )


def _moments(n: Column, s1: Column, s2: Column) -> tuple[Column, Column]:
    """Mean and sample deviation in dollars from exact sums of cents and squared cents."""
    mean = s1.cast("double") / (n * F.lit(100.0))
    num = (n.cast("decimal(20,0)") * s2 - s1 * s1).cast("double")
    var = F.try_divide(num, (n * (n - 1)).cast("double")) / F.lit(10000.0)
    return mean, F.sqrt(F.greatest(var, F.lit(0.0)))


def highest_values(values: DataFrame, keys: Sequence[str], chunk: int) -> DataFrame:
    """The ``chunk`` highest distinct costs of each series, highest first, as one array."""
    w = Window.partitionBy(*keys).orderBy(F.col(CENTS).desc())
    top = values.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= chunk)
    return top.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(CENTS, "w", "w1", "w2")), asc=False).alias("vals")
    )


def iterative_clean_baseline(
    facts: DataFrame,
    keys: Sequence[str] = SERIES,
    critical: float = 3.0,
    chunk: int = 1000,
) -> DataFrame:
    """Series baselines recomputed after repeatedly removing critical outliers.

    Each pass computes the mean ``m`` and sample deviation ``s`` of the kept
    rows of every series and removes the kept rows above ``m + critical*s``.
    A series stops after a pass that removes nothing, or when fewer than 2
    rows remain or ``s`` is 0 or NULL.  ``passes`` counts the passes that
    removed rows.

    A pass removes a top segment of the kept costs, so the passes of a series
    are one walk down its distinct costs from the highest: values above the
    current line are removed; the first value at or below it ends the pass,
    the line is recomputed from the remaining moments, and the walk goes on
    only if that value is above the new line.  The walk is a fold
    (``aggregate``) over the series' ``chunk`` highest remaining costs; a
    series whose chunk is used up first drops all other costs above its current
    line by one sum, then continues with its next chunk in another round, so the
    rounds are at most as many as the passes.  Memory per series is bounded by ``chunk`` and every cost can be
    reached.  Moments are exact sums of cents and squared cents.

    The chunk is picked with ``row_number() <= chunk``; up to Spark's
    window-group-limit threshold (1000 by default) the optimizer keeps only
    each map task's top ``chunk`` values per series before the shuffle, so a
    series with millions of distinct costs never lands whole in one task.
    """
    facts = with_cents(facts)
    rows = facts.where(F.col(CENTS).isNotNull() & _keys_present(keys))
    big = F.col(CENTS).cast("decimal(38,0)")
    values = rows.groupBy(*keys, CENTS).agg(F.count(F.lit(1)).alias("w"))
    values = values.select(
        *keys, CENTS, "w", (F.col("w") * big).alias("w1"), (F.col("w") * big * big).alias("w2")
    ).persist()
    on = list(keys)

    def line_of(n: Column, s1: Column, s2: Column) -> Column:
        m, sd = _moments(n, s1, s2)
        return F.when((n >= 2) & (sd > 0), m + critical * sd)

    totals = values.groupBy(*keys).agg(
        F.sum("w").alias("n"), F.sum("w1").alias("s1"), F.sum("w2").alias("s2")
    )
    state = totals.select(
        *keys,
        F.col("n").alias("rows_total"),
        F.lit(None).cast("long").alias("cutoff"),
        F.struct(
            F.col("n").alias("n"),
            F.col("s1").alias("s1"),
            F.col("s2").alias("s2"),
            line_of(F.col("n"), F.col("s1"), F.col("s2")).alias("line"),
            F.lit(False).alias("rem"),
            F.lit(0).alias("passes"),
            line_of(F.col("n"), F.col("s1"), F.col("s2")).isNull().alias("done"),
            F.lit(None).cast("long").alias("low"),
        ).alias("acc"),
    )
    state, size = materialize(state)

    def step(acc: Column, x: Column) -> Column:
        c = x[CENTS] / F.lit(100.0)
        n, s1, s2 = acc["n"] - x["w"], acc["s1"] - x["w1"], acc["s2"] - x["w2"]
        over = c > acc["line"]
        new_line = line_of(acc["n"], acc["s1"], acc["s2"])
        # the value ends a pass that removed rows and is above the next line
        again = ~over & acc["rem"] & new_line.isNotNull() & (c > new_line)
        remove = ~acc["done"] & (over | again)
        ends = ~acc["done"] & ~over & acc["rem"]
        return F.struct(
            F.when(remove, n).otherwise(acc["n"]).alias("n"),
            F.when(remove, s1).otherwise(acc["s1"]).alias("s1"),
            F.when(remove, s2).otherwise(acc["s2"]).alias("s2"),
            F.when(ends, new_line).otherwise(acc["line"]).alias("line"),
            F.when(remove, F.lit(True)).when(ends, F.lit(False)).otherwise(acc["rem"]).alias("rem"),
            (acc["passes"] + ends.cast("int")).alias("passes"),
            (acc["done"] | ~remove).alias("done"),
            F.when(remove, x[CENTS]).otherwise(acc["low"]).alias("low"),
        )

    def below_line(state: DataFrame) -> DataFrame:
        """``state`` after removing all that is still above the lines of the series that go on."""
        lines = state.where(~F.col("acc.done")).select(*keys, "cutoff", F.col("acc.line").alias("line"))
        above = values.join(broadcast_if_small(lines, size), on).where(
            (F.col(CENTS) <= F.col("cutoff")) & (F.col(CENTS) / F.lit(100.0) > F.col("line"))
        )
        sums = above.groupBy(*keys).agg(
            F.sum("w").alias("w"), F.sum("w1").alias("w1"), F.sum("w2").alias("w2"), F.min(CENTS).alias("least")
        )
        acc = F.col("acc")
        removed = (
            acc.withField("n", acc["n"] - F.col("w"))
            .withField("s1", acc["s1"] - F.col("w1"))
            .withField("s2", acc["s2"] - F.col("w2"))
            .withField("rem", F.lit(True))
            .withField("low", F.col("least"))
        )
        some = F.col("w").isNotNull()
        return state.join(sums, on, "left").select(
            *keys,
            "rows_total",
            F.when(some, F.col("least") - 1).otherwise(F.col("cutoff")).alias("cutoff"),
            F.when(some, removed).otherwise(acc).alias("acc"),
        )

    first = True
    while True:
        active = state.where(~F.col("acc.done")).select(*keys, "cutoff")
        if active.isEmpty():
            break
        if not first:
            nxt, _ = materialize(below_line(state), count=False)
            state.unpersist()
            state = nxt
            active = state.where(~F.col("acc.done")).select(*keys, "cutoff")
        first = False
        cands = values.join(broadcast_if_small(active, size), on).where(
            F.col("cutoff").isNull() | (F.col(CENTS) <= F.col("cutoff"))
        )
        chunks = highest_values(cands, keys, chunk)
        walked = state.join(chunks, on, "left").select(
            *keys,
            "rows_total",
            "vals",
            F.when(F.col("vals").isNull(), F.col("acc"))
            .otherwise(F.aggregate("vals", F.col("acc"), step))
            .alias("walked"),
            "cutoff",
        )
        # a chunk shorter than ``chunk`` held every remaining cost: the walk is complete
        full = F.coalesce(F.size("vals"), F.lit(0)) == chunk
        finished = F.col("walked.done") | ~full
        nxt = walked.select(
            *keys,
            "rows_total",
            F.when(F.col("walked.done"), F.col("cutoff"))
            .otherwise(F.col("walked.low") - 1)
            .alias("cutoff"),
            F.col("walked").withField("done", finished).alias("acc"),
        )
        nxt, _ = materialize(nxt, count=False)
        state.unpersist()
        state = nxt
    values.unpersist()
    a = F.col("acc")
    m, sd = _moments(a["n"], a["s1"], a["s2"])
    return state.select(
        *keys,
        a["n"].cast("long").alias("rows_kept"),
        (F.col("rows_total") - a["n"]).cast("long").alias("rows_removed"),
        a["passes"].cast("int").alias("passes"),
        m.alias("clean_mean"),
        F.when(a["n"] >= 2, sd).alias("clean_stddev"),
    )


def anomaly_streaks(facts: DataFrame, keys: Sequence[str] = SERIES, warn: float = 2.0) -> DataFrame:
    """Runs of consecutive days on which a series' daily spend is above its warning line.

    Daily totals per series are aggregated first; the line is the mean plus
    ``warn`` sample deviations of the series' daily totals.  Flagged days are
    grouped into runs of consecutive calendar days (a day number minus its
    rank within the flagged days is constant along a run), so a one-day spike
    and a lasting shift in spend can be told apart.
    """
    facts = with_cents(facts).where(F.col("date").isNotNull() & _keys_present(keys))
    daily = facts.groupBy(*keys, "date").agg(F.sum(CENTS).alias("cents")).where(F.col("cents").isNotNull())
    big = F.col("cents").cast("decimal(38,0)")
    stats = daily.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(big).alias("s1"), F.sum(big * big).alias("s2")
    )
    m, sd = _moments(F.col("n"), F.col("s1"), F.col("s2"))
    lines = stats.select(*keys, (m + warn * sd).alias("line"), (sd > 0).alias("spread")).where("spread")
    flagged = attach(daily, lines.drop("spread"), list(keys)).where(
        F.col("cents") / F.lit(100.0) > F.col("line")
    )
    w = Window.partitionBy(*keys).orderBy("date")
    runs = flagged.withColumn("_run", F.unix_date("date") - F.row_number().over(w))
    return runs.groupBy(*keys, "_run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        (F.sum("cents") / F.lit(100.0)).alias("streak_cost"),
        F.round(F.max("line"), 2).alias("daily_line"),
    ).drop("_run")
