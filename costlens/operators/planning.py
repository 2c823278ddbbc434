"""Planned cost events and expected spend.

Planned events are date intervals with an optional team and category (NULL
means every team or category) and a multiplier.  Instead of testing every
event against every cost row, the events are expanded to one row per covered
day and reduced to the largest multiplier per day and key, separately for the
four wildcard patterns.  Each pattern is then a plain equi-join on
``(date[, team][, resource_category])``: a hash join against a small table
rather than a nested loop.  The number of (event, day) rows bounds the size
of every pattern table; they are broadcast when that bound is small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.calendar import month_start, weekday, year_month
from costlens.functions.numeric import CENTS, round2, with_cents
from costlens.plans.joins import broadcast_if_small, materialize

# (event team given, event category given) -> join keys besides the date.
PATTERNS = (
    (True, True, ("team", "resource_category")),
    (True, False, ("team",)),
    (False, True, ("resource_category",)),
    (False, False, ()),
)


def _pattern_filter(team_given: bool, cat_given: bool) -> Column:
    t = F.col("team").isNotNull() if team_given else F.col("team").isNull()
    c = F.col("resource_category").isNotNull() if cat_given else F.col("resource_category").isNull()
    return t & c


def event_days(spikes: DataFrame) -> DataFrame:
    """One row per planned event and covered day; reversed events cover nothing."""
    valid = spikes.where(F.col("end_date") >= F.col("start_date"))
    return valid.select(
        "spike_id",
        F.explode(F.sequence(F.col("start_date"), F.col("end_date"))).alias("day"),
        "team",
        "resource_category",
        "multiplier",
    )


def event_day_count(spikes: DataFrame) -> int:
    """Number of (event, covered day) rows: an upper bound on every multiplier table."""
    days = F.when(F.col("end_date") >= F.col("start_date"), F.datediff("end_date", "start_date") + 1)
    return int(spikes.select(F.coalesce(F.sum(days), F.lit(0))).first()[0])


def event_multiplier_tables(spikes: DataFrame) -> list[tuple[tuple[str, ...], DataFrame]]:
    """For each wildcard pattern, the largest multiplier per (day, pattern keys)."""
    days = event_days(spikes)
    out = []
    for team_given, cat_given, keys in PATTERNS:
        t = (
            days.where(_pattern_filter(team_given, cat_given))
            .groupBy("day", *keys)
            .agg(F.max("multiplier").alias("multiplier"))
        )
        out.append((keys, t))
    return out


def with_event_multiplier(
    df: DataFrame,
    spikes: DataFrame,
    date_col: str = "date",
    team_col: str = "team",
    category_col: str = "resource_category",
) -> DataFrame:
    """Add ``event_multiplier``: the greatest of 1.0 and the covering events' multipliers.

    Overlapping events take the maximum, not the product; multipliers below 1
    have no effect.  Team and category match exactly; a NULL row key matches
    only a NULL (wildcard) event key.  The row count is preserved.
    """
    names = {"team": team_col, "resource_category": category_col}
    bound = event_day_count(spikes)
    out = df
    picked = []
    for i, (keys, table) in enumerate(event_multiplier_tables(spikes)):
        col = f"_event_m{i}"
        renamed = table.select(
            F.col("day").alias(f"_event_day{i}"),
            *[F.col(k).alias(f"_event_{k}{i}") for k in keys],
            F.col("multiplier").alias(col),
        )
        cond = F.col(date_col) == F.col(f"_event_day{i}")
        for k in keys:
            cond = cond & (F.col(names[k]) == F.col(f"_event_{k}{i}"))
        out = out.join(broadcast_if_small(renamed, bound), cond, "left").drop(
            f"_event_day{i}", *[f"_event_{k}{i}" for k in keys]
        )
        picked.append(F.col(col))
    out = out.withColumn("event_multiplier", F.greatest(F.lit(1.0), *picked))
    return out.drop(*[f"_event_m{i}" for i in range(len(PATTERNS))])


def series_calendar(
    series: DataFrame,
    start: dt.date | str = "2024-01-01",
    days: int = 365,
    keys: tuple[str, ...] = ("team", "resource_category"),
) -> DataFrame:
    """Every day of a planning period for every series, ``day_index`` from 0.

    The days are generated per series row (``explode(sequence)``), so the
    grid is built in parallel where the series rows live, without a join.
    """
    start_col = F.to_date(F.lit(str(start)))
    grid = series.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("day_index"))
    return grid.select(
        F.date_add(start_col, F.col("day_index")).alias("date"),
        F.col("day_index").cast("int").alias("day_index"),
        *keys,
    )


def cost_series(facts: DataFrame, keys: tuple[str, ...] = ("team", "resource_category")) -> DataFrame:
    """Distinct series of the cost table with every key present."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return facts.where(cond).select(*keys).distinct()


def _required(value: Column, message: str) -> Column:
    """``value``, or fail the job when it is NULL (a missing lookup row)."""
    return F.when(value.isNull(), F.raise_error(F.lit(message))).otherwise(value)


def planned_cost(
    budgets: DataFrame,
    growth: DataFrame,
    seasonal: DataFrame,
    weekdays: DataFrame,
    spikes: DataFrame,
    start: dt.date | str,
    days: int,
) -> DataFrame:
    """Spread monthly budgets into planned daily spend, not rounded (``planned_cost``).

    ``monthly_base / 30 * (1 + annual_growth) ^ (day_index / 365) * seasonal
    factor * weekday factor * event multiplier``, one row
    per budget row and day.  A team without growth, or a month or weekday
    without a factor, fails the job.
    """
    grid = series_calendar(budgets.select("team", "resource_category", "monthly_base"), start, days,
                           keys=("team", "resource_category", "monthly_base"))
    grid = grid.withColumns({"_month": F.month("date"), "_weekday": weekday(F.col("date"))})
    g = growth.select(F.col("team").alias("_g_team"), F.col("annual_growth"))
    s = seasonal.select(F.col("month").alias("_s_month"), F.col("factor").alias("_seasonal"))
    w = weekdays.select(F.col("weekday").alias("_w_day"), F.col("factor").alias("_weekday_f"))
    for table, cond in (
        (g, F.col("team") == F.col("_g_team")),
        (s, F.col("_month") == F.col("_s_month")),
        (w, F.col("_weekday") == F.col("_w_day")),
    ):
        grid = grid.join(broadcast_if_small(table, table.count()), cond, "left")
    grid = with_event_multiplier(grid, spikes)
    growth_v = _required(F.col("annual_growth"), "team without a growth row")
    seasonal_v = _required(F.col("_seasonal"), "month without a seasonal factor")
    weekday_v = _required(F.col("_weekday_f"), "weekday without a weekday factor")
    value = (
        F.col("monthly_base") / 30.0
        * F.pow(1 + growth_v, F.col("day_index") / 365.0)
        * seasonal_v
        * weekday_v
        * F.col("event_multiplier")
    )
    return grid.select("date", "day_index", "team", "resource_category", value.alias("planned_cost"))


def expected_cost(
    budgets: DataFrame,
    growth: DataFrame,
    seasonal: DataFrame,
    weekdays: DataFrame,
    spikes: DataFrame,
    start: dt.date | str = "2024-01-01",
    days: int = 365,
) -> DataFrame:
    """Expected daily spend of every budget: :func:`planned_cost`, rounded to the cent."""
    planned = planned_cost(budgets, growth, seasonal, weekdays, spikes, start, days)
    return planned.select("date", "day_index", "team", "resource_category", round2(F.col("planned_cost")).alias("expected_cost"))


def budget_vs_actual_daily(
    facts: DataFrame,
    expected: DataFrame,
) -> DataFrame:
    """Daily actual spend against expected spend per budgeted team and category."""
    facts = with_cents(facts)
    actual = facts.groupBy(
        F.col("date").alias("_a_date"),
        F.col("team").alias("_a_team"),
        F.col("resource_category").alias("_a_cat"),
    ).agg(F.sum(CENTS).alias("_actual_cents"))
    cond = (
        (F.col("date") == F.col("_a_date"))
        & (F.col("team") == F.col("_a_team"))
        & (F.col("resource_category") == F.col("_a_cat"))
    )
    joined = expected.join(actual, cond, "left")
    ac = F.coalesce(F.col("_actual_cents"), F.lit(0))
    ec = F.round(F.col("expected_cost") * 100).cast("long")
    return joined.select(
        "date",
        "team",
        "resource_category",
        (ac / F.lit(100.0)).alias("actual_cost"),
        "expected_cost",
        F.round(F.try_divide((ac - ec) * 100, ec), 2).alias("deviation_pct"),
    )


def budget_vs_actual_monthly(facts: DataFrame, expected: DataFrame) -> DataFrame:
    """Monthly actual spend against the sum of the month's expected daily spend."""
    facts = with_cents(facts)
    exp_m = expected.groupBy(
        "team", "resource_category", year_month(F.col("date")).alias("year_month")
    ).agg(F.sum(F.round(F.col("expected_cost") * 100).cast("long")).alias("_ec"))
    actual = facts.groupBy(
        F.col("team").alias("_a_team"),
        F.col("resource_category").alias("_a_cat"),
        year_month(F.col("date")).alias("_a_ym"),
    ).agg(F.sum(CENTS).alias("_ac"))
    cond = (
        (F.col("team") == F.col("_a_team"))
        & (F.col("resource_category") == F.col("_a_cat"))
        & (F.col("year_month") == F.col("_a_ym"))
    )
    joined = exp_m.join(actual, cond, "left")
    ac = F.coalesce(F.col("_ac"), F.lit(0))
    ec = F.col("_ec")
    return joined.select(
        "team",
        "resource_category",
        "year_month",
        (ac / F.lit(100.0)).alias("actual_cost"),
        (ec / F.lit(100.0)).alias("expected_cost"),
        ((ac - ec) / F.lit(100.0)).alias("variance"),
        F.round(F.try_divide((ac - ec) * 100, ec), 2).alias("variance_pct"),
    )


def planned_event_impact(facts: DataFrame, spikes: DataFrame) -> DataFrame:
    """Spend covered by each planned event, and mean record cost inside vs outside its days.

    Cost rows are first reduced to daily totals per (date, team, category);
    each event is matched against the totals of its wildcard pattern, during
    its days (expanded event days joined on date and keys) and over all days.
    """
    facts = with_cents(facts).where(F.col("date").isNotNull())
    daily = facts.groupBy("date", "team", "resource_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(CENTS).alias("costs"),
        F.sum(CENTS).alias("cents"),
    )
    daily, _ = materialize(daily, count=False)
    days = event_days(spikes)
    during_parts, total_parts = [], []
    for team_given, cat_given, keys in PATTERNS:
        sel = _pattern_filter(team_given, cat_given)
        by_day = daily.groupBy("date", *keys).agg(
            F.sum("rows").alias("rows"), F.sum("costs").alias("costs"), F.sum("cents").alias("cents")
        )
        ev = days.where(sel).select("spike_id", F.col("day").alias("date"), *keys)
        during_parts.append(
            ev.join(by_day, ["date", *keys]).groupBy("spike_id").agg(
                F.sum("rows").alias("d_rows"), F.sum("costs").alias("d_costs"), F.sum("cents").alias("d_cents")
            )
        )
        by_keys = daily.groupBy(*keys).agg(F.sum("costs").alias("t_costs"), F.sum("cents").alias("t_cents"))
        evk = spikes.where(sel).select("spike_id", *keys)
        if keys:
            total_parts.append(evk.join(by_keys, list(keys)))
        else:
            # one global total: attach it as scalar subqueries
            total_parts.append(
                evk.withColumns(
                    {
                        "t_costs": by_keys.select("t_costs").scalar(),
                        "t_cents": by_keys.select("t_cents").scalar(),
                    }
                )
            )
    during = during_parts[0]
    for p in during_parts[1:]:
        during = during.unionByName(p)
    totals = total_parts[0].select("spike_id", "t_costs", "t_cents")
    for p in total_parts[1:]:
        totals = totals.unionByName(p.select("spike_id", "t_costs", "t_cents"))
    out = spikes.select("spike_id", "start_date", "end_date").join(during, "spike_id", "left").join(totals, "spike_id", "left")
    d_costs = F.coalesce(F.col("d_costs"), F.lit(0))
    d_cents = F.coalesce(F.col("d_cents"), F.lit(0))
    o_costs = F.coalesce(F.col("t_costs"), F.lit(0)) - d_costs
    o_cents = F.coalesce(F.col("t_cents"), F.lit(0)) - d_cents
    covered = F.when(
        F.col("end_date") >= F.col("start_date"), F.datediff("end_date", "start_date") + 1
    ).otherwise(0)
    return out.select(
        "spike_id",
        covered.cast("int").alias("covered_days"),
        F.coalesce(F.col("d_rows"), F.lit(0)).cast("long").alias("matched_rows"),
        (d_cents / F.lit(100.0)).alias("matched_cost"),
        F.when(d_costs > 0, d_cents / (d_costs * F.lit(100.0))).alias("mean_cost_during"),
        F.when(o_costs > 0, o_cents / (o_costs * F.lit(100.0))).alias("mean_cost_outside"),
    )


def planning_tables_check(
    budgets: DataFrame,
    growth: DataFrame,
    seasonal: DataFrame,
    weekdays: DataFrame,
    spikes: DataFrame,
    facts: DataFrame,
) -> DataFrame:
    """Completeness and consistency rules of the planning tables, one row per rule.

    ``spike_overlap`` counts unordered pairs of events that share a day and
    whose teams and categories are equal or either NULL.  Pairs are found by
    joining the expanded event days on the day, so only events that really
    share days meet; the planning calendar is a small, fixed table.
    """
    spark = budgets.sparkSession
    counts: dict[str, Column] = {}
    no_growth = budgets.join(growth.select("team").distinct(), "team", "left_anti")
    counts["budget_without_growth"] = no_growth.select(F.count(F.lit(1))).scalar()
    dup = budgets.groupBy("team", "resource_category").agg(F.count(F.lit(1)).alias("n"))
    counts["duplicate_budget"] = dup.select(F.coalesce(F.sum(F.col("n") - 1), F.lit(0))).scalar()
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    counts["month_without_factor"] = (
        months.join(seasonal.select("month"), "month", "left_anti").select(F.count(F.lit(1))).scalar()
    )
    days = spark.range(0, 7).select(F.col("id").cast("int").alias("weekday"))
    counts["weekday_without_factor"] = (
        days.join(weekdays.select("weekday"), "weekday", "left_anti").select(F.count(F.lit(1))).scalar()
    )
    counts["spike_reversed"] = spikes.select(F.count_if(F.col("end_date") < F.col("start_date"))).scalar()
    counts["spike_below_one"] = spikes.select(F.count_if(F.col("multiplier") < 1)).scalar()
    ed = event_days(spikes)
    a = ed.select(*[F.col(c).alias(f"a_{c}") for c in ("spike_id", "day", "team", "resource_category")])
    b = ed.select(*[F.col(c).alias(f"b_{c}") for c in ("spike_id", "day", "team", "resource_category")])

    def compatible(k: str) -> Column:
        x, y = F.col(f"a_{k}"), F.col(f"b_{k}")
        return x.isNull() | y.isNull() | (x == y)

    pairs = (
        a.join(b, (F.col("a_day") == F.col("b_day")) & (F.col("a_spike_id") < F.col("b_spike_id")))
        .where(compatible("team") & compatible("resource_category"))
        .select("a_spike_id", "b_spike_id")
        .distinct()
    )
    counts["spike_overlap"] = pairs.select(F.count(F.lit(1))).scalar()
    unbudgeted = cost_series(facts).join(
        budgets.select("team", "resource_category").distinct(), ["team", "resource_category"], "left_anti"
    )
    counts["series_without_budget"] = unbudgeted.select(F.count(F.lit(1))).scalar()
    row = spark.range(1).select(*[c.cast("long").alias(k) for k, c in counts.items()])
    return row.unpivot([], list(counts), "rule", "violations")


def budget_burn_rate(daily: DataFrame) -> DataFrame:
    """Month-to-date spend against month-to-date plan, per budgeted series and day.

    ``daily`` is the output of :func:`budget_vs_actual_daily`.  Running sums
    run over the days of each (team, category, month) - a window over at most
    31 rows - and the month's full expected spend comes from the same window
    unbounded.  ``projected_month_cost`` extends the month-to-date actual
    spend in proportion to the plan: ``mtd_actual * month_expected /
    mtd_expected``, NULL while nothing is expected yet.
    """
    ym = year_month(F.col("date"))
    d = daily.withColumns(
        {
            "year_month": ym,
            "_ac": F.round(F.col("actual_cost") * 100).cast("long"),
            "_ec": F.round(F.col("expected_cost") * 100).cast("long"),
        }
    )
    month = Window.partitionBy("team", "resource_category", "year_month")
    # a range frame: rows of one day count together, so the sums are deterministic
    to_date = month.orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumns(
        {
            "_mtd_a": F.sum("_ac").over(to_date),
            "_mtd_e": F.sum("_ec").over(to_date),
            "_month_e": F.sum("_ec").over(month),
        }
    )
    return d.select(
        "date",
        "team",
        "resource_category",
        "year_month",
        (F.col("_mtd_a") / F.lit(100.0)).alias("mtd_actual"),
        (F.col("_mtd_e") / F.lit(100.0)).alias("mtd_expected"),
        (F.col("_month_e") / F.lit(100.0)).alias("month_expected"),
        F.round(F.try_divide(F.col("_mtd_a") * 100, F.col("_mtd_e")), 2).alias("burn_pct"),
        F.round(
            F.try_divide(F.col("_mtd_a") * F.col("_month_e"), F.col("_mtd_e")) / F.lit(100.0), 2
        ).alias("projected_month_cost"),
    )


def budget_overrun_runs(monthly: DataFrame, over_pct: int = 10) -> DataFrame:
    """Runs of consecutive months in which a series spent over plan by more than ``over_pct`` percent.

    ``monthly`` is the output of :func:`budget_vs_actual_monthly` (one row
    per series and month).  The test is exact in cents: ``actual * 100 >
    expected * (100 + over_pct)``.  Overrun months are grouped into runs of
    calendar-consecutive months (month number minus rank is constant along a
    run); the window runs over at most one row per month of a series.
    """
    ac = F.round(F.col("actual_cost") * 100).cast("long")
    ec = F.round(F.col("expected_cost") * 100).cast("long")
    m = monthly.withColumns({"_ac": ac, "_ec": ec}).where(
        F.col("_ac") * 100 > F.col("_ec") * (100 + over_pct)
    )
    index = F.substring("year_month", 1, 4).cast("int") * 12 + F.substring("year_month", 6, 2).cast("int")
    w = Window.partitionBy("team", "resource_category").orderBy("year_month")
    runs = m.withColumn("_run", index - F.row_number().over(w))
    pct = F.round(F.try_divide((F.col("_ac") - F.col("_ec")) * 100, F.col("_ec")), 2)
    return runs.groupBy("team", "resource_category", "_run").agg(
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
        ((F.sum("_ac") - F.sum("_ec")) / F.lit(100.0)).alias("overrun_cost"),
        F.max(pct).alias("max_overrun_pct"),
    ).drop("_run")
