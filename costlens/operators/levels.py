"""Lasting shifts of a series' daily spend, told apart from single expensive days.

The days of a series are divided into periods so that spend stays close to each period's median;
every further period must earn a fixed price.  The best of all divisions is found exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.numeric import CENTS, with_cents

SERIES = ("team", "resource_category")


def best_starts(spend: np.ndarray, min_days: int, price_days: int) -> list[int]:
    """Where the periods after the first start in the cheapest division of ``spend`` (whole cents by day).

    A division costs the distance of every day to its period's median, and for each shift
    ``price_days`` times the mean amount of a day.  Among equals the one with the fewest shifts wins,
    then the one with the earliest.  All sums are whole numbers, so ties are exact.

    A period's median is one of the values, so the best total is kept for every value as the level
    of the period that is open, going back day by day: a step costs as many operations as there
    are different values, not as there are periods.
    """
    n = len(spend)
    if n < 2 * min_days:
        return []
    total = int(np.abs(spend).sum(dtype=object))
    shifts = n // min_days + 1
    # Costs are times the number of days, for a whole price, and times the shifts possible, to count shifts last.
    largest = n * shifts * (2 * n * int(np.abs(spend).max()) + price_days * total)
    kind = "i8" if largest < 2**62 else object
    x, levels = spend.astype(kind), np.unique(spend).astype(kind)
    away = lambda day: np.abs(levels - x[day]) * (n * shifts)
    price = price_days * total * shifts + 1

    rest = [None] * (n + 1)  # the cheapest way to go on from a day at which a period starts
    rest[n] = 0
    least = sum((away(day) for day in range(n - min_days, n)), np.zeros(len(levels), kind))  # a period's first days
    open_ = None
    for day in range(n - min_days, -1, -1):
        if day < n - min_days:
            least = least + away(day) - away(day + min_days)
            open_ = open_ + away(day)
        after = rest[day + min_days]
        if after is not None:
            starting = least + after
            open_ = starting if open_ is None else np.minimum(open_, starting)
        rest[day] = open_.min() + price

    found, start = [], 0
    while True:
        own = np.zeros(len(levels), kind)
        for day in range(start, n):
            own = own + away(day)
            end = day + 1
            if end - start >= min_days and rest[end] is not None and own.min() + rest[end] + price == rest[start]:
                break
        if end == n:
            return found
        found.append(end)
        start = end


def level_shifts(records: DataFrame, min_days: int = 28, price_days: int = 14) -> DataFrame:
    """One row per lasting shift of a series' daily spend, with the median day before and after it.

    ``records`` are the valid cost records; those without a date are left out, a NULL cost is 0.
    Days without records, from a series' first to its last, spend 0.  Keys are compared exactly and
    NULL is a value of its own.  Rows are reduced to one per series and day before a task gets a series.
    """
    daily = with_cents(records).where(F.col("date").isNotNull()).groupBy(*SERIES, "date").agg(F.coalesce(F.sum(CENTS), F.lit(0)).alias("cents"))

    def shifts(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
        at = pd.to_datetime(days["date"]).to_numpy("datetime64[D]")
        first = at.min()
        spend = np.zeros(int((at.max() - first).astype(int)) + 1, "i8")
        spend[(at - first).astype(int)] = days["cents"]
        starts = best_starts(spend, min_days, price_days)
        medians = [float(np.median(part)) / 100 for part in np.split(spend, starts)]
        return pd.DataFrame(
            [(*key, (first + s).astype(object), medians[i], medians[i + 1]) for i, s in enumerate(starts)],
            columns=[*SERIES, "shift_date", "level_before", "level_after"],
        )

    return daily.groupBy(*SERIES).applyInPandas(shifts, "team string, resource_category string, shift_date date, level_before double, level_after double")
