"""Level changes in monthly volumes."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.expressions import epoch_ms_to_timestamp

FIRST_YEAR = 2001
#: Costs that differ by less than this share count as equal.
EQUAL_WITHIN = 1e-10


def best_periods(counts: np.ndarray) -> list[int]:
    """Cut a series into periods of even level: the place where each begins.

    The cut has the least sum of squared distances from the periods' means plus
    a penalty of 2 v ln(n) for each period, where v is half the mean squared
    step between neighbours. Of equally good cuts the one with fewest periods
    wins, then the one whose first differing period begins earlier.
    """
    n = len(counts)
    counts = np.asarray(counts, np.float64)
    penalty = 2 * (np.mean(np.diff(counts) ** 2) / 2 if n > 1 else 0.0) * math.log(n)
    sums, squares = np.r_[0, np.cumsum(counts)], np.r_[0, np.cumsum(counts**2)]
    room = EQUAL_WITHIN * squares[-1]
    # From the end: the least cost of the rest, its number of periods, and where its first period ends.
    cost, periods, ends = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for begin in range(n - 1, -1, -1):
        end = np.arange(begin + 1, n + 1)
        inside = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        total = np.maximum(inside, 0) + penalty + cost[end]
        good = total <= total.min() + room
        few = good & (periods[end] == periods[end][good].min())
        at = int(np.argmax(few))
        cost[begin], periods[begin], ends[begin] = total[at], periods[end[at]] + 1, end[at]
    begins = [0]
    while ends[begins[-1]] < n:
        begins.append(int(ends[begins[-1]]))
    return begins


def district_volume_shifts(incidents: DataFrame) -> DataFrame:
    """Periods of even monthly volume in each district, from 2001-01 to the last month with any incident.

    Only the monthly counts of a district, never its incidents, meet in a task.
    """
    date = epoch_ms_to_timestamp("date")
    rows = incidents.where(F.col("district").isNotNull() & (F.year(date) >= FIRST_YEAR))
    month = ((F.year(date) - FIRST_YEAR) * 12 + F.month(date) - 1).alias("month")
    counts = rows.groupBy(F.col("district").cast("int").alias("district"), month).agg(F.count(F.lit(1)).alias("incidents"))
    last = counts.agg(F.max("month")).first()[0]

    def periods(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(last + 1, np.int64)
        series[rows["month"]] = rows["incidents"]
        begins = np.array(best_periods(series))
        ends = np.r_[begins[1:], len(series)]
        return pd.DataFrame(
            {"district": rows["district"].iloc[0], "first": begins, "months": ends - begins, "incidents": np.add.reduceat(series, begins)}
        )

    found = counts.groupBy("district").applyInPandas(periods, "district int, first int, months int, incidents long")

    def first_day(month):
        return F.make_date(FIRST_YEAR + F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1))

    return found.select(
        "district",
        first_day(F.col("first")).alias("first_month"),
        first_day(F.col("first") + F.col("months") - 1).alias("last_month"),
        "months",
        "incidents",
        (F.col("incidents") / F.col("months")).alias("monthly_mean"),
    )
