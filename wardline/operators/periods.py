"""Splitting a daily series into periods of steady level."""

from __future__ import annotations

import datetime as dt
import math
from heapq import heappush, heappushpop
from statistics import median

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import utc_date

SHORTEST = 7


def _costs_from(values: list[int], start: int) -> list[int]:
    """Distances to the median of ``values[start:end]`` summed up, for each end after ``start``."""
    low, high, low_sum, high_sum, costs = [], [], 0, 0, []  # halves around the median; the lower one negated
    for value in values[start:]:
        if len(low) == len(high):
            moved = heappushpop(high, value)
            heappush(low, -moved)
            high_sum += value - moved
            low_sum += moved
        else:
            moved = -heappushpop(low, -value)
            heappush(high, moved)
            low_sum += value - moved
            high_sum += moved
        middle = -low[0]
        costs.append(high_sum - middle * len(high) + middle * len(low) - low_sum)
    return costs


def period_starts(values: list[int]) -> list[int]:
    """Where the periods begin that fit the series best.

    The cost of a split is the distance of every value from its period's median,
    plus a penalty for each further period that grows with the series' usual jumps.
    Periods have at least seven values; of equal splits the earlier start wins.
    """
    n = len(values)
    jumps = [abs(b - a) for a, b in zip(values, values[1:])]
    penalty = 3 * math.log(n) * max(1, median(jumps)) if jumps else 0.0
    # For each start the best split of the rest: (cost, distances, further periods, next start).
    best: dict[int, tuple[float, int, int, int]] = {}
    for start in range(n - 1, -1, -1):
        if start and (n - start < SHORTEST or start < SHORTEST):
            continue
        costs = _costs_from(values, start)
        options = [(float(costs[-1]), costs[-1], 0, n)]
        for end in range(start + SHORTEST, n - SHORTEST + 1):
            _, distances, further, _ = best[end]
            distances, further = distances + costs[end - start - 1], further + 1
            options.append((distances + further * penalty, distances, further, end))
        best[start] = min(options, key=lambda o: (o[0], o[3]))
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = best[at][3]
    return starts


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    rows = dict(zip(days["day"], days["n"]))
    first, last = min(rows), max(rows)
    calendar = [first + dt.timedelta(k) for k in range((last - first).days + 1)]
    values = [int(rows.get(day, 0)) for day in calendar]
    starts, out, before = period_starts(values), [], None
    for a, b in zip(starts, [*starts[1:], len(values)]):
        level = float(median(values[a:b]))
        out.append((calendar[a], calendar[b - 1], level, 100 * (level - before) / before if before else None))
        before = level
    return pd.DataFrame(out, columns=["first_day", "last_day", "daily_rows", "change_pct"])


def volume_periods(rows: DataFrame, moment: Column) -> DataFrame:
    """Periods of steady daily volume: first and last day, median rows a day, and the change in percent.

    Rows are counted per UTC day first, so a single task gets one row for each day.
    """
    days = rows.groupBy(utc_date(moment).alias("day")).agg(F.count(F.lit(1)).alias("n")).where("day is not null")
    return days.withColumn("series", F.lit("all")).groupBy("series").applyInPandas(_periods, "first_day date, last_day date, daily_rows double, change_pct double")
