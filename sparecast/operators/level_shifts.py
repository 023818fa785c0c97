"""Lasting changes in the level of a part's weekly consumption.

A series of weeks is cut into runs of even level.  Every run costs a penalty, so that noise is
not cut up; of all possible cuttings the cheapest is found by dynamic programming.  The weeks
of a part fit into one row, and the programming steps from week to week for all parts of a
batch at once, so Python never loops over parts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.functions.expressions import date_lit

LEAST_WEEKS = 8
PENALTY = 3.0
_PARTS_AT_ONCE = 2000


def weekly_totals(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``part_id`` and the array ``weeks`` of its consumption in each week from the day ``first`` up to ``last``."""
    n = (last - first).days // 7 + 1
    week = F.floor(F.datediff("process_date", date_lit(first)) / 7).cast("int")
    totals = daily.groupBy("part_id", week.alias("week")).agg(F.sum("consumption").alias("used"))
    used = F.map_from_entries(F.collect_list(F.when(F.col("week").between(0, n - 1), F.struct("week", "used"))))
    per_part = totals.groupBy("part_id").agg(used.alias("used"))
    weeks = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda w: F.coalesce(F.try_element_at("used", w), F.lit(0.0)))
    return per_part.select("part_id", weeks.alias("weeks"))


def cheapest_cuttings(x: np.ndarray, least: int = LEAST_WEEKS, penalty: float = PENALTY) -> tuple[np.ndarray, list[list[int]]]:
    """Cost and first weeks of the runs of the cheapest cutting of each row of ``x``.

    A run has at least ``least`` weeks.  It costs the squared distances from its mean, and
    ``penalty`` times ln(weeks) times the noise, which is half the mean squared step from
    one week to the next.
    """
    parts, n = x.shape
    per_run = penalty * np.log(n) * (np.diff(x, axis=1) ** 2).mean(1) / 2
    centred = x - x.mean(1, keepdims=True)
    sums, squares = (np.concatenate([np.zeros((parts, 1)), np.cumsum(v, 1)], 1) for v in (centred, centred**2))
    cost = np.full((parts, n + 1), np.inf)
    cost[:, 0] = 0
    start = np.zeros((parts, n + 1), int)
    for end in range(least, n + 1):
        first = np.r_[0, np.arange(least, end - least + 1)]
        spread = squares[:, [end]] - squares[:, first] - (sums[:, [end]] - sums[:, first]) ** 2 / (end - first)
        total = cost[:, first] + np.maximum(spread, 0)
        best = total.argmin(1)
        cost[:, end] = total[np.arange(parts), best] + per_run
        start[:, end] = first[best]
    runs = []
    for part in range(parts):
        firsts = [n]
        while firsts[-1]:
            firsts.append(int(start[part, firsts[-1]]))
        runs.append(firsts[:0:-1] if per_run[part] else [0])
    return cost[:, n], runs


def level_shifts(daily: DataFrame, first: dt.date, last: dt.date, least: int = LEAST_WEEKS, penalty: float = PENALTY) -> DataFrame:
    """``part_id``, ``cost``, ``shifts`` (first days of all runs but the first) and ``levels`` of each part.

    ``levels`` is the mean weekly consumption of each run.  Weeks are compared by the
    logarithm of their size, with their sign, so a part's busy and quiet times count alike.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _PARTS_AT_ONCE):
                part = batch.iloc[at : at + _PARTS_AT_ONCE]
                weeks = np.stack(part["weeks"].to_numpy())
                cost, runs = cheapest_cuttings(np.sign(weeks) * np.log1p(np.abs(weeks)), least, penalty)
                shifts = [[first + dt.timedelta(days=7 * week) for week in firsts[1:]] for firsts in runs]
                levels = [[float(run.mean()) for run in np.split(row, firsts[1:])] for row, firsts in zip(weeks, runs)]
                yield pd.DataFrame({"part_id": part["part_id"].to_numpy(), "cost": cost, "shifts": shifts, "levels": levels})

    return weekly_totals(daily, first, last).mapInPandas(cut, "part_id string, cost double, shifts array<date>, levels array<double>")
