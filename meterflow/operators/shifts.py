"""Where the level of a meter's readings shifts."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTERS = ("PUMP_RUNTIME_HOURS",)


def level_runs(series: list[float], strength: float = 3.0) -> list[int]:
    """Where the runs of ``series`` begin, for the cut that costs least.

    A cut costs the squared distances from the means of its runs, and for each run ``strength``
    times the logarithm of the length times the noise, which is estimated from neighbouring
    entries. Of equally cheap cuts, that with the fewest and earliest runs is taken.
    """
    x = np.asarray(series, float)
    n = len(x)
    x = x - x.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(y)]) for y in (x, x * x))
    noise = np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0.0
    price, slack = strength * math.log(n) * noise, 1e-12 * squares[-1]
    cost, runs, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - np.arange(end))
        costs = cost[:end] + np.maximum(spread, 0) + price
        cheapest = np.flatnonzero(costs <= costs.min() + slack)
        start[end] = cheapest[runs[cheapest].argmin()]
        cost[end], runs[end] = costs[start[end]], runs[start[end]] + 1
    begins, end = [], n
    while end:
        end = int(start[end])
        begins.append(end)
    return begins[::-1]


class _LevelShifts:
    """Table function over one meter's days in order."""

    def __init__(self):
        self.days, self.values, self.meter = [], [], None

    def eval(self, row) -> None:
        self.meter = row["meter_code"]
        self.days.append(row["day"])
        self.values.append(row["value"])

    def terminate(self) -> Iterator[tuple]:
        if not self.values:  # a task without a meter
            return
        begins, before = level_runs(self.values), None
        for begin, end in zip(begins, [*begins[1:], len(self.values)], strict=True):
            level = float(np.mean(self.values[begin:end]))
            yield self.meter, self.days[begin], self.days[end - 1], end - begin, level, None if before is None else level - before
            before = level


def level_shifts(facts_attr: DataFrame) -> DataFrame:
    """``meter_code, first_day, last_day, days, level, shift``: runs of days on which a meter's daily median keeps its level.

    Counters, which always rise, are left out. A meter has one value a day, so its whole history fits into a task.
    """
    levels = facts_attr.where(F.coalesce("metric", F.lit("")).isin(*COUNTERS) == F.lit(False)).groupBy("meter_code", F.to_date("ts").alias("day")).agg(F.median("value").alias("value"))
    split = F.udtf(_LevelShifts, returnType="meter_code string, first_day date, last_day date, days long, level double, shift double")
    return split(levels.asTable().partitionBy("meter_code").orderBy("day"))
