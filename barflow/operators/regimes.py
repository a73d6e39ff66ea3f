"""Periods of calm and unrest: the days on which a symbol's volatility changes level."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIVE_MINUTES = 300_000_000
PENALTY = 3.0


def five_minute_volatility(bars: DataFrame) -> DataFrame:
    """``(symbol, day, volatility)``: the root mean square of a day's log returns over exactly
    five minutes.  Days without such a return, or without any movement, are left out."""
    time = F.timestamp_diff("MICROSECOND", F.lit(datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col("ts"))
    placed = bars.filter("close > 0").select("symbol", F.to_date("ts").alias("day"), time.alias("time"), F.col("close").cast("double").alias("close"))
    before = Window.partitionBy("symbol", "day").orderBy("time").rangeBetween(-FIVE_MINUTES, -FIVE_MINUTES)
    move = F.log(F.col("close") / F.first("close").over(before))
    return (placed.select("symbol", "day", move.alias("move")).groupBy("symbol", "day")
            .agg(F.sqrt(F.avg(F.col("move") * F.col("move"))).alias("volatility")).filter("volatility > 0"))


def cut_levels(x: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """Where runs of one level begin: the cuts for which the squared deviations from each
    run's mean, plus a price for every run, are least.  The price is ``penalty`` times ln n
    times half the mean squared step from one value to the next."""
    n = len(x)
    price = penalty * np.log(n) * (np.mean(np.diff(x) ** 2) / 2 if n > 1 else 0.0)
    x = x - x.mean()  # sums of squares then lose no digits
    sums, squares = np.append(0, np.cumsum(x)), np.append(0, np.cumsum(x * x))
    least, runs, begin = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for end in range(1, n + 1):
        start = np.arange(end)
        within = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        total = least[:end] + np.maximum(within, 0) + price
        tied = np.flatnonzero(total <= total.min() + 1e-12 * max(squares[-1], 1e-300))
        begin[end] = tied[np.argmin(runs[tied])]
        least[end], runs[end] = total[begin[end]], runs[begin[end]] + 1
    cuts = []
    while n:
        n = begin[n]
        cuts.append(int(n))
    return cuts[::-1]


def volatility_regimes(volatility: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """One row per period of a symbol: ``first_day``, ``last_day``, ``days`` and its typical
    ``volatility``, the geometric mean of its days'.  See ``cut_levels`` for where they end."""

    def cut(days: pd.DataFrame) -> pd.DataFrame:  # a row for each day of one symbol
        days = days.sort_values("day")
        level = np.log(days["volatility"].to_numpy())
        begin = cut_levels(level, penalty)
        end = [*begin[1:], len(days)]
        day = days["day"].to_numpy()
        return pd.DataFrame({"symbol": days["symbol"].iloc[0], "first_day": day[begin], "last_day": day[[e - 1 for e in end]],
                             "days": [e - b for b, e in zip(begin, end)],
                             "volatility": [float(np.exp(level[b:e].mean())) for b, e in zip(begin, end)]})

    return volatility.groupBy("symbol").applyInPandas(cut, "symbol string, first_day date, last_day date, days long, volatility double")
