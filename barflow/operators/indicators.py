"""Per-symbol indicators over bars in series order: price change, gain/loss split,
rolling means, the Relative Strength Index (RSI), simple and exponential moving
averages, RSI zones and zone crossings.

RSI follows plain frame means: for row i of a symbol, change = close[i] - close[i-1]
(undefined on the first row or next to a NULL close, and then gain = loss = 0);
G and L are the sums of gains and losses over rows i-n+1..i; RSI = 100 * G / (G + L),
NULL before row n or when G + L = 0.  So a rising-only frame gives 100, falling-only 0
and flat NULL.  Sums stay exact decimals; only the final ratio is a double.

All windows run over halo blocks (``barflow.operators.sequence``), so a symbol's series
is spread over many tasks however long it is.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.operators import sequence
from barflow.operators.sequence import block_window, core_rows, halo_blocks, number_rows
from barflow.schemas import PRICE

RSI_PERIOD = 14
OVERSOLD = 30.0
OVERBOUGHT = 70.0
TIME_ORDER = ("ts",)
ARRIVAL_ORDER = ("msg_time", "partition", "offset", "pos")


def _order_spec(order: str) -> tuple[list[Column], Column]:
    """Sort columns and an order-preserving chunk for 'time' or 'arrival' order."""
    if order == "time":
        return [F.col(c) for c in TIME_ORDER], F.to_date(F.col("ts"))
    if order == "arrival":
        # Minute of record time: the offsets table stays bounded by the calendar and a
        # burst of republished versions is cut into minute-sized numbering tasks.
        return [F.col(c) for c in ARRIVAL_ORDER], F.date_trunc("minute", F.col("msg_time"))
    raise ValueError(f"unknown order {order!r}")


def series_blocks(bars: DataFrame, before: int, after: int = 0, order: str = "time",
                  keys: Sequence[str] = ("symbol",), block_rows: int | None = None) -> DataFrame:
    """Number each symbol's rows in ``order`` and cut them into halo blocks of
    ``block_rows`` (default ``sequence.DEFAULT_BLOCK_ROWS``) rows."""
    cols, chunk = _order_spec(order)
    numbered = number_rows(bars, list(keys), cols, chunk)
    rows = block_rows or sequence.DEFAULT_BLOCK_ROWS
    return halo_blocks(numbered, before, after, max(rows, 2 * (before + after + 1)))


def with_momentum(bars: DataFrame, n: int = RSI_PERIOD, order: str = "time",
                  extra_lags: int = 0, lead: bool = False) -> DataFrame:
    """Bars with ``change``, ``gain``, ``loss``, ``avg_gain``, ``avg_loss``, ``rsi`` and
    the row number ``_rn``.  ``extra_lags`` adds ``change_lag1..k``; ``lead`` adds
    ``next_close`` and ``next_ts``."""
    blocks = series_blocks(bars, before=n + extra_lags, after=1 if lead else 0, order=order)
    return with_momentum_blocks(blocks, n, extra_lags, lead)


def with_momentum_blocks(blocks: DataFrame, n: int = RSI_PERIOD, extra_lags: int = 0,
                         lead: bool = False) -> DataFrame:
    """The momentum columns over an already halo-blocked frame (halo >= n rows before,
    plus ``extra_lags``, and one row after when ``lead``); returns the core rows."""
    w = block_window(["symbol"])
    frame = w.rowsBetween(-(n - 1), 0)
    zero = F.lit(0).cast(PRICE)
    out = blocks.withColumn("change", (F.col("close") - F.lag("close", 1).over(w)).cast(PRICE))
    out = (out.withColumn("gain", F.when(F.col("change") > 0, F.col("change")).otherwise(zero))
              .withColumn("loss", F.when(F.col("change") < 0, -F.col("change")).otherwise(zero)))
    for k in range(1, extra_lags + 1):
        out = out.withColumn(f"change_lag{k}", F.lag("change", k).over(w))
    if lead:
        out = (out.withColumn("next_close", F.lead("close", 1).over(w))
                  .withColumn("next_ts", F.lead("ts", 1).over(w)))
    g = F.sum("gain").over(frame)
    loss = F.sum("loss").over(frame)
    full = F.col("_rn") >= n
    out = (out.withColumn("_g", g).withColumn("_l", loss)
              .withColumn("avg_gain", F.when(full, F.col("_g").cast("double") / n))
              .withColumn("avg_loss", F.when(full, F.col("_l").cast("double") / n))
              .withColumn("rsi", F.when(full & ((F.col("_g") + F.col("_l")) > 0),
                                        F.lit(100.0) * F.col("_g").cast("double")
                                        / (F.col("_g") + F.col("_l")).cast("double")))
              .drop("_g", "_l"))
    return core_rows(out)


def price_change(bars: DataFrame) -> DataFrame:
    return with_momentum(bars, 1).select("symbol", "ts", "close", "change")


def gain_loss(bars: DataFrame) -> DataFrame:
    return with_momentum(bars, 1).select("symbol", "ts", "gain", "loss")


def rolling_mean(bars: DataFrame, n: int = RSI_PERIOD) -> DataFrame:
    return with_momentum(bars, n).select("symbol", "ts", "avg_gain", "avg_loss")


def rsi(bars: DataFrame, n: int = RSI_PERIOD) -> DataFrame:
    """RSI per symbol in bar-time order over one bar per (symbol, ts)."""
    return with_momentum(bars, n).select("symbol", "ts", "close", "rsi")


def rsi_arrival_order(bars: DataFrame, n: int = RSI_PERIOD) -> DataFrame:
    """RSI per symbol in message arrival order (record time, partition, offset,
    position) over every bar version, as a consumer scoring messages as they come."""
    return with_momentum(bars, n, order="arrival").select(
        "symbol", "partition", "offset", "pos", "ts", "close", "rsi")


def moving_average(bars: DataFrame, n: int = RSI_PERIOD) -> DataFrame:
    """Mean of the non-NULL closes of the last ``n`` rows, once the frame holds n rows."""
    if n < 1:
        raise ValueError("n must be positive")
    blocks = series_blocks(bars, before=n - 1)
    frame = block_window(["symbol"]).rowsBetween(-(n - 1), 0)
    total = F.sum("close").over(frame)
    count = F.count("close").over(frame)
    ma = F.when((F.col("_rn") >= n) & (count > 0), total.cast("double") / count)
    return core_rows(blocks.withColumn("ma", ma)).select("symbol", "ts", "close", "ma")


def ema_warmup_rows(n: int, tolerance: float = 1e-18) -> int:
    """Rows after which a start value's weight in the EMA is below ``tolerance``."""
    alpha = 2.0 / (n + 1)
    if alpha >= 1.0:
        return 1
    return max(1, math.ceil(math.log(tolerance) / math.log(1.0 - alpha)))


EMA_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("close", PRICE),
    T.StructField("ema", T.DoubleType()),
])


def ema_close(bars: DataFrame, n: int = RSI_PERIOD) -> DataFrame:
    """Exponential moving average of close, alpha = 2 / (n + 1), seeded with a symbol's
    first non-NULL close.  NULL closes are skipped and get a NULL ema.

    The recurrence is run per block by ``applyInPandas``.  A block after the first starts
    ``ema_warmup_rows(n)`` rows early, seeded with the first of those closes; the seed's
    weight has then decayed below 1e-18, under double rounding, so every block matches
    the unsplit recurrence.
    """
    alpha = 2.0 / (n + 1)
    warm = ema_warmup_rows(n)
    valued = bars.filter(F.col("close").isNotNull()).select("symbol", "ts", "close")
    blocks = series_blocks(valued, before=warm)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_rn")
        ema = pdf["close"].astype("float64").ewm(alpha=alpha, adjust=False).mean()
        out = pdf.assign(ema=ema.to_numpy())
        out = out[out["_core"]]
        return out[["symbol", "ts", "close", "ema"]]

    scored = blocks.groupBy("symbol", "_blk").applyInPandas(run, EMA_SCHEMA)
    nulls = (bars.filter(F.col("close").isNull())
             .select("symbol", "ts", "close", F.lit(None).cast("double").alias("ema")))
    return scored.unionByName(nulls)


def zone(rsi_col: Column, low: float = OVERSOLD, high: float = OVERBOUGHT) -> Column:
    """'overbought' above ``high``, 'oversold' below ``low``, else 'neutral'; NULL stays
    NULL."""
    return (F.when(rsi_col > high, "overbought")
            .when(rsi_col < low, "oversold")
            .when(rsi_col.isNotNull(), "neutral"))


def rsi_zones(rsi_rows: DataFrame, low: float = OVERSOLD, high: float = OVERBOUGHT) -> DataFrame:
    return rsi_rows.select("symbol", "ts", "rsi", zone(F.col("rsi"), low, high).alias("zone"))


def zone_crossings(zoned: DataFrame) -> DataFrame:
    """One event per change of zone between consecutive defined RSI values."""
    defined = zoned.filter(F.col("zone").isNotNull())
    blocks = series_blocks(defined, before=1)
    prev = F.lag("zone", 1).over(block_window(["symbol"]))
    events = core_rows(blocks.withColumn("from_zone", prev))
    return (events.filter(F.col("from_zone").isNotNull() & (F.col("from_zone") != F.col("zone")))
            .select("symbol", "ts", "from_zone", F.col("zone").alias("to_zone"), "rsi"))
