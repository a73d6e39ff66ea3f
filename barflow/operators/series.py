"""The datasets behind the dashboard's charts, and the bar preview.

Each chart dataset takes latest bars and optional filters: a list of symbols (matched
after trimming and upper-casing) and an inclusive bar-time range.  Filters on symbol and
time are plain predicates, so they reach the Parquet scan of a stored bar table.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.text import clean_symbol

PRICE_LINES = ("open", "low", "close")


def filter_bars(df: DataFrame, symbols: Iterable[str] | None = None,
                start: datetime | None = None, end: datetime | None = None) -> DataFrame:
    if symbols is not None:
        wanted = sorted({s.strip().upper() for s in symbols})
        df = df.filter(clean_symbol(F.col("symbol")).isin(wanted))
    if start is not None:
        df = df.filter(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.filter(F.col("ts") <= F.lit(end).cast("timestamp_ntz"))
    return df


def series_close(bars: DataFrame, **filters) -> DataFrame:
    return filter_bars(bars, **filters).select("symbol", "ts", "close")


def series_candlestick(bars: DataFrame, **filters) -> DataFrame:
    return filter_bars(bars, **filters).select("symbol", "ts", "open", "high", "low", "close")


def series_prices(bars: DataFrame, **filters) -> DataFrame:
    """Open, low and close as one row per bar and price kind (high is not drawn)."""
    wide = filter_bars(bars, **filters).select("symbol", "ts", *PRICE_LINES)
    return wide.unpivot(["symbol", "ts"], list(PRICE_LINES), "series", "price")


def series_volume(bars: DataFrame, **filters) -> DataFrame:
    return filter_bars(bars, **filters).select("symbol", "ts", "volume")


def series_close_rsi(rsi_rows: DataFrame, **filters) -> DataFrame:
    """Close and RSI on one time axis; filters apply after the RSI, so they never
    restart its warm-up."""
    return filter_bars(rsi_rows, **filters).select("symbol", "ts", "close", "rsi")


def preview(bars: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` bars with the smallest (symbol, ts), in that order (a top-k sort)."""
    return bars.orderBy("symbol", "ts").limit(n)
