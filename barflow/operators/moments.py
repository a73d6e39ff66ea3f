"""Bars around given moments: the n-th bar before or after a headline or a signal.

A symbol's bars are numbered once.  How many of them lie before a moment then names the bar
to look up, so only equality joins are needed and no symbol's series is gathered in a task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.text import clean_symbol, collapse_spaces, upper_ascii
from barflow.functions.time import new_york_time
from barflow.operators import indicators as I
from barflow.operators.sequence import number_rows
from barflow.session import materialize

BAR_LENGTH = "INTERVAL 5 MINUTES"


def numbered_bars(bars: DataFrame) -> DataFrame:
    """Stored bars with their number ``_rn`` in each symbol's time order."""
    return materialize(number_rows(bars, ["symbol"], [F.col("ts")], F.to_date("ts")), "numbered_bars")


def count_until(moments: DataFrame, times: DataFrame, moment: str, name: str,
                reached: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``name``: how many of the symbol's ``times`` (symbol, at) come before ``moment``;
    ``reached(at, moment)`` decides on its own day."""
    asked = moments.withColumn("_day", F.to_date(moment))
    days = times.groupBy("symbol", F.to_date("at").alias("_day")).agg(F.array_agg("at").alias("_times"))
    known = (days.select("symbol", "_day", F.size("_times").alias("_n"))
             .unionByName(asked.select("symbol", "_day", F.lit(0).alias("_n")).distinct())
             .groupBy("symbol", "_day").agg(F.sum("_n").alias("_n")))
    earlier = Window.partitionBy("symbol").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)  # a row a day
    before = known.select("symbol", "_day", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    same_day = F.size(F.filter(F.coalesce("_times", F.array().cast("array<timestamp_ntz>")), lambda at: reached(at, F.col(moment))))
    return (asked.join(before, ["symbol", "_day"], "left").join(days, ["symbol", "_day"], "left")
            .withColumn(name, F.col("_before") + same_day).drop("_day", "_before", "_times"))


def look_up(moments: DataFrame, numbered: DataFrame, number: Column, **values: str) -> DataFrame:
    """Add values of the symbol's bar with that number, NULL without one."""
    found = numbered.select("symbol", F.col("_rn").alias("_at"), *[F.col(c).alias(name) for name, c in values.items()])
    return moments.withColumn("_at", number).join(found, ["symbol", "_at"], "left").drop("_at")


def news_alerts(news: DataFrame, universe: DataFrame, bars: DataFrame, bars_after: int = 12) -> DataFrame:
    """One alert per story and symbol of ``universe``, with the close before publication and
    that of the ``bars_after``-th bar after it.

    Feeds repeat stories: rows of one symbol and New York day are the same story if their
    headlines differ only in case and white space.  The earliest row stands for them."""
    headline = upper_ascii(collapse_spaces(F.col("headline")))
    rows = (news.withColumn("_story", headline).filter(F.col("_story") != "")
            .withColumn("_at", new_york_time(F.col("published_at")))
            .withColumn("symbol", F.explode(F.array_distinct(F.transform("symbols", clean_symbol)))))
    rows = rows.join(universe.select(clean_symbol(F.col("symbol")).alias("symbol")).distinct(), "symbol", "left_semi")
    stories = rows.groupBy("symbol", F.to_date("_at").alias("_day"), "_story").agg(
        F.min(F.struct("published_at", "news_id", "headline", "_at")).alias("_first"), F.count(F.lit(1)).alias("copies"))
    stories = stories.select("symbol", "_first.*", "copies")
    numbered = numbered_bars(bars.filter(F.col("close") > 0).select("symbol", "ts", "close"))
    ended = numbered.select("symbol", (F.col("ts") + F.expr(BAR_LENGTH)).alias("at"))
    started = numbered.select("symbol", F.col("ts").alias("at"))
    placed = stories.withColumnRenamed("_at", "_published")
    placed = count_until(placed, ended, "_published", "_ended", lambda at, t: at <= t)
    placed = count_until(placed, started, "_published", "_started", lambda at, t: at < t)
    placed = look_up(placed, numbered, F.col("_ended"), before="close")
    placed = look_up(placed, numbered, F.col("_started") + bars_after, after="close")
    return placed.select("news_id", "symbol", "published_at", "headline", "copies", "before", "after",
                         (F.col("after").cast("double") / F.col("before").cast("double") - 1).alias("move"))


def rsi_backtest(bars: DataFrame, n: int = I.RSI_PERIOD) -> DataFrame:
    """Trades of a rule that buys when a symbol gets oversold and sells when it next gets
    overbought, each at the open of the first later bar that has one above zero."""
    extreme = I.rsi_zones(I.rsi(bars, n)).filter(F.col("zone").isin("oversold", "overbought"))
    blocks = I.series_blocks(extreme, before=1)
    last = F.lag("zone", 1).over(I.block_window(["symbol"]))
    turns = I.core_rows(blocks.withColumn("_last", last)).filter(
        (F.col("zone") != F.col("_last")) | (F.col("_last").isNull() & (F.col("zone") == "oversold")))
    signals = number_rows(turns.select("symbol", "ts", "zone"), ["symbol"], [F.col("ts")], F.to_date("ts"), rn="_signal")
    tradable = numbered_bars(bars.filter(F.col("open") > 0).select("symbol", "ts", "open"))
    placed = count_until(signals.withColumnRenamed("ts", "_at_signal"), tradable.select("symbol", F.col("ts").alias("at")),
                         "_at_signal", "_passed", lambda at, t: at <= t)
    filled = look_up(placed, tradable, F.col("_passed") + 1, fill_ts="ts", fill_price="open")
    side = lambda zone, c: F.max(F.when(F.col("zone") == zone, F.col(c)))
    # Signals alternate from a buy on, so each odd one and its successor make a trade.
    trades = filled.groupBy("symbol", F.ceil(F.col("_signal") / 2).cast("long").alias("trade")).agg(
        side("oversold", "fill_ts").alias("buy_ts"), side("oversold", "fill_price").alias("buy_price"),
        side("overbought", "fill_ts").alias("sell_ts"), side("overbought", "fill_price").alias("sell_price"))
    return trades.filter(F.col("buy_ts").isNotNull()).withColumn(
        "ret", F.col("sell_price").cast("double") / F.col("buy_price").cast("double") - 1)
