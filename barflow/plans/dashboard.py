"""The live monitoring board: one row per symbol with its latest price, the day's move
and volume, RSI and zone, and alert flags.  Every column is a per-symbol aggregate over
latest bars (combined map-side), so a refresh costs one pass over the bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOVE_ALERT = 0.02      # absolute move from the previous day's last close
VOLUME_ALERT = 2.0     # today's volume against the average daily volume
STALE_AFTER_HOURS = 24


def board(analysed: DataFrame) -> DataFrame:
    """``analysed`` holds latest bars with ``rsi`` and ``zone`` (see
    ``barflow.plans.analysis.analyse``).  Alerts: overbought, oversold, big_move (day
    move beyond 2%), volume_spike (day volume above twice the average day) and stale (no
    bar within a day of the newest bar of any symbol)."""
    days = (analysed.groupBy("symbol", F.to_date("ts").alias("day"))
            .agg(F.max_by("close", "ts").alias("day_close"), F.sum("volume").alias("day_volume")))
    per_symbol = days.groupBy("symbol").agg(
        F.max_by(F.struct("day", "day_close", "day_volume"), "day").alias("today"),
        F.avg("day_volume").alias("avg_day_volume"))
    prev = (days.join(per_symbol.select("symbol", F.col("today.day").alias("_today")), "symbol")
            .filter(F.col("day") < F.col("_today"))
            .groupBy("symbol").agg(F.max_by("day_close", "day").alias("prev_close")))
    last = analysed.groupBy("symbol").agg(
        F.max_by(F.struct("ts", "close", "rsi", "zone"), "ts").alias("last"))
    newest = analysed.agg(F.max("ts").alias("now")).first()["now"]  # one value
    out = last.join(per_symbol, "symbol", "left").join(prev, "symbol", "left")
    move = F.try_divide(F.col("last.close").cast("double"), F.col("prev_close").cast("double")) - 1.0
    stale = F.col("last.ts") < F.lit(newest).cast("timestamp_ntz") - F.make_dt_interval(
        hours=F.lit(STALE_AFTER_HOURS))
    alerts = F.array_compact(F.array(
        F.when(F.col("last.zone") == "overbought", F.lit("overbought")),
        F.when(F.col("last.zone") == "oversold", F.lit("oversold")),
        F.when(F.abs(move) > MOVE_ALERT, F.lit("big_move")),
        F.when(F.col("today.day_volume") > VOLUME_ALERT * F.col("avg_day_volume"), F.lit("volume_spike")),
        F.when(stale, F.lit("stale"))))
    return out.select(
        "symbol", F.col("last.ts").alias("last_ts"), F.col("last.close").alias("close"),
        "prev_close", move.alias("day_move"), F.col("today.day_volume").alias("day_volume"),
        "avg_day_volume", F.col("last.rsi").alias("rsi"), F.col("last.zone").alias("zone"),
        alerts.alias("alerts"))
