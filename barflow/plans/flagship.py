"""Close and RSI from tick events, through the whole message path.

Ticks become 5-minute OHLCV bars; each symbol's bars of a day are packed into one
message, newest bar first, encoded as JSON and published as a topic record; the
records are decoded, unpacked and typed exactly as topic input is; latest bars give
close and the 14-bar RSI.  The path checks that encoding and decoding lose nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators import bars as B
from barflow.operators import indicators as I
from barflow.operators import messages as M
from barflow.schemas import VALUE_TEXT_FORMAT


def pack_daily_messages(bars: DataFrame) -> DataFrame:
    """One message per (symbol, bar day): six arrays, newest bar first.  A day holds a
    bounded number of bars, so each group collects a bounded list."""
    entry = F.struct(F.col("ts").alias("t"), *[F.col(c) for c in B.VALUE_FIELDS])
    grouped = (bars.groupBy("symbol", F.to_date("ts").alias("day"))
               .agg(F.sort_array(F.collect_list(entry), asc=False).alias("_bars")))
    arrays = [F.transform("_bars", lambda e: F.date_format(e["t"], VALUE_TEXT_FORMAT)).alias("timeseries")]
    arrays += [F.transform("_bars", _text_of(c)).alias(c) for c in B.VALUE_FIELDS]
    return grouped.select("symbol", "day", *arrays)


def _text_of(name: str):
    return lambda e: e[name].cast("string")


def as_topic_records(messages: DataFrame) -> DataFrame:
    """Topic records for packed messages; the record time is the bar day, so a later
    day is a later message."""
    encoded = M.encode_messages(messages, keep=("symbol", "day"))
    return encoded.select(
        F.encode("symbol", "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        F.lit("bars").alias("topic"),
        F.lit(0).alias("partition"),
        F.unix_date("day").cast("long").alias("offset"),
        F.timestamp_seconds(F.unix_date("day").cast("long") * 86400).alias("timestamp"),
        F.lit(0).alias("timestampType"))


def events_close_rsi(events: DataFrame) -> DataFrame:
    bars = B.bars_from_ticks(B.ticks_from_events(events), "5 minutes")
    records = as_topic_records(pack_daily_messages(bars))
    typed = B.accepted_bars(M.decoded_messages(records, clean=False))
    scored = I.rsi(B.latest_bars(typed))
    return scored.select("symbol", "ts", F.col("close").cast("double").alias("close"), "rsi")



# SQL restatement (DuckDB dialect) used to check the slice: packing and unpacking are
# the identity on bars, so the result is the RSI of the tick bars.
EVENTS_CLOSE_RSI_SQL = """
WITH ticks AS (
  SELECT event_type AS symbol, ts AS tick_ts, event_id,
         CAST(value AS DECIMAL(18,4)) AS price
  FROM events
  WHERE event_type IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL),
bars AS (
  SELECT symbol, time_bucket(INTERVAL 5 MINUTE, tick_ts) AS ts,
         arg_max(price, (tick_ts, event_id)) AS close
  FROM ticks GROUP BY 1, 2),
changes AS (
  SELECT symbol, ts, close,
         row_number() OVER w AS rn,
         close - lag(close) OVER w AS change
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY ts)),
split AS (
  SELECT *, CASE WHEN change > 0 THEN change ELSE 0 END AS gain,
            CASE WHEN change < 0 THEN -change ELSE 0 END AS loss
  FROM changes),
framed AS (
  SELECT *, sum(gain) OVER f AS g, sum(loss) OVER f AS l
  FROM split WINDOW f AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 13 PRECEDING AND CURRENT ROW))
SELECT symbol, ts, CAST(close AS DOUBLE) AS close,
       CASE WHEN rn >= 14 AND g + l > 0 THEN 100.0 * CAST(g AS DOUBLE) / CAST(g + l AS DOUBLE) END AS rsi
FROM framed
"""
