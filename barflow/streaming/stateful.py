"""Per-key state across micro-batches with ``applyInPandasWithState``.

* ``streaming_rsi`` keeps, per symbol, the last scored bar time and the last n closes, and
  scores each new bar once in time order.  Bars at or before the last scored time (late or
  revised) are ignored; a batch run corrects those.
* ``slot_summaries`` keeps, per symbol and time slot (an hour, a day), the latest
  version of each bar time in the slot, and emits the slot's summary whenever it
  changes.  A slot holds a bounded number of bar times, so state per key stays small,
  and late or revised bars simply replace their version: nothing is dropped.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from barflow.operators.indicators import RSI_PERIOD
from barflow.schemas import PRICE
from barflow.streaming.ingest import start

RSI_OUT = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("close", PRICE),
    T.StructField("rsi", T.DoubleType()),
])
RSI_STATE = T.StructType([
    T.StructField("scored", T.LongType()),
    T.StructField("last_us", T.LongType()),
    T.StructField("closes", T.StringType()),
])


def _micros(ts: pd.Series) -> pd.Series:
    return ts.astype("datetime64[us]").astype("int64")


def _latest_per_ts(pdf: pd.DataFrame) -> pd.DataFrame:
    """One row per ts: the version of the latest message, lowest position within it."""
    pdf = pdf.assign(_npos=-pdf["pos"].astype("int64"))
    pdf = pdf.sort_values(["ts", "msg_us", "partition", "offset", "_npos"], kind="mergesort")
    return pdf.drop_duplicates("ts", keep="last").drop(columns="_npos")


def rsi_state_function(n: int):
    """State per symbol: how many bars were scored, the time of the last one, and the last
    ``n`` closes in units of the price's last decimal place (NaN for none)."""

    def score(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        scored, last_us, closes = state.get if state.exists else (0, None, "[]")
        before = np.array(json.loads(closes), float)
        fresh = None
        for part in batches:  # one version of each bar time is held, however many arrive
            if last_us is not None:
                part = part[_micros(part["ts"]) > last_us]
            fresh = _latest_per_ts(part if fresh is None else pd.concat([fresh, part], ignore_index=True))
        if fresh is None or fresh.empty:
            return
        units = np.append(before, fresh["units"].to_numpy(float, na_value=np.nan))
        change = np.nan_to_num(np.diff(units, prepend=np.nan))  # 0 next to a missing close
        up, down = (np.append(0, np.cumsum(np.maximum(x, 0))) for x in (change, -change))
        end = np.arange(len(before), len(units)) + 1
        gain, loss = (x[end] - x[np.maximum(end - n, 0)] for x in (up, down))
        full = (scored + np.arange(1, len(fresh) + 1) >= n) & (gain + loss > 0)
        rsi = np.where(full, 100 * gain / np.where(full, gain + loss, 1), np.nan)
        state.update((scored + len(fresh), int(_micros(fresh["ts"]).iloc[-1]), json.dumps(units[-n:].tolist())))
        yield pd.DataFrame({"symbol": key[0], "ts": fresh["ts"].to_numpy(), "close": fresh["close"].to_numpy(),
                            "rsi": pd.Series(rsi).astype(object).where(full, None)})

    return score


def streaming_rsi(bars: DataFrame, n: int = RSI_PERIOD) -> DataFrame:
    """RSI per symbol kept up to date as bars stream in (append output)."""
    # Record times travel as epoch microseconds, independent of the session time zone.
    units = (F.col("close") * 10 ** PRICE.scale).cast("long").alias("units")
    cols = bars.select("symbol", "ts", "close", units, F.unix_micros("msg_time").alias("msg_us"), "partition", "offset", "pos")
    return cols.groupBy("symbol").applyInPandasWithState(
        rsi_state_function(n), RSI_OUT, RSI_STATE, "append", GroupStateTimeout.NoTimeout)


SLOT_OUT = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("slot", T.TimestampNTZType()),
    T.StructField("bars", T.LongType()),
    T.StructField("volume", T.LongType()),
    T.StructField("last_ts", T.TimestampNTZType()),
    T.StructField("last_close", PRICE),
    T.StructField("last_volume", T.LongType()),
])
SLOT_STATE = T.StructType([T.StructField("versions", T.StringType())])


def slot_function(slot_us: int):
    """State per (symbol, day): the latest version of every bar time of the day, as a
    map of bar time to (record time, partition, offset, -position, close, volume).  Each
    update re-emits the summaries of the day's slots of ``slot_us`` microseconds."""

    def update(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        symbol, _day = key
        versions = {int(k): v for k, v in json.loads(state.get[0]).items()} if state.exists else {}
        for pdf in batches:
            ts_us = _micros(pdf["ts"]).tolist()
            m_us = pdf["msg_us"].tolist()
            for t, m, p, o, pos, c, v in zip(ts_us, m_us, pdf["partition"].tolist(), pdf["offset"].tolist(),
                                             pdf["pos"].tolist(), pdf["close"].tolist(), pdf["volume"].tolist()):
                order = [m, int(p), int(o), -int(pos)]
                held = versions.get(t)
                if held is None or order > held[:4]:
                    close = None if c is None or (isinstance(c, float) and c != c) else str(c)
                    vol = None if v is None or (isinstance(v, float) and v != v) else int(v)
                    versions[t] = order + [close, vol]
        state.update((json.dumps(versions),))
        slots: dict[int, list] = {}
        for t in sorted(versions):
            slots.setdefault(t // slot_us * slot_us, []).append(t)
        out = []
        for slot, times in slots.items():
            vols = [versions[t][5] for t in times if versions[t][5] is not None]
            last = versions[times[-1]]
            out.append((symbol, pd.Timestamp(slot, unit="us"), len(times), sum(vols) if vols else None,
                        pd.Timestamp(times[-1], unit="us"), None if last[4] is None else Decimal(last[4]), last[5]))
        yield pd.DataFrame(out, columns=[f.name for f in SLOT_OUT.fields])

    return update


def slot_summaries(bars: DataFrame, slot_us: int) -> DataFrame:
    """Per (symbol, slot) summary of the latest version of every bar time in the slot,
    re-emitted whenever the slot's day changes (update output).  State is kept per
    (symbol, day), which bounds it by a day's bars."""
    keyed = bars.select("symbol", F.to_date("ts").alias("day"), "ts", "close", "volume",
                        F.unix_micros("msg_time").alias("msg_us"), "partition", "offset", "pos")
    return keyed.groupBy("symbol", "day").applyInPandasWithState(
        slot_function(slot_us), SLOT_OUT, SLOT_STATE, "update", GroupStateTimeout.NoTimeout)


def write_updates(updates: DataFrame, path: str, checkpoint: str, processing_time: str | None = None):
    """Store every emitted update with its batch id (idempotent on replay)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return start(updates.writeStream.outputMode("update").foreachBatch(write_batch)
                 .option("checkpointLocation", checkpoint), processing_time)


def read_latest_updates(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The most recent emitted row per key."""
    df = spark.read.parquet(path)
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in df.columns if c not in keys]), "batch").alias("_r"))
    return latest.select(*keys, "_r.*").drop("batch")


HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def hourly_volume(bars: DataFrame) -> DataFrame:
    return slot_summaries(bars, HOUR_US)


def daily_slots(bars: DataFrame) -> DataFrame:
    return slot_summaries(bars, DAY_US)


def latest_close_from_slots(slots: DataFrame) -> DataFrame:
    """Per symbol: greatest bar time with its latest close and volume, and the number of
    distinct bar times, from the per-day slot summaries."""
    return slots.groupBy("symbol").agg(
        F.max("last_ts").alias("last_ts"),
        F.max_by("last_close", "last_ts").alias("close"),
        F.max_by("last_volume", "last_ts").alias("volume"),
        F.sum("bars").cast("bigint").alias("bars"))
