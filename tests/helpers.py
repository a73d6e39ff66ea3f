"""Builders of small inputs for the tests; every value is made up."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from barflow.schemas import TOPIC_RECORDS

BAR_SCHEMA = ("symbol string, ts timestamp_ntz, open decimal(18,4), high decimal(18,4), "
              "low decimal(18,4), close decimal(18,4), volume bigint")


def latest_bars(spark: SparkSession, series: dict[str, list]) -> DataFrame:
    """One bar per 5 minutes for each symbol, with the given closes in time order."""
    rows = []
    start = datetime(2025, 3, 3, 9, 30)
    for symbol, closes in series.items():
        for i, c in enumerate(closes):
            close = None if c is None else Decimal(str(c))
            rows.append((symbol, start + timedelta(minutes=5 * i), close, close, close, close, 100))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def message(symbol, times, closes, **overrides) -> dict:
    doc = {"symbol": symbol, "timeseries": list(times),
           "open": [str(c) for c in closes], "high": [str(c) for c in closes],
           "low": [str(c) for c in closes], "close": [str(c) for c in closes],
           "volume": ["100"] * len(closes)}
    doc.update(overrides)
    return doc


def records(spark: SparkSession, values: list, start_offset: int = 0, partition: int = 0,
            start_time: datetime = datetime(2025, 3, 3, 12, 0)) -> DataFrame:
    """Topic records, one per value: a dict is encoded as JSON, ``bytes`` and ``None``
    are taken as they are."""
    rows = []
    for i, v in enumerate(values):
        if isinstance(v, dict):
            v = json.dumps(v).encode()
        elif isinstance(v, str):
            v = v.encode()
        rows.append((b"K", v, "quotes", partition, start_offset + i,
                     start_time + timedelta(minutes=i), 0))
    return spark.createDataFrame(rows, TOPIC_RECORDS)
