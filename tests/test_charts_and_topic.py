"""Chart datasets with their filters, and the topic's readers and sinks, value by value."""

import json
from datetime import datetime

import pytest

from barflow import queries as Q
from barflow.plans import replay
from barflow.schemas import TOPIC_RECORDS
from barflow.sources.tables import read_table
from barflow.sources.topic import distinct_records
from barflow.streaming import ingest
from tests.conftest import data_dir
from tests.helpers import message, records

START, END = datetime(2025, 3, 10), datetime(2025, 5, 9, 12, 0)
CHARTS = {
    "series_close": lambda b, rsi: [(b.symbol, b.ts, b.close)],
    "series_candlestick": lambda b, rsi: [(b.symbol, b.ts, b.open, b.high, b.low, b.close)],
    "series_prices": lambda b, rsi: [(b.symbol, b.ts, name, b[name]) for name in ("open", "low", "close")],
    "series_volume": lambda b, rsi: [(b.symbol, b.ts, b.volume)],
    "series_close_rsi": lambda b, rsi: [(b.symbol, b.ts, b.close, rsi[b.symbol, b.ts])],
}


@pytest.fixture(scope="module")
def bars(spark):
    return Q.latest_bars(spark, data_dir("sf0.001")).collect(), {(r.symbol, r.ts): r.rsi for r in Q.rsi(spark, data_dir("sf0.001")).collect()}


@pytest.mark.parametrize("name", CHARTS)
def test_charts_hold_the_bars_that_were_asked_for(spark, bars, name):
    rows, rsi = bars
    symbols = sorted({b.symbol for b in rows})[::2]
    wanted = [b for b in rows if b.symbol in symbols and START <= b.ts <= END]
    assert 0 < len(wanted) < len(rows)
    for filters, expected in (({}, rows), ({"symbols": [f" {s.lower()}" for s in symbols], "start": START, "end": END}, wanted)):
        found = getattr(Q, name)(spark, data_dir("sf0.001"), **filters).collect()
        assert sorted(map(str, map(tuple, found))) == sorted(str(row) for b in expected for row in CHARTS[name](b, rsi))


def test_replay_gives_the_text_of_every_record(spark):
    values = ['{"a": 1}', b"\xff", "[1] tail", None, "", message("A", [], [])]
    rows = {r.offset: r for r in replay.replay(records(spark, values)).collect()}
    assert [rows[i].offset for i in range(len(values))] == list(range(len(values)))
    texts = [next((v for v in rows[i] if isinstance(v, str) and v in ('{"a": 1}', json.dumps(values[5]))), None) for i in (0, 5)]
    assert texts == ['{"a": 1}', json.dumps(values[5])]


def _topic(spark, path):
    """The stored topic in two files, the second added between two runs of a stream."""
    topic = read_table(spark, data_dir("sf0.001"), "market_topic")
    first, second = topic.randomSplit([1.0, 1.0], 3)
    return topic, [lambda part=part: part.coalesce(1).write.mode("append").parquet(path) for part in (first, second)]


def test_scanned_topic_has_every_record_once_after_a_restart(spark, scratch):
    topic, files = _topic(spark, f"{scratch}/topic")
    for add in files:
        add()
        stream = spark.readStream.schema(TOPIC_RECORDS).parquet(f"{scratch}/topic")
        found = ingest.scan_topic(spark, stream, f"{scratch}/records", f"{scratch}/checkpoint")
    expected = distinct_records(topic).select("partition", "offset", "timestamp", "key", "value").collect()
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, map(tuple, expected)))


def test_message_table_goes_on_after_a_restart(spark, scratch):
    topic, files = _topic(spark, f"{scratch}/topic")
    for add in files:
        add()
        stream = spark.readStream.schema(TOPIC_RECORDS).parquet(f"{scratch}/topic")
        found = ingest.message_table(spark, stream, "messages_of_the_restart_test", f"{scratch}/table", f"{scratch}/checkpoint")
    try:
        expected = Q.project_message(spark, data_dir("sf0.001"))
        columns = sorted(expected.columns)
        assert sorted(map(str, found.select(columns).collect())) == sorted(map(str, expected.select(columns).collect()))
    finally:
        spark.sql("DROP TABLE messages_of_the_restart_test")


def test_snapshot_counts_messages_and_bars(spark):
    counts = {}
    for m in Q.project_message(spark, data_dir("sf0.001")).collect():
        n, total, first, last = counts.get(m.symbol, (0, 0, m.msg_time, m.msg_time))
        counts[m.symbol] = n + 1, total + m.bar_count, min(first, m.msg_time), max(last, m.msg_time)
    assert {r.symbol: tuple(r)[1:] for r in Q.snapshot_sql(spark, data_dir("sf0.001")).collect()} == counts


def test_close_rsi_query_scores_asked_symbols_as_it_does_all(spark):
    data = data_dir("sf0.001")
    start = datetime(2025, 3, 4)
    every = Q.series_close_rsi(spark, data).collect()
    got = Q.series_close_rsi(spark, data, symbols=[" zqx"], start=start).collect()
    assert got and sorted(map(str, got)) == sorted(str(r) for r in every if r.symbol == "ZQX" and r.ts >= start)
