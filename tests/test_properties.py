"""Property checks with generated inputs (all values made up by the generators)."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barflow.operators import bars as B
from barflow.operators import indicators as I
from barflow.operators import messages as M
from barflow.operators import responses as R
from barflow.schemas import QUOTE_RESPONSES
from tests.helpers import latest_bars, records

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

price = st.decimals(min_value=Decimal("0.0001"), max_value=Decimal("9999"), places=4)
minutes = st.lists(st.integers(min_value=0, max_value=300), min_size=0, max_size=25)


def _document(times, closes):
    entries = []
    for t, c in zip(times, closes):
        ts = (datetime(2025, 3, 3, 4, 0) + timedelta(minutes=5 * t)).strftime("%Y-%m-%d %H:%M:%S")
        entries.append(f'"{ts}": {{"1. open": "{c}", "2. high": "{c}", "3. low": "{c}", '
                       f'"4. close": "{c}", "5. volume": "{len(entries)}"}}')
    return '{"Meta Data": {"2. Symbol": "abc"}, "Time Series (5min)": {' + ", ".join(entries) + "}}"


@SETTINGS
@given(st.data())
def test_pack_then_unpack_gives_flattened_rows(spark, data):
    times = data.draw(minutes)
    closes = data.draw(st.lists(price, min_size=len(times), max_size=len(times)))
    doc = _document(times, closes)  # repeated times are possible on purpose
    resp = spark.createDataFrame([(1, "abc", "intraday", "5min", 200, doc, None, datetime(2025, 3, 3), 1)],
                                 QUOTE_RESPONSES)
    flat = sorted((r["pos"], r["timeseries"], r["close"]) for r in R.flatten_series(resp).collect())
    encoded = M.encode_messages(R.pack_documents(resp), keep=())
    values = [json.loads(r["value"]) for r in encoded.collect()]
    if not flat:
        assert values == []
        return
    recs = records(spark, values)
    unpacked = M.explode_bars(M.accepted_messages(recs)).collect()
    got = sorted((r["timeseries"], r["close"]) for r in unpacked)
    assert got == sorted((t, c) for _, t, c in flat)
    assert len({t for _, t, _ in flat}) == len(flat)  # one row per distinct bar time


@SETTINGS
@given(st.lists(st.one_of(st.none(), price), min_size=0, max_size=60))
def test_rsi_bounded_and_independent_of_other_symbols(spark, closes):
    bars = latest_bars(spark, {"A": closes, "B": list(reversed(closes))})
    rows = I.rsi(bars).collect()
    assert all(r["rsi"] is None or 0.0 <= r["rsi"] <= 100.0 for r in rows)
    alone = {r["ts"]: r["rsi"] for r in I.rsi(latest_bars(spark, {"A": closes})).collect()}
    assert alone == {r["ts"]: r["rsi"] for r in rows if r["symbol"] == "A"}


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5), price), min_size=1, max_size=20))
def test_latest_version_wins_whatever_the_order(spark, versions):
    rows = []
    for i, (slot, msg, c) in enumerate(versions):
        ts = datetime(2025, 3, 3, 10, 0) + timedelta(minutes=5 * slot)
        rows.append(("X", ts, c, c, c, c, 1, datetime(2025, 3, 3, 12, msg), 0, msg, i))
    df = spark.createDataFrame(rows, B.BARS_SCHEMA_DDL)
    got = {r["ts"]: r["close"] for r in B.latest_bars(df).collect()}
    want = {}
    for (slot, msg, c), row in zip(versions, rows):
        key = (row[7], row[8], row[9], -row[10])
        if row[1] not in want or key > want[row[1]][0]:
            want[row[1]] = (key, c)
    assert got == {k: v[1] for k, v in want.items()}
