"""Provider responses: gates, flattening, packing and capture names.

The documents are made up for these tests.
"""

import json
from datetime import datetime

from barflow.operators import messages as M
from barflow.operators import responses as R
from barflow.schemas import QUOTE_RESPONSES

DOC = ('{"Meta Data": {"2. Symbol": " aaa"}, "Time Series (5min)": {'
       '"2024-01-02 09:35:00": {"1. open": "100.5", "2. high": "102.25", "3. low": "100.25", "4. close": "102.0", "5. volume": "900"},'
       '"2024-01-02 09:30:00": {"1. open": "99.5", "2. high": "101.0", "3. low": "99.0", "4. close": "100.0", "5. volume": "1200"},'
       '"2024-01-02 09:35:00": {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "101.0", "5. volume": "1"}}}')
DAILY = '{"Meta Data": {"2. Symbol": "BBB"}, "Time Series (Daily)": {"2024-01-02": {"4. close": "5"}}}'
AT = datetime(2024, 1, 2, 14, 35, 7, 250000)


def _responses(spark):
    rows = [
        (1, "aaa", "intraday", "5min", 200, DOC, None, AT, 5),
        (2, "AAA", "intraday", "5min", 200, '{"Time Series (5min)": {}}', None, AT, 5),
        (3, "AAA", "intraday", "5min", 200, '{"Note": "try later"}', None, AT, 5),
        (4, "AAA", "intraday", "5min", 200, '{"Meta Data":', None, AT, 5),
        (5, "AAA", "intraday", "5min", 429, DOC, None, AT, 5),
        (6, "AAA", "intraday", "5min", None, None, "timeout", AT, 5),
        (7, " bbb", "daily", None, 200, DAILY, None, AT, 5),
        (8, "BBB", "daily", None, 200, DOC, None, AT, 5),
        (9, "AAA", "intraday", "5min", 200, '{"Time Series (5min)": 3}', None, AT, 5),
    ]
    return spark.createDataFrame(rows, QUOTE_RESPONSES)


def test_gates(spark):
    rows = {r["response_id"]: r for r in R.classify_responses(_responses(spark)).collect()}
    assert {k: v["reason"] for k, v in rows.items()} == {
        1: None, 2: None, 3: "missing_series", 4: "malformed_json", 5: "http_status",
        6: "transport_error", 7: None, 8: "missing_series", 9: "missing_series"}
    assert rows[1]["bar_count"] == 2 and rows[2]["bar_count"] == 0 and rows[7]["bar_count"] == 1
    status = {r["response_id"]: (r["passed"], r["reason"]) for r in R.filter_status(_responses(spark)).collect()}
    assert status[4] == (True, None) and status[6] == (False, "transport_error")


def test_flatten_keeps_last_repeat_with_its_position(spark):
    flat = R.flatten_series(_responses(spark)).orderBy("response_id", "pos").collect()
    got = [(r["response_id"], r["pos"], r["symbol"], r["timeseries"], r["close"]) for r in flat]
    assert got == [(1, 1, "AAA", "2024-01-02 09:30:00", "100.0"),
                   (1, 2, "AAA", "2024-01-02 09:35:00", "101.0"),
                   (7, 0, "BBB", "2024-01-02", "5")]
    assert flat[2]["open"] is None


def test_pack_is_unpacked_back_to_flattened_rows(spark):
    resp = _responses(spark)
    packed = R.pack_documents(resp).collect()
    assert len(packed) == 1
    p = packed[0]
    assert p["symbol"] == "AAA" and p["timeseries"] == ["2024-01-02 09:30:00", "2024-01-02 09:35:00"]
    assert p["close"] == ["100.0", "101.0"]
    enc = json.loads(M.encode_messages(R.pack_documents(resp)).first()["value"])
    assert set(enc) == {"symbol", "timeseries", "open", "high", "low", "close", "volume"}


def test_capture_names(spark):
    names = {r["response_id"]: r for r in R.capture_names(_responses(spark)).collect()}
    assert names[1]["archive_name"] == "raw_market-data/20240102-143507-AAA.json"
    assert names[7]["file_name"] == "data_BBB_20240102143507.json"
    assert str(names[7]["capture_date"]) == "2024-01-02"


def test_latest_response_per_symbol(spark):
    universe = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "symbol string")
    rows = {r["symbol"]: r for r in R.latest_response_per_symbol(universe, _responses(spark), "daily").collect()}
    assert rows["BBB"]["response_id"] == 8 and rows["CCC"]["error"] == "no_response"
    assert rows["AAA"]["response_id"] is None
