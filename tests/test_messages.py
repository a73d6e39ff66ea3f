"""Topic message decoding, unpacking and typing on small records, including broken ones.

The records are made up for these tests.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from barflow.operators import bars as B
from barflow.operators import messages as M
from tests.helpers import message, records

T1, T2 = "2024-01-02 09:35:00", "2024-01-02 09:30:00"
GOOD = message("aaa ", [T1, T2], ["102.0000", "100.0000"])


def _reasons(spark, values):
    rows = M.json_decode(records(spark, values)).orderBy("offset").collect()
    return [r["reason"] for r in rows], rows


def test_reasons_for_every_case(spark):
    ragged = dict(GOOD, close=["102.0000"])
    no_volume = {k: v for k, v in GOOD.items() if k != "volume"}
    values = [
        GOOD,                                             # valid
        dict(GOOD, extra=1),                              # extra field
        '{"symbol":"AAA","timeseries":["%s"],"open":[1.5],"high":[2.0],"low":[1],"close":[102.0],"volume":[7]}' % T1,
        message("AAA", [], []),                           # empty arrays
        ragged,
        no_volume,
        "{}",
        "42",
        dict(GOOD, close="1"),
        '{"symbol":',
        b"",
        '{"symbol": "x", "symbol": "bbb", "timeseries": [], "open": [], "high": [], "low": [], "close": [], "volume": []}',
        '{"symbol":"AAA","timeseries":[],"open":[],"high":[],"low":[],"close":[],"volume":[]} junk',
        b'{"symbol": "\xff", "timeseries": []}',
        None,
        dict(GOOD, symbol=5),
        dict(GOOD, volume=None),
    ]
    reasons, rows = _reasons(spark, values)
    assert reasons == [None, None, None, None, None, "missing_field", "missing_field", "wrong_shape",
                       "wrong_shape", "malformed_json", "malformed_json", None, None, "invalid_utf8",
                       "null_value", "wrong_shape", "missing_field"]
    assert rows[0]["symbol"] == "AAA"
    assert rows[2]["open"] == ["1.5"] and rows[2]["close"] == ["102.0"] and rows[2]["low"] == ["1"]
    assert rows[11]["symbol"] == "BBB"


def test_explode_pads_and_types(spark):
    ragged = dict(GOOD, close=["102.0000"])
    bad = message("BBB", [T1, "2024-13-45 00:00:00", T2], ["n/a", "1", "2"], volume=["1", "2", "10.5"])
    msgs = M.accepted_messages(records(spark, [GOOD, ragged, message("AAA", [], []), bad]))
    ex = M.explode_bars(msgs).orderBy("offset", "pos").collect()
    assert [(r["offset"], r["pos"]) for r in ex] == [(0, 0), (0, 1), (1, 0), (1, 1), (3, 0), (3, 1), (3, 2)]
    assert ex[3]["close"] is None
    typed = B.type_bars(M.explode_bars(msgs)).orderBy("offset", "pos").collect()
    assert [r["reason"] for r in typed] == [None, None, None, None, "bad_value", "bad_value", "bad_value"]
    assert typed[0]["ts"] == datetime(2024, 1, 2, 9, 35) and typed[0]["close"] == Decimal("102.0000")
    assert typed[3]["close"] is None and typed[3]["reason"] is None


def test_latest_and_arrival_versions(spark):
    later = message("AAA", [T1], ["103.5000"])
    recs = records(spark, [GOOD, later, GOOD])  # a later revision, then a resend of the first
    versions = B.accepted_bars(M.accepted_messages(recs))
    assert versions.count() == 5
    latest = {r["ts"]: r["close"] for r in B.latest_bars(versions).collect()}
    assert latest == {datetime(2024, 1, 2, 9, 35): Decimal("102.0000"),
                      datetime(2024, 1, 2, 9, 30): Decimal("100.0000")}
    recs2 = records(spark, [GOOD, later])
    latest2 = {r["ts"]: r["close"] for r in B.latest_bars(B.accepted_bars(M.accepted_messages(recs2))).collect()}
    assert latest2[datetime(2024, 1, 2, 9, 35)] == Decimal("103.5000")


def test_price_rounding_and_time_rules(spark):
    m = message("AAA", [T1, '"%s"' % T2, "2024-01-02", "2024-01-02T09:40:00", "2024-02-30 10:00:00"],
                ["1.23455", "-2", ".5", "1e3", "7"])
    typed = B.type_bars(M.explode_bars(M.accepted_messages(records(spark, [m])))).orderBy("pos").collect()
    assert typed[0]["close"] == Decimal("1.2346")
    assert typed[1]["ts"] == datetime(2024, 1, 2, 9, 30) and typed[1]["close"] == Decimal("-2")
    assert [r["reason"] for r in typed] == [None, None, "bad_value", "bad_value", "bad_value"]


def test_encode_then_decode_round_trip(spark):
    packed = spark.createDataFrame(
        [("AAA", [T1, T2], ["1", None], ["1", "2"], ["1", "2"], ["1", "2"], ["5", "6"])],
        "symbol string, timeseries array<string>, open array<string>, high array<string>, "
        "low array<string>, close array<string>, volume array<string>")
    enc = M.encode_messages(packed)
    recs = enc.selectExpr("cast(null as binary) key", "encode(value, 'UTF-8') value", "'t' topic",
                          "0 partition", "0L offset", "timestamp'2024-01-01 00:00:00' timestamp", "0 timestampType")
    back = M.json_decode(recs).first()
    assert back["reason"] is None and back["open"] == ["1", None] and back["volume"] == ["5", "6"]


def test_decode_dynamic_kinds(spark):
    values = ['{"b": 1, "a": [1, 2.50], "b": 2}', "42", '"s"', "[1]", "true", "null", "{oops", None, b"\xff"]
    rows = M.decode_dynamic(records(spark, values)).orderBy("offset").collect()
    assert [r["kind"] for r in rows] == ["object", "number", "string", "array", "boolean", "null", None, None, None]
    assert rows[0]["doc"] == '{"b":2,"a":[1,2.5]}' and rows[0]["field_count"] == 2
    assert rows[1]["doc"] == "42" and rows[1]["field_count"] is None


def test_snapshot_text_arrays(spark):
    snap = spark.createDataFrame(
        [("aaa", '["%s","%s"]' % (T1, T2), '["1","2"]', '["1","2"]', '["1","2"]', "1", '["5", 6]'),
         (None, None, None, None, None, None, None)],
        "symbol string, timeseries string, open string, high string, low string, close string, volume string")
    parsed = M.parse_snapshot(snap).collect()
    assert parsed[0]["close"] is None and parsed[0]["volume"] == ["5", "6"]
    bars = B.snapshot_bars(snap).orderBy("ts").collect()
    assert [(b["symbol"], b["close"], b["volume"]) for b in bars] == [("AAA", None, 6), ("AAA", None, 5)]
    split = M.split_array_text(snap.limit(1).withColumn("row_pos", F.lit(7)).withColumn("close", F.lit('[" a",""]')), "close").collect()
    assert [(r["row_pos"], r["elem_pos"], r["value"]) for r in split] == [(7, 0, "a"), (7, 1, None)]


def test_strict_typing_raises_on_a_bad_bar(spark):
    import pytest

    bad = message("AAA", [T1], ["n/a"])
    msgs = M.accepted_messages(records(spark, [GOOD, bad]))
    assert B.accepted_bars(msgs).count() == 2
    with pytest.raises(Exception, match="invalid time or value"):
        B.accepted_bars(msgs, strict=True).collect()
    with pytest.raises(Exception, match="invalid time or value"):
        B.type_bars(M.explode_bars(msgs), strict=True).collect()
