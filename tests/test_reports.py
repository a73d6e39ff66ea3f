"""Reports and aggregations against brute-force restatements over small built rows.
The rows are made up for these tests, including NULL values and repeated versions."""

import json
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from barflow import queries as Q
from barflow.operators import bars as B
from barflow.operators import messages as M
from barflow.operators import reports as RP
from tests.conftest import data_dir
from tests.helpers import message, records

T0 = datetime(2025, 3, 3, 9, 30)


def _bars(spark, rows):
    return spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, open decimal(18,4), high decimal(18,4), "
                                       "low decimal(18,4), close decimal(18,4), volume bigint")


def _bar(sym, minutes, o, h, lo, c, v):
    d = (lambda x: None if x is None else Decimal(str(x)))
    return (sym, T0 + timedelta(minutes=minutes), d(o), d(h), d(lo), d(c), v)


def test_bar_gaps(spark):
    rows = [_bar("A", m, 1, 1, 1, 1, 1) for m in (0, 5, 20, 25, 60)]
    rows += [_bar("A", 24 * 60, 1, 1, 1, 1, 1), _bar("B", 0, 1, 1, 1, 1, 1)]
    got = sorted((r["symbol"], r["gap_start"], r["gap_end"], r["missing"])
                 for r in RP.bar_gaps(_bars(spark, rows)).collect())
    assert got == [("A", T0 + timedelta(minutes=10), T0 + timedelta(minutes=15), 2),
                   ("A", T0 + timedelta(minutes=30), T0 + timedelta(minutes=55), 6)]


def test_resample_and_daily(spark):
    rows = [_bar("A", 0, 10, 12, 9, 11, 5), _bar("A", 5, None, 13, None, 12, None),
            _bar("A", 35, 12, 12, 8, None, 7), _bar("A", 24 * 60, 1, 2, 0.5, 1.5, 1)]
    hourly = {r["hour"]: r for r in B.resample(_bars(spark, rows), "1 hour", "hour").collect()}
    h9 = hourly[datetime(2025, 3, 3, 9, 0)]
    assert (h9["open"], h9["high"], h9["low"], h9["close"], h9["volume"], h9["bars"]) == \
        (Decimal("10"), Decimal("13"), Decimal("9"), Decimal("12"), 5, 2)
    h10 = hourly[datetime(2025, 3, 3, 10, 0)]
    assert h10["close"] is None and h10["volume"] == 7
    daily = {r["day"]: r for r in B.daily_from_intraday(_bars(spark, rows)).collect()}
    assert daily[date(2025, 3, 3)]["bars"] == 3 and daily[date(2025, 3, 3)]["close"] is None
    assert daily[date(2025, 3, 3)]["low"] == Decimal("8") and daily[date(2025, 3, 4)]["open"] == Decimal("1")


def test_revisions_and_distinct_counts(spark):
    m1 = message("AAA", ["2024-01-02 09:35:00", "2024-01-02 09:30:00"], ["1", "2"])
    m2 = message("AAA", ["2024-01-02 09:35:00"], ["3"])
    m3 = message("AAA", ["2024-01-02 09:35:00"], ["1"])
    versions = B.accepted_bars(M.accepted_messages(records(spark, [m1, m2, m3, m1])))
    rev = RP.bar_revisions(versions).collect()
    assert [(r["versions"], r["first_close"], r["last_close"]) for r in rev] == [(2, Decimal("1"), Decimal("1"))]
    d = RP.distinct_bar_times(versions).first()
    assert d["distinct_ts"] == 2 and d["versions"] == 6


def test_volume_quantiles_within_rank_tolerance(spark):
    vols = [v * v % 1009 for v in range(1, 800)]
    rows = [_bar("A", 5 * i, 1, 1, 1, 1, v) for i, v in enumerate(vols)] + [_bar("A", 99999, 1, 1, 1, 1, None)]
    r = RP.volume_quantiles(_bars(spark, rows)).first()
    s = sorted(vols)
    n = len(s)
    assert r["bars"] == n
    for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
        ranks = [i for i, v in enumerate(s) if v == got]
        assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n + 1


def test_reconciliation(spark):
    daily = spark.createDataFrame(
        [("A", date(2025, 3, 3), Decimal(1), Decimal(2), Decimal(1), Decimal(2), 10),
         ("A", date(2025, 3, 4), Decimal(1), Decimal(2), Decimal(1), Decimal(2), 10),
         ("B", date(2025, 3, 3), None, None, None, None, None)],
        "symbol string, day date, open decimal(18,4), high decimal(18,4), low decimal(18,4), "
        "close decimal(18,4), volume bigint")
    intra = spark.createDataFrame(
        [("A", date(2025, 3, 3), Decimal(1), Decimal(2), Decimal(1), Decimal(2), 10, 3),
         ("A", date(2025, 3, 4), Decimal(1), Decimal(2), Decimal(1), Decimal("1.5"), 12, 3),
         ("C", date(2025, 3, 3), Decimal(1), Decimal(1), Decimal(1), Decimal(1), 1, 1)],
        "symbol string, day date, open decimal(18,4), high decimal(18,4), low decimal(18,4), "
        "close decimal(18,4), volume bigint, bars bigint")
    got = {(r["symbol"], r["day"]): r for r in RP.daily_reconciliation(daily, intra).collect()}
    assert got[("A", date(2025, 3, 3))]["matches"] is True
    a4 = got[("A", date(2025, 3, 4))]
    assert (a4["matches"], a4["close_diff"], a4["volume_diff"]) == (False, Decimal("0.5"), -2)
    assert got[("B", date(2025, 3, 3))]["in_intraday"] is False
    assert got[("C", date(2025, 3, 3))]["in_daily"] is False and got[("C", date(2025, 3, 3))]["close_diff"] is None


def test_message_quality_counts_match_record_level_outputs(spark):
    d = data_dir("sf0.001")
    report = {(r["partition"], r["outcome"]): r for r in Q.message_quality_report(spark, d).collect()}
    decoded = Q.json_decode(spark, d).collect()
    per = defaultdict(int)
    for r in decoded:
        per[(r["partition"], r["reason"] or "accepted")] += 1
    assert {k: v["records"] for k, v in report.items()} == dict(per)
    casts = Q.cast_numeric(spark, d).groupBy("partition").agg(
        F.count_if(F.col("reason").isNull()).alias("good"), F.count_if(F.col("reason").isNotNull()).alias("bad")).collect()
    for c in casts:
        assert report[(c["partition"], "accepted")]["good_bars"] == c["good"]
        assert report[(c["partition"], "accepted")]["bad_bars"] == c["bad"]


def test_archive_duplicates(spark):
    data = '{"symbol": " aaa", "timeseries": [], "open": [], "high": [], "low": [], "close": [], "volume": []}'
    rows = [("x/20250303-100000-AAA.json", data, "application/json", 1, datetime(2025, 3, 3, 10)),
            ("x/20250303-100001-ZQX.json", data, "application/json", 1, datetime(2025, 3, 3, 10)),
            ("x/20250303-100002-AAA.json", "{}", "application/json", 1, datetime(2025, 3, 3, 10))]
    archive = spark.createDataFrame(rows, "blob_url string, data string, content_type string, "
                                          "content_length bigint, last_modified timestamp")
    got = [tuple(r) for r in RP.archive_duplicates(archive).collect()]
    assert got == [("x/20250303-100000-AAA.json", "AAA", 2, 1)]


def test_direction_model_beats_majority_minus_margin(spark):
    d = data_dir("sf0.01")
    scored = Q.next_bar_direction_model(spark, d).cache()
    acc = scored.agg(F.avg((F.col("pred") == F.col("up")).cast("double"))).first()[0]
    up_rate = scored.agg(F.avg(F.col("up").cast("double"))).first()[0]
    assert acc >= min(up_rate, 1 - up_rate) and acc >= max(up_rate, 1 - up_rate) - 0.05
    assert scored.filter((F.col("prob_up") < 0) | (F.col("prob_up") > 1)).count() == 0


def test_stream_latest_close_equals_batch(spark):
    d = data_dir("sf0.001")
    got = {r["symbol"]: tuple(r) for r in Q.stream_latest_close(spark, d).collect()}
    latest = Q.latest_bars(spark, d)
    want = latest.groupBy("symbol").agg(
        F.max("ts").alias("last_ts"), F.max_by("close", "ts").alias("close"),
        F.max_by("volume", "ts").alias("volume"), F.count(F.lit(1)).alias("bars"))
    assert got == {r["symbol"]: tuple(r) for r in want.collect()}


def test_latest_rsi_board_is_last_bar(spark):
    d = data_dir("sf0.001")
    board = {r["symbol"]: r for r in Q.latest_rsi_by_symbol(spark, d).collect()}
    last = {r["symbol"]: r["ts"] for r in Q.latest_bars(spark, d).groupBy("symbol").agg(F.max("ts").alias("ts")).collect()}
    assert {k: v["ts"] for k, v in board.items()} == last
    scored = {(r["symbol"], r["ts"]): r for r in Q.rsi(spark, d).collect()}
    zoned = {(r["symbol"], r["ts"]): r for r in Q.rsi_zones(spark, d).collect()}
    for sym, row in board.items():
        key = (sym, row["ts"])
        assert (row["close"], row["rsi"], row["zone"]) == (scored[key]["close"], zoned[key]["rsi"], zoned[key]["zone"])


@pytest.mark.parametrize("name", ["zip_arrays", "project_message"])
def test_message_level_outputs_agree_with_decode(spark, name):
    d = data_dir("sf0.001")
    decoded = {(r["partition"], r["offset"]): r for r in Q.json_decode(spark, d).filter("reason is null").collect()}
    out = getattr(Q, name)(spark, d).collect()
    assert len(out) == len(decoded)
    for r in out:
        key = (r[0], r[1])
        src = decoded[key]
        if name == "zip_arrays":
            n = max(len(src[f]) for f in ("timeseries", "open", "high", "low", "close", "volume"))
            assert len(r["bars"]) == n
            for i, b in enumerate(r["bars"]):
                assert b["close"] == (src["close"][i] if i < len(src["close"]) else None)
        else:
            assert r["bar_count"] == max(len(src[f]) for f in ("timeseries", "open", "high", "low", "close", "volume"))


def test_daily_drawdown_brute_force(spark):
    closes = [10, 12, 11, 9, 13, 12.5, None, 8, 14]
    rows = [_bar("A", 5 * i, c, c, c, c, 1) for i, c in enumerate(closes)]
    rows += [_bar("B", 5 * i, c, c, c, c, 1) for i, c in enumerate([1, 2, 3])]
    got = {r["symbol"]: r for r in RP.daily_drawdown(_bars(spark, rows)).collect()}
    peak, best = None, (0.0, None)
    for i, c in enumerate(closes):
        if c is None:
            continue
        peak = c if peak is None else max(peak, c)
        fall = (peak - c) / peak
        if fall > best[0]:
            best = (fall, (peak, c, T0 + timedelta(minutes=5 * i)))
    a = got["A"]
    assert a["drawdown"] == pytest.approx(best[0])
    assert (float(a["peak_close"]), float(a["trough_close"]), a["trough_ts"]) == best[1]
    assert got["B"]["drawdown"] == 0.0


def _daily_gaps_brute_force(rows):
    """Every calendar day strictly inside a symbol's span that it lacks, grouped into
    runs by the symbol's bars either side."""
    days = defaultdict(set)
    for sym, day in rows:
        if sym is not None and day is not None:
            days[sym].add(day)
    calendar = set().union(*days.values())
    runs = defaultdict(list)
    for sym, own in days.items():
        for d in sorted(calendar):
            if min(own) < d < max(own) and d not in own:
                prev_day = max(x for x in own if x < d)
                next_day = min(x for x in own if x > d)
                runs[(sym, prev_day, next_day)].append(d)
    return sorted((s, p, min(v), max(v), n, len(v)) for (s, p, n), v in runs.items())


def test_daily_bar_gaps_brute_force(spark):
    # Made-up daily bars: weekdays of two weeks with Friday 2025-03-07 a market holiday
    # (no symbol trades), gaps over a weekend, a repeated row, NULL keys and a symbol
    # with a single bar.
    week = [date(2025, 3, 3) + timedelta(days=i) for i in range(14)]
    trading = [d for d in week if d.weekday() < 5 and d != date(2025, 3, 7)]
    rows = [("A", d) for d in trading]
    rows += [("B", d) for d in trading if d not in (date(2025, 3, 6), date(2025, 3, 10))]
    rows += [("B", trading[0]), ("C", trading[2]), (None, trading[1]), ("D", None)]
    rows += [("E", trading[0]), ("E", trading[-1])]
    df = spark.createDataFrame(
        [(s, d, Decimal("1.0"), 1) for s, d in rows], "symbol string, day date, close decimal(18,4), volume bigint")
    got = sorted(tuple(r) for r in RP.daily_bar_gaps(df).collect())
    want = _daily_gaps_brute_force(rows)
    assert got == want
    assert ("B", date(2025, 3, 5), date(2025, 3, 6), date(2025, 3, 10), date(2025, 3, 11), 2) in got
    assert all(r[1] < r[2] <= r[3] < r[4] for r in got)


def test_stream_volume_windows_equal_batch_hours(spark):
    d = data_dir("sf0.01")
    got = sorted(tuple(r) for r in Q.stream_volume_windows(spark, d).collect())
    hours = defaultdict(lambda: [None, 0])
    for r in Q.latest_bars(spark, d).collect():
        slot = hours[(r["symbol"], r["ts"].replace(minute=0, second=0, microsecond=0))]
        slot[1] += 1
        if r["volume"] is not None:
            slot[0] = (slot[0] or 0) + r["volume"]
    assert got == sorted((s, h, v, n) for (s, h), (v, n) in hours.items())


def test_capture_freshness_brute_force(spark):
    d = data_dir("sf0.01")
    tracked = [r["symbol"] for r in spark.read.parquet(f"{d}/listings.parquet").filter("tracked").collect()]
    responses = {r["response_id"]: r for r in spark.read.parquet(f"{d}/quote_responses.parquet").collect()}
    last_capture, failures = {}, defaultdict(int)
    for r in Q.filter_series_key(spark, d).collect():
        sym = responses[r["response_id"]]["symbol"].strip().upper()
        if r["reason"] is None:
            at = responses[r["response_id"]]["captured_at"]
            last_capture[sym] = max(at, last_capture.get(sym, at))
        else:
            failures[sym] += 1
    last_bar = {}
    for r in Q.latest_bars(spark, d).collect():
        last_bar[r["symbol"]] = max(r["ts"], last_bar.get(r["symbol"], r["ts"]))
    want = sorted((s, last_capture.get(s), last_bar.get(s), failures[s]) for s in tracked)
    got = sorted(tuple(r) for r in Q.capture_freshness(spark, d).collect())
    assert got == want


def _rsi_in_order(rows, n=14):
    """Plain RSI over one symbol's rows in the given order."""
    out, gains, losses, prev = [], [], [], None
    for i, close in enumerate(rows, start=1):
        change = None if prev is None or close is None else close - prev
        gains.append(change if change is not None and change > 0 else 0)
        losses.append(-change if change is not None and change < 0 else 0)
        prev = close
        g, lo = sum(gains[-n:]), sum(losses[-n:])
        out.append(100.0 * float(g) / float(g + lo) if i >= n and g + lo > 0 else None)
    return out


def test_rsi_arrival_order_brute_force(spark):
    d = data_dir("sf0.01")
    series = defaultdict(list)
    for r in Q.project_bars(spark, d).collect():
        series[r["symbol"]].append(r)
    want = {}
    for sym, rows in series.items():
        rows.sort(key=lambda r: (r["msg_time"], r["partition"], r["offset"], r["pos"]))
        for r, value in zip(rows, _rsi_in_order([r["close"] for r in rows])):
            want[(r["partition"], r["offset"], r["pos"])] = (sym, r["ts"], r["close"], value)
    got = {(r["partition"], r["offset"], r["pos"]): (r["symbol"], r["ts"], r["close"], r["rsi"])
           for r in Q.rsi_arrival_order(spark, d).collect()}
    assert got.keys() == want.keys()
    for key, (sym, ts, close, value) in want.items():
        g = got[key]
        assert g[:3] == (sym, ts, close)
        assert (g[3] is None) == (value is None) and (value is None or abs(g[3] - value) < 1e-9), key


def test_intraday_vwap_brute_force(spark):
    # Made-up bars: a NULL volume and a NULL high are skipped, a zero-volume day has no
    # average, and two days of one symbol stay apart.
    rows = [_bar("A", 0, 10, 12, 9, 11, 100), _bar("A", 5, 11, 13, 10, 12, 300),
            _bar("A", 10, 11, 13, 10, 12, None), _bar("A", 15, 11, None, 10, 12, 50),
            _bar("A", 24 * 60, 20, 21, 19, 20, 10), _bar("B", 0, 1, 1, 1, 1, 0)]
    got = {(r["symbol"], r["day"]): (r["vwap"], r["volume"], r["bars"])
           for r in B.daily_vwap(_bars(spark, rows)).collect()}
    day = T0.date()
    assert got[("A", day)][1:] == (400, 2)
    assert got[("A", day)][0] == pytest.approx((100 * (12 + 9 + 11) + 300 * (13 + 10 + 12)) / (3 * 400))
    assert got[("A", day + timedelta(days=1))] == (pytest.approx(20.0), 10, 1)
    assert got[("B", day)] == (None, 0, 1)


def test_symbol_universe_coverage_brute_force(spark):
    d = data_dir("sf0.01")
    listings = {r["symbol"].strip().upper(): r for r in spark.read.parquet(f"{d}/listings.parquet").collect()}
    counts = {}
    for i, name in enumerate(["latest_bars", "daily_dumps_to_bars", "archive_to_bars"]):
        for r in getattr(Q, name)(spark, d).collect():
            counts.setdefault(r["symbol"], [0, 0, 0])[i] += 1
    want = sorted((s, s in listings, bool(listings[s]["tracked"]) if s in listings else False,
                   *counts.get(s, [0, 0, 0])) for s in set(listings) | set(counts))
    assert sorted(tuple(r) for r in Q.symbol_universe_coverage(spark, d).collect()) == want


def test_listing_join_bars_brute_force(spark):
    d = data_dir("sf0.01")
    listings = {r["symbol"].strip().upper(): r for r in spark.read.parquet(f"{d}/listings.parquet").collect()}
    want = []
    for r in Q.daily_from_intraday(spark, d).collect():
        lst = listings.get(r["symbol"])
        name = None if lst is None or lst["name"] is None else " ".join(lst["name"].split())
        want.append((r["symbol"], r["day"], lst and lst["exchange"], lst and lst["asset_type"], name,
                     r["close"], r["volume"]))
    assert sorted(tuple(r) for r in Q.listing_join_bars(spark, d).collect()) == sorted(want)


def test_preview_bars_are_the_first_by_symbol_and_time(spark):
    d = data_dir("sf0.01")
    every = sorted((tuple(r) for r in Q.latest_bars(spark, d).collect()), key=lambda r: (r[0], r[1]))
    assert [tuple(r) for r in Q.preview_bars(spark, d).collect()] == every[:20]
    assert [tuple(r) for r in Q.preview_bars(spark, d, n=len(every) + 5).collect()] == every


def test_rolling_mean_brute_force(spark):
    d = data_dir("sf0.01")
    series = defaultdict(list)
    for r in Q.latest_bars(spark, d).collect():
        series[r["symbol"]].append((r["ts"], r["close"]))
    want = {}
    for sym, rows in series.items():
        rows.sort()
        gains, losses, prev = [], [], None
        for i, (ts, close) in enumerate(rows, start=1):
            change = None if prev is None or close is None else close - prev
            gains.append(change if change is not None and change > 0 else 0)
            losses.append(-change if change is not None and change < 0 else 0)
            prev = close
            want[(sym, ts)] = ((float(sum(gains[-14:])) / 14, float(sum(losses[-14:])) / 14) if i >= 14
                               else (None, None))
    got = {(r["symbol"], r["ts"]): (r["avg_gain"], r["avg_loss"]) for r in Q.rolling_mean(spark, d).collect()}
    assert got.keys() == want.keys()
    for key, (g, lo) in want.items():
        if g is None:
            assert got[key] == (None, None), key
        else:
            assert got[key] == (pytest.approx(g, abs=1e-9), pytest.approx(lo, abs=1e-9)), key


_TIME_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
_PRICE_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
_VOLUME_TEXT = re.compile(r"-?[0-9]+")


def _bar_time(text):
    """Bar time of a text element, or None when it is not an exact, real wall-clock time."""
    if text is None:
        return None
    text = text.strip('"')
    if not _TIME_TEXT.fullmatch(text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _typed(text, pattern, kind):
    """(ok, value) for a price or volume element; NULL stays NULL and is ok."""
    if text is None:
        return True, None
    text = text.strip('"')
    if not pattern.fullmatch(text):
        return False, None
    if kind == "volume":
        return True, int(text)
    return True, Decimal(text).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)


def _message_bars(data):
    """Typed bars of one message text, decoded with Python's json (last repeated key
    wins, number elements keep their JSON text); [] when the message is not accepted."""
    fields = ("timeseries", "open", "high", "low", "close", "volume")
    keep = (lambda x: x)
    try:
        doc, _ = json.JSONDecoder(parse_int=keep, parse_float=keep).raw_decode(data.lstrip(" \t\r\n"))
    except ValueError:
        return []
    if not isinstance(doc, dict) or not isinstance(doc.get("symbol", ""), str):
        return []
    if any(f in doc and doc[f] is not None and not isinstance(doc[f], list) for f in fields):
        return []
    if any(doc.get(f) is None for f in ("symbol",) + fields):
        return []
    symbol = doc["symbol"].strip().upper()
    # Numbers already arrive as their text; booleans, objects and arrays become JSON text.
    arrays = [[x if x is None or isinstance(x, str) else json.dumps(x) for x in doc[f]] for f in fields]
    out = []
    for pos in range(max(len(a) for a in arrays)):
        ts_text, *values = [a[pos] if pos < len(a) else None for a in arrays]
        ts = _bar_time(ts_text)
        typed = [_typed(v, _PRICE_TEXT, "price") for v in values[:4]] + [_typed(values[4], _VOLUME_TEXT, "volume")]
        if ts is not None and all(ok for ok, _ in typed):
            out.append((symbol, ts, pos, tuple(v for _, v in typed)))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_to_bars_brute_force(spark, scale):
    d = data_dir(scale)
    best = {}
    for blob in spark.read.parquet(f"{d}/blob_archive.parquet").collect():
        for symbol, ts, pos, values in _message_bars(blob["data"]):
            rank = (blob["last_modified"], blob["blob_url"], -pos)
            if (symbol, ts) not in best or rank > best[(symbol, ts)][0]:
                best[(symbol, ts)] = (rank, values)
    want = sorted((s, t, *v) for (s, t), (_, v) in best.items())
    got = sorted(tuple(r) for r in Q.archive_to_bars(spark, d).collect())
    assert len(got) == len(want)
    assert got == want


def test_parse_timestamp_brute_force(spark):
    d = data_dir("sf0.01")
    got = {(r["partition"], r["offset"], r["pos"]): (r["ts"], r["valid"])
           for r in Q.parse_timestamp(spark, d).collect()}
    want = {(r["partition"], r["offset"], r["pos"]): (_bar_time(r["timeseries"]), _bar_time(r["timeseries"]) is not None)
            for r in Q.explode_bars(spark, d).collect()}
    assert got == want


def _topic_bars(spark, d):
    """Every accepted bar version of the distinct topic records, decoded in Python."""
    seen, out = set(), []
    for r in spark.read.parquet(f"{d}/market_topic.parquet").collect():
        key = (r["partition"], r["offset"])
        if key in seen or r["value"] is None:
            seen.add(key)
            continue
        seen.add(key)
        try:
            text = bytes(r["value"]).decode("utf-8")
        except UnicodeDecodeError:
            continue
        for symbol, ts, pos, values in _message_bars(text):
            out.append((symbol, ts, *values, r["timestamp"], r["partition"], r["offset"], pos))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_project_and_latest_bars_brute_force(spark, scale):
    d = data_dir(scale)
    versions = _topic_bars(spark, d)
    got = sorted((tuple(r) for r in Q.project_bars(spark, d).collect()), key=lambda r: r[-3:])
    assert got == sorted(versions, key=lambda r: r[-3:])
    best = {}
    for row in versions:
        rank = (row[7], row[8], row[9], -row[10])
        if (row[0], row[1]) not in best or rank > best[(row[0], row[1])][0]:
            best[(row[0], row[1])] = (rank, row[:7])
    want = sorted(v for _, v in best.values())
    assert sorted(tuple(r) for r in Q.latest_bars(spark, d).collect()) == want


def test_price_forecast_holds_out_and_forecasts_every_symbol(spark):
    d = data_dir("sf0.01")
    rows = Q.price_forecast(spark, d).collect()
    holdout = [r for r in rows if r["kind"] == "holdout"]
    ahead = [r for r in rows if r["kind"] == "forecast"]
    assert holdout and all(r["next_close"] is None for r in ahead)
    assert len({r["symbol"] for r in ahead}) == len(ahead)
    model = sum((r["forecast_close"] - float(r["next_close"])) ** 2 for r in holdout) / len(holdout)
    naive = sum((float(r["close"]) - float(r["next_close"])) ** 2 for r in holdout) / len(holdout)
    assert model <= 1.02 ** 2 * naive


def test_session_volume_brute_force(spark):
    # Made-up bars on the session edges (04:00, 09:25, 09:30, 15:55, 16:00, 19:55), a NULL
    # volume, a day with only NULL volumes and a second symbol.
    edges = [-330, -5, 0, 385, 390, 625]
    rows = [_bar("A", m, 1, 1, 1, 1, 10 * (i + 1)) for i, m in enumerate(edges)]
    rows += [_bar("A", 390 + 5, 1, 1, 1, 1, None), _bar("A", 24 * 60, 1, 1, 1, 1, None),
             _bar("B", 60, 1, 1, 1, 1, 7)]
    got = sorted(tuple(r) for r in B.session_volume(_bars(spark, rows)).collect())

    def session(ts):
        minute = ts.hour * 60 + ts.minute
        return "pre" if minute < 570 else "regular" if minute < 960 else "after"

    groups = defaultdict(list)
    for sym, ts, *_, volume in rows:
        groups[(sym, ts.date(), session(ts))].append(volume)
    totals = defaultdict(int)
    for (sym, day, _), vols in groups.items():
        totals[(sym, day)] += sum(v for v in vols if v is not None)
    want = []
    for (sym, day, name), vols in groups.items():
        known = [v for v in vols if v is not None]
        volume = sum(known) if known else None
        share = volume / totals[(sym, day)] if volume is not None and totals[(sym, day)] > 0 else None
        want.append((sym, day, name, len(vols), volume, share))
    assert got == sorted(want)
    assert ("A", T0.date(), "after", 3, 110, pytest.approx(110 / 210)) in got


def _volatility_by_hand(rows):
    import math
    days = defaultdict(list)
    for sym, ts, _o, _h, _lo, c, _v in rows:
        if c is not None and c > 0:
            days[(sym, ts.date())].append((ts, float(c)))
    want = {}
    for key, bars in days.items():
        bars.sort()
        r = [math.log(b[1] / a[1]) for a, b in zip(bars, bars[1:])]
        mean = sum(r) / len(r) if r else None
        sd = math.sqrt(sum((x - mean) ** 2 for x in r) / (len(r) - 1)) if len(r) > 1 else None
        want[key] = (len(bars), len(r), math.sqrt(sum(x * x for x in r)) if r else None, sd)
    return want


def test_daily_volatility_brute_force(spark):
    # Made-up bars: a NULL and a zero close are skipped (the next bar compares with the
    # last kept one), a day with one bar has no return, a day with two has no deviation,
    # and the overnight move between A's days is left out.
    rows = [_bar("A", 0, 10, 12, 9, 11, 100), _bar("A", 5, 11, 13, 10, 12, 300),
            _bar("A", 10, 11, 13, 10, None, 5), _bar("A", 15, 11, 12, 10, 0, 50),
            _bar("A", 20, 11, 12, 10, 10.5, 50), _bar("A", 25, 11, 12, 10, 10.75, 7),
            _bar("A", 24 * 60, 20, 21, 19, 20, 10), _bar("A", 24 * 60 + 5, 20, 21, 19, 21, 10),
            _bar("B", 0, 1, 1, 1, 1, 0), _bar("C", 0, 1, 1, 1, None, 0)]
    want = _volatility_by_hand(rows)
    got = {(r["symbol"], r["day"]): tuple(r)[2:] for r in RP.daily_volatility(_bars(spark, rows)).collect()}
    assert got.keys() == want.keys()
    for key, (bars, returns, vol, sd) in want.items():
        g = got[key]
        assert g[:2] == (bars, returns), key
        assert (g[2] is None) == (vol is None) and (vol is None or g[2] == pytest.approx(vol)), key
        assert (g[3] is None) == (sd is None) and (sd is None or g[3] == pytest.approx(sd)), key


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_realized_volatility_matches_latest_bars(spark, scale):
    d = data_dir(scale)
    rows = [tuple(r) for r in Q.latest_bars(spark, d).select(
        "symbol", "ts", "open", "high", "low", "close", "volume").collect()]
    want = _volatility_by_hand(rows)
    got = {(r["symbol"], r["day"]): tuple(r)[2:] for r in Q.realized_volatility(spark, d).collect()}
    assert got.keys() == want.keys() and len(got) > 0
    for key, (bars, returns, vol, sd) in want.items():
        g = got[key]
        assert g[:2] == (bars, returns), key
        assert (g[2] is None) == (vol is None) and (vol is None or g[2] == pytest.approx(vol, rel=1e-9)), key
        assert (g[3] is None) == (sd is None) and (sd is None or g[3] == pytest.approx(sd, rel=1e-6, abs=1e-12)), key


def test_capture_freshness_shuffles_no_bars(spark, capsys):
    Q.capture_freshness(spark, data_dir("sf0.001")).explain()
    plan = capsys.readouterr().out
    assert "max(ts" in plan and "max(struct(" not in plan


def test_capture_freshness_decodes_each_message_once(spark):
    plan = Q.capture_freshness(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1


def test_capture_freshness_of_repeated_and_missing_symbols(spark):
    """A symbol listed twice has two rows; one that is NULL has no bars, even next to bars without a symbol."""
    listings = spark.createDataFrame([("AAA", True), (" aaa", True), (None, True), ("BBB", True), ("CCC", False)],
                                     "symbol string, tracked boolean")
    responses = spark.createDataFrame([("AAA", "intraday", None, None, T0), (None, "intraday", 500, None, T0)],
                                      "symbol string, series string, status int, body string, captured_at timestamp")
    bars = _bars(spark, [_bar("AAA", 0, 1, 1, 1, 1, 1), _bar("AAA", 5, 1, 1, 1, 1, 1), _bar(None, 5, 1, 1, 1, 1, 1),
                         _bar("CCC", 5, 1, 1, 1, 1, 1)])
    got = RP.capture_freshness(listings, responses, bars).collect()
    last = T0 + timedelta(minutes=5)
    assert sorted(map(tuple, got), key=str) == sorted(
        [("AAA", None, last, 1), ("AAA", None, last, 1), ("BBB", None, None, 0), (None, None, None, 0)], key=str)
