"""News alerts and the RSI trading rule against plain loops over made-up rows."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from barflow.operators import indicators as I
from barflow.operators import moments
from tests.helpers import BAR_SCHEMA

NEW_YORK = timedelta(hours=4)  # behind UTC in April


def _bars(random_, symbols, days, price):
    rows = []
    for s in symbols:
        for d in range(days):
            times = sorted(random_.sample(range(0, 1440), 40))  # off the grid and around midnight, too
            for m in times:
                p = price(s)
                rows.append((s, datetime(2025, 4, 1 + 2 * d) + timedelta(minutes=m), p, p, p, p, 1))
    return rows


def test_news_alerts(spark):
    r = random.Random(4)
    price = lambda s: r.choice([None, Decimal(0), *(Decimal(r.randint(1, 9999)) / 100 for _ in range(8))])
    bars = _bars(r, ["A", "B"], 4, price)
    heads = ["Fire  at plant", "fire at\tPLANT ", "Ünion deal", "ünion deal", "ÜNION DEAL", " ", None]
    listed = [["A"], [" a", "A", None], ["B", "a"], ["X", "b "], [], None]
    news = [(i, datetime(2025, 4, 1) + timedelta(minutes=r.randint(0, 9 * 1440)), "wire", r.choice(heads), r.choice(listed)) for i in range(150)]
    news += [(900, datetime(2025, 4, 2, 3, 59), "wire", "Same day in New York", ["A"]), (901, datetime(2025, 4, 1, 4, 0), "feed", "same DAY in new york", ["A"])]
    got = moments.news_alerts(
        spark.createDataFrame(news, "news_id long, published_at timestamp, source string, headline string, symbols array<string>"),
        spark.createDataFrame([("A",), ("B",)], "symbol string"), spark.createDataFrame(bars, BAR_SCHEMA)).collect()

    upper = lambda t: "".join(c.upper() if "a" <= c <= "z" else c for c in " ".join(t.split()))
    stories = {}
    for i, at, _, head, symbols in news:
        if head and head.strip():
            for s in {s.strip().upper() for s in symbols or [] if s} & {"A", "B"}:
                stories.setdefault((s, (at - NEW_YORK).date(), upper(head)), []).append((at, i, head))
    want = {}
    for (s, _, _), rows in stories.items():
        at, i, head = min(rows)
        local = at - NEW_YORK
        valid = sorted((ts, c) for sym, ts, _, _, _, c, _ in bars if sym == s and c)
        before = [c for ts, c in valid if ts + timedelta(minutes=5) <= local]
        after = [c for ts, c in valid if ts >= local]
        want[i, s] = (at, head, len(rows), before[-1] if before else None, after[11] if len(after) > 11 else None)
    assert len(got) == len(want) and want[901, "A"][2] == 2
    for row in got:
        assert (row.published_at, row.headline, row.copies, row.before, row.after) == want[row.news_id, row.symbol]
        assert (row.move is None) == (row.before is None or row.after is None)


def test_rsi_backtest(spark):
    r = random.Random(8)
    level = {"A": 100.0, "B": 50.0}

    def price(s):
        level[s] *= math.exp(r.gauss(0, 0.02) + 0.015 * math.sin(r.random() * 7))
        return Decimal(f"{level[s]:.4f}")

    bars = [(s, ts, r.choice([o, o, None, Decimal(0)]), h, lo, c, v) for s, ts, o, h, lo, c, v in _bars(r, ["A", "B"], 5, price)]
    frame = spark.createDataFrame(bars, BAR_SCHEMA)
    zones = {(z.symbol, z.ts): z.zone for z in I.rsi_zones(I.rsi(frame)).collect()}
    want = []
    for s in ("A", "B"):
        series = sorted((ts, o) for sym, ts, o, *_ in bars if sym == s)
        fill = lambda at: next(((ts, o) for ts, o in series if ts > at and o), (None, None))
        trades, holding = [], False
        for ts, _ in series:
            if zones[s, ts] == ("overbought" if holding else "oversold"):
                trades[-1].extend(fill(ts)) if holding else trades.append([*fill(ts)])
                holding = not holding
        want += [(s, k, *(t + [None, None])[:4]) for k, t in enumerate(trades, 1) if t[0]]
    got = moments.rsi_backtest(frame).collect()
    assert len(want) > 4 and sorted(tuple(t)[:6] for t in got) == sorted(want)
    assert all(math.isclose(t.ret, float(t.sell_price / t.buy_price) - 1, abs_tol=1e-12) for t in got if t.sell_ts)
