"""Volume summaries, volatility periods and publishing bursts, on rows made up for the tests."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from barflow.operators import regimes, sketches
from barflow.streaming import bursts
from tests.helpers import BAR_SCHEMA, message, records

START = datetime(2025, 3, 3, 9, 30)


def bar(symbol, time, close=None, volume=None):
    close = None if close is None else Decimal(str(close))
    return symbol, time, close, close, close, close, volume


def test_volumes_of_any_range_come_from_summaries(spark):
    rng = random.Random(1)
    rows = [bar(s, START + timedelta(days=d, minutes=5 * i), volume=int(rng.lognormvariate(5 + d % 4, 1)) if rng.random() > 0.1 else None)
            for s in "AB" for d in range(12) if (s, d) != ("B", 4) for i in range(rng.randrange(1, 150))]
    stored = sketches.volume_summaries(spark.createDataFrame(rows, BAR_SCHEMA)).persist()
    volumes = {}
    for symbol, time, *_, volume in rows:
        if volume is not None:
            volumes.setdefault((symbol, time.date()), []).append(volume)

    def right(value, q, own):
        own = np.array(own)
        return value in own and (own < value).sum() <= (q + 0.02) * len(own) and (own <= value).sum() >= (q - 0.02) * len(own)

    found = sketches.trailing_volumes(stored, 5).collect()
    assert {(r.symbol, r.day) for r in found} == set(volumes)
    for r in found:
        days = sorted(d for s, d in volumes if s == r.symbol and d <= r.day)[-5:]
        own = [v for d in days for v in volumes[r.symbol, d]]
        assert r.bars == len(own) and right(r.p50, 0.5, own) and right(r.p95, 0.95, own)
    first, last = date(2025, 3, 5), date(2025, 3, 9)
    for r in sketches.volumes_between(stored, first, last, [0.5, 0.9]).collect():
        own = [v for (s, d), part in volumes.items() if s == r.symbol and first <= d <= last for v in part]
        assert r.bars == len(own) and right(r.volumes[0], 0.5, own) and right(r.volumes[1], 0.9, own)


@pytest.mark.parametrize("seed", range(6))
def test_cuts_are_the_cheapest_of_all(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 0.3, 9) + np.repeat(rng.normal(0, 2, 3), 3) if seed else np.zeros(9)
    price = 3 * math.log(9) * np.mean(np.diff(x) ** 2) / 2

    def total(cuts):
        return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + price for a, b in zip(cuts, [*cuts[1:], 9]))

    every = [[0, *c] for n in range(9) for c in combinations(range(1, 9), n)]
    found = regimes.cut_levels(x)
    assert total(found) <= min(map(total, every)) + 1e-9
    assert seed or found == [0]  # ties: the fewest runs
    assert regimes.cut_levels(x[:1]) == [0]


def test_volatility_periods(spark):
    rng = random.Random(8)
    rows, moves = [], {}
    for d in range(20):
        close, last = 100.0, None
        for i in range(40):
            close = round(close * math.exp(rng.gauss(0, 0.001 if d < 11 else 0.02)), 4)
            if rng.random() < 0.2:
                last = None
                continue
            if last:
                moves.setdefault(d, []).append(math.log(close / last))
            last = close
            rows.append(bar("A", START + timedelta(days=d, minutes=5 * i), close))
            if i == 7:  # a bar between two others is no step of five minutes
                rows.append(bar("A", START + timedelta(days=d, minutes=5 * i + 2), 500))
    rows += [bar("FLAT", START + timedelta(minutes=5 * i), 7) for i in range(5)] + [bar("ONE", START, 1), bar("ONE", START + timedelta(minutes=5), 2)]
    daily = regimes.five_minute_volatility(spark.createDataFrame(rows, BAR_SCHEMA)).persist()
    expected = {START.date() + timedelta(days=d): math.sqrt(np.mean(np.square(m))) for d, m in moves.items()}
    assert {r.day: pytest.approx(r.volatility) for r in daily.filter("symbol = 'A'").collect()} == expected
    found = sorted(regimes.volatility_regimes(daily).collect())
    assert [(r.symbol, r.first_day, r.last_day, r.days) for r in found] == [
        ("A", date(2025, 3, 3), date(2025, 3, 13), 11), ("A", date(2025, 3, 14), date(2025, 3, 22), 9), ("ONE", date(2025, 3, 3), date(2025, 3, 3), 1)]
    assert found[0].volatility == pytest.approx(math.exp(np.mean([math.log(v) for d, v in expected.items() if d <= date(2025, 3, 13)])))


def test_bursts_do_not_depend_on_arrival(spark, scratch):
    rng = random.Random(3)
    sent = [(rng.choice("AB"), START + timedelta(minutes=rng.choice([0, 200, 400]), seconds=rng.randrange(0, 6000, 60)), rng.randrange(3)) for _ in range(70)]
    sent += [("C", START, 1), ("C", START + timedelta(minutes=10), 1)]  # exactly the gap: no burst
    frames = [(n, records(spark, [message(s, [], [], more=kind)], start_offset=n, start_time=t).first()) for n, (s, t, kind) in enumerate(sent)]
    rng.shuffle(frames)
    for part in range(2):
        rows = [r for _, r in frames[part::2]] + [frames[0][1]]  # one record is read twice
        frame = spark.createDataFrame(rows, records(spark, []).schema)
        frame.coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        bursts.follow_messages(spark.readStream.schema(frame.schema).parquet(f"{scratch}/topic"), f"{scratch}/sent", f"{scratch}/checkpoint")
    expected = []
    for symbol in "ABC":
        own, burst = sorted((t, kind) for s, t, kind in sent if s == symbol), []
        for t, kind in [*own, (datetime.max, 0)]:
            if burst and t - burst[-1][0] >= timedelta(minutes=10):
                if len(burst) > 1:
                    expected.append((symbol, burst[0][0], burst[-1][0], len(burst), len(burst) - len({k for _, k in burst})))
                burst = []
            burst.append((t, kind))
    assert len(expected) > 4
    assert sorted(map(tuple, bursts.publishing_bursts(bursts.read_sent(spark, f"{scratch}/sent")).collect())) == sorted(expected)
