"""The bar history and the days with similar paths, on bars made up for the tests."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.operators import history, precedents
from barflow.operators.bars import BAR_COLUMNS, BARS_SCHEMA_DDL, latest_bars
from tests.helpers import BAR_SCHEMA

START = datetime(2025, 3, 3, 9, 30)


@pytest.fixture(scope="module")
def versions(spark):
    """Few bars, values and message times, so that ties, repeats and returns to old values abound."""
    rng = random.Random(5)
    rows = []
    for n in range(600):
        value = rng.choice([None, Decimal("1.0000"), Decimal("2.5000")])
        rows.append((rng.choice("AB"), START + timedelta(minutes=5 * rng.randrange(6)), value, value, value, value, rng.choice([None, 7]),
                     START + timedelta(hours=rng.randrange(12)), rng.randrange(2), rng.randrange(40), rng.randrange(3)))
    # A position in a record holds one bar.
    rows = list({(r[8], r[9], r[10]): r for r in rows}.values())
    return spark.createDataFrame(rows + rows[:50], BARS_SCHEMA_DDL)


def test_history_gives_the_bars_of_any_moment(spark, versions, scratch):
    written = history.write_history(history.bar_validity(versions), f"{scratch}/history")
    for hours in (-1, 0, 3, 3.5, 7, 11, 50):
        moment = START + timedelta(hours=hours)
        expected = latest_bars(versions.filter(F.col("msg_time") <= F.lit(moment))).select(*BAR_COLUMNS)
        assert sorted(map(str, history.bars_at(written, moment).collect())) == sorted(map(str, expected.collect()))


def test_history_has_only_changes(versions):
    rows = history.bar_validity(versions).collect()
    by_bar = {}
    for r in sorted(rows, key=lambda r: r.known_from):
        by_bar.setdefault((r.symbol, r.ts), []).append(r)
    assert len(rows) > 2 * len(by_bar)
    for changes in by_bar.values():
        for a, b in zip(changes, changes[1:]):
            assert a.known_to == b.known_from and a[2:7] != b[2:7]
        assert changes[-1].known_to is None


@pytest.fixture(scope="module")
def days(spark):
    rng = np.random.default_rng(2)
    rows = []
    for symbol in "ABCDE":
        for day in range(12):
            closes = np.exp(np.cumsum(rng.normal(0, 0.002 * (1 + day % 3), 90))) * 50
            for i in range(90):
                if rng.random() < 0.15 or (symbol == "E" and day == 3 and i > 40):
                    continue
                close = Decimal(str(round(closes[i], 4))) if rng.random() > 0.02 else Decimal(0)
                if symbol == "D" and day < 8:
                    close = Decimal(40)  # flat days have distance 0 from each other
                time = START + timedelta(days=day, minutes=5 * i - 30, seconds=int(rng.integers(0, 2)))
                rows.append((symbol, time, close, close, close, close, 10))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def restated_paths(bars, min_bars):
    by_day = {}
    for r in bars:
        second = (r.ts - r.ts.replace(hour=0, minute=0, second=0)).total_seconds()
        if r.close > 0 and 34_200 <= second <= 57_300:
            by_day.setdefault((r.symbol, r.ts.date()), []).append((second, float(r.close)))
    paths = {}
    for key, closes in by_day.items():
        if len(closes) >= min_bars:
            closes.sort()
            steps = [([c for s, c in closes if s <= 34_200 + 300 * i] or [closes[0][1]])[-1] for i in range(78)]
            paths[key] = np.array(steps) / steps[0]
    return paths


@pytest.mark.parametrize("k, block_paths", [(5, 2048), (3, 4), (1, 1)])
def test_similar_days_are_the_nearest(days, k, block_paths):
    paths = restated_paths(days.collect(), 60)
    assert 40 < len(paths) < 60
    found = {}
    for r in precedents.similar_days(precedents.price_paths(days, 60), k, block_paths).collect():
        found.setdefault((r.symbol, r.day), []).append(r)
    for key, path in paths.items():
        expected = sorted(np.sqrt(((path - p) ** 2).mean()) for other, p in paths.items() if other[1] < key[1])[:k]
        rows = sorted(found.pop(key, []), key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(expected) + 1))
        np.testing.assert_allclose([r.distance for r in rows], expected, atol=1e-12)
        assert len({(r.similar_symbol, r.similar_day) for r in rows}) == len(rows)
        for r in rows:
            assert r.similar_day < r.day
            np.testing.assert_allclose(np.sqrt(((path - paths[r.similar_symbol, r.similar_day]) ** 2).mean()), r.distance, atol=1e-12)
    assert not found


def test_no_paths_give_no_rows(days):
    assert precedents.similar_days(precedents.price_paths(days.limit(0))).count() == 0


def test_only_paths_that_may_have_nearer_ones_are_passed_on(spark, capsys):
    bars = spark.range(0, 78 * 40).selectExpr(
        "'A' AS symbol", "timestamp_ntz'2025-03-03 09:30:00' + make_dt_interval(int(id div 78), 0, int(id % 78) * 5) AS ts",
        "cast(100 + (id * id) % 17 AS decimal(18,4)) AS close")
    found = precedents.similar_days(precedents.price_paths(bars), k=3, block_paths=8)
    assert found.count() == 1 + 2 + 3 * 37
    found.explain()
    assert capsys.readouterr().out.count("Join") == 1  # a second one would pass on whole blocks
