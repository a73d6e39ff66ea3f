"""The index board after several batches, late levels and a restart, against a plain loop
over made-up levels."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from barflow.schemas import INDEX_LEVELS
from barflow.streaming import index_board


def _by_hand(rows):
    kept = {}
    for i, code, quoted, level, received in rows:
        try:
            value = Decimal(level)
        except Exception:
            continue
        if value > 0:
            kept[code.strip().upper(), quoted] = max(kept.get((code.strip().upper(), quoted), (datetime.min, 0, 0)), (received, i, value))
    days = {}
    for (code, quoted), (_, _, value) in sorted(kept.items()):
        days.setdefault((code, (quoted - timedelta(hours=4)).date()), []).append((quoted, value))
    out, last = {}, {}
    for (code, day), quotes in sorted(days.items()):
        previous = last.get(code)
        alert = next((q for q, v in quotes if previous and abs(v - previous) >= previous * Decimal("0.01")), None)
        last[code] = quotes[-1][1]
        out[code, day] = (*quotes[-1], previous, alert)
    return out


def test_board_follows_late_levels_and_restarts(spark, scratch):
    r = random.Random(2)
    rows = []
    for i in range(300):
        quoted = datetime(2025, 4, 1) + timedelta(minutes=10 * r.randint(0, 6 * 144))
        level = r.choice([f"{100 + r.random() * 3:.4f}"] * 9 + [None, "", "n/a", "0"])
        rows.append((i, r.choice(["^AB", "^ab ", "^CD"]), quoted, level, quoted + timedelta(hours=r.choice([0, 0, 50]))))
    r.shuffle(rows)
    source, root = f"{scratch}/levels", f"{scratch}/board"
    for n in range(3):  # each restart goes on from the checkpoint
        spark.createDataFrame(rows[100 * n:100 * n + 100], INDEX_LEVELS).repartition(2).write.mode("append").parquet(source)
        stream = spark.readStream.schema(INDEX_LEVELS).option("maxFilesPerTrigger", 1).parquet(source)
        index_board.follow_indices(stream, root, f"{scratch}/checkpoint")
        got = {(b.index_code, b.day): (b.last_at, b.level, b.previous, b.alert_at) for b in index_board.read_board(spark, root).collect()}
        assert got == _by_hand(rows[:100 * n + 100])
