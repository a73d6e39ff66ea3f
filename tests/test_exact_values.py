"""Values at the edge of the typing rules; all of them are made up."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from barflow.functions.numbers import parse_price, parse_volume
from barflow.operators.bars import latest_bars
from barflow.operators.messages import decode_dynamic, decode_messages, parse_array_text, quote_numbers
from barflow.operators.reports import bar_gaps, daily_drawdown
from barflow.operators.responses import flatten_series
from barflow.queries import strip_quotes
from tests.helpers import records


def test_numbers_keep_their_json_text(spark):
    value = ('{"symbol":"A\\"1,2","timeseries":["2025-03-03 10:05:00"],"open":[1.50],"high":[ 12345678901234.1234567 ],'
             '"low":[0.0005],"close":[-1e3],"volume":[5,null,true]}')
    row = decode_messages(records(spark, [value])).first()
    assert (row.open, row.high, row.low, row.close, row.volume) == (["1.50"], ["12345678901234.1234567"], ["0.0005"], ["-1e3"], ["5", None, "true"])
    assert row.symbol == 'A"1,2' and row.timeseries == ["2025-03-03 10:05:00"]
    long = "[" + ",".join(['"a, 1"', "1.50"] * 60_000) + "]"
    got = spark.createDataFrame([(long,), ("[1.2.3]",), ("[01]",)], "t string").select(parse_array_text(F.col("t")).alias("a"), quote_numbers(F.col("t"))).collect()
    assert got[0].a == ["a, 1", "1.50"] * 60_000 and got[1].a is None


def test_text_that_ends_in_a_line_break_is_no_number(spark):
    df = spark.createDataFrame([("1.5\n",), ("5\n",)], "t string").select(parse_price(F.col("t")), parse_volume(F.col("t")))
    assert [tuple(r) for r in df.collect()] == [(None, None)] * 2


def test_versions_have_no_upper_limits(spark):
    schema = "symbol string, ts timestamp_ntz, open int, high int, low int, close int, volume int, msg_time timestamp, partition int, offset long, pos int"
    at = datetime(2025, 3, 3)
    rows = [("A", at, 1, 1, 1, 1, 1, at, 200_000, 10**13, 150_001), ("A", at, 2, 2, 2, 2, 2, at, 200_000, 10**13, 150_000)]
    assert [r.close for r in latest_bars(spark.createDataFrame(rows, schema)).collect()] == [2]


def test_off_grid_gaps_and_zero_prices(spark):
    bars = [("A", datetime(2025, 3, 3, 10, m), Decimal(c)) for m, c in ((0, 0), (7, 0), (19, 0), (34, 5), (39, 4))]
    table = spark.createDataFrame(bars, "symbol string, ts timestamp_ntz, close decimal(18,4)")
    assert [r.missing for r in bar_gaps(table).orderBy("gap_start").collect()] == [0, 1, 2]
    assert daily_drawdown(table).first().drawdown == 0.2


def test_numbers_beyond_a_double_keep_their_text(spark):
    row = decode_dynamic(records(spark, ['{"a": 1e400, "b": [-2.5E999, 1.5], "c": "1e400"}'])).first()
    assert row.doc == '{"a":1e400,"b":[-2.5E999,1.5],"c":"1e400"}'


def test_repeated_symbol_counts_last(spark):
    body = ('{"Meta Data": {"2. Symbol": "OLD", "2. Symbol": "new"}, "Time Series (Daily)": {"2025-03-03": {"1. open": "1", '
            '"2. high": "1", "3. low": "1", "4. close": "1", "5. volume": "1"}}}')
    docs = spark.createDataFrame([("r", 200, "daily", body)], "response_id string, status int, series string, body string")
    assert [r.symbol for r in flatten_series(docs).collect()] == ["NEW"]


def test_elements_carry_the_position_of_their_stored_row(spark, scratch):
    for name, first in (("b", 100), ("a", 0)):  # the file later by name is written first and is larger
        texts = [(f"[{first + i}]" + " " * first,) for i in range(100 + first)]
        spark.createDataFrame(texts, "close string").coalesce(1).write.parquet(f"{scratch}/topic_snapshot.parquet/f={name}")
    got = strip_quotes(spark, scratch).collect()
    assert len(got) == 300 and all(r.element.strip(" []") == str(r.row_pos) for r in got)
