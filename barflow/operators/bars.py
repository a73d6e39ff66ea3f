"""Typed bars and the aggregations over them.

``type_bars`` applies the typing rules to exploded bar text; ``latest_bars`` keeps one
version of each (symbol, ts); the rest aggregate bars into coarser bars.  Aggregations
use ``min_by``/``max_by``/``max(struct)`` so that Spark combines map-side before any
shuffle, whatever the skew of the symbols.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions.numbers import invalid_when_present, parse_price, parse_volume
from barflow.functions.text import clean_symbol
from barflow.functions.time import bucket_start, parse_bar_time, parse_day
from barflow.operators import messages as M
from barflow.schemas import ARRAY_FIELDS, PRICE, PRICE_FIELDS

VALUE_FIELDS = PRICE_FIELDS + ("volume",)
BARS_SCHEMA_DDL = ("symbol string, ts timestamp_ntz, open decimal(18,4), high decimal(18,4), "
                   "low decimal(18,4), close decimal(18,4), volume bigint, msg_time timestamp, "
                   "partition int, offset bigint, pos int")
BAR_COLUMNS = ("symbol", "ts") + VALUE_FIELDS
# Order of bar versions: a later message wins; within one message the lowest position.
VERSION_ORDER = ("msg_time", "partition", "offset")


def type_bars(bars: DataFrame, time_parser=parse_bar_time, time_col: str = "ts",
              strict: bool = False) -> DataFrame:
    """Type the text fields of each bar and add ``reason`` ('bad_value' or NULL).

    A bar is rejected when its time is NULL or invalid, or when any present price or
    volume text is invalid; absent values stay NULL.  Rejected bars keep NULL typed
    columns.  The text columns are replaced by typed ones.  With ``strict`` a bad bar
    fails the job instead.
    """
    ts = time_parser(F.col("timeseries"))
    typed = {f: parse_price(F.col(f)) for f in PRICE_FIELDS}
    typed["volume"] = parse_volume(F.col("volume"))
    bad = ts.isNull()
    for f in VALUE_FIELDS:
        bad = bad | invalid_when_present(F.col(f), typed[f])
    flag = F.raise_error(F.lit("bar with an invalid time or value")).cast("string") if strict else F.lit("bad_value")
    staged = bars.withColumn("reason", F.when(bad, flag))
    ok = F.col("reason").isNull()
    out = staged.withColumn(time_col, F.when(ok, ts))
    for f in VALUE_FIELDS:
        out = out.withColumn(f, F.when(ok, typed[f]))
    return out.drop("timeseries") if time_col != "timeseries" else out


def bad_bar(bar) -> Column:
    """True when a bar record (fields timeseries, open, high, low, close, volume as text)
    breaks the typing rules; usable on a column or an array element."""
    bad = parse_bar_time(bar["timeseries"]).isNull()
    for f in PRICE_FIELDS:
        bad = bad | invalid_when_present(bar[f], parse_price(bar[f]))
    return bad | invalid_when_present(bar["volume"], parse_volume(bar["volume"]))


def accepted_bars(messages: DataFrame, keep: tuple[str, ...] = ("msg_time", "partition", "offset"),
                  strict: bool = False) -> DataFrame:
    """Typed bars of accepted messages, every version kept, bad bars dropped.

    Each message's arrays are zipped, typed and filtered inside the row, then exploded,
    so every element is typed exactly once and no filter over the typing rules can be
    pushed below the unpacking.  Rejected messages carry NULL arrays and give no bars.
    With ``strict`` a bad bar fails the job instead of being dropped.
    """
    zipped = F.arrays_zip(*[F.coalesce(F.col(f), F.array().cast("array<string>")).alias(f)
                            for f in ARRAY_FIELDS])

    def typed(b, i):
        return F.struct(
            i.alias("pos"),
            parse_bar_time(b["timeseries"]).alias("ts"),
            *[parse_price(b[f]).alias(f) for f in PRICE_FIELDS],
            parse_volume(b["volume"]).alias("volume"),
            *[b[f].isNotNull().alias(f"has_{f}") for f in VALUE_FIELDS])

    def good(t):
        ok = t["ts"].isNotNull()
        for f in VALUE_FIELDS:
            ok = ok & (~t[f"has_{f}"] | t[f].isNotNull())
        if strict:
            return F.when(ok, F.lit(True)).otherwise(
                F.raise_error(F.lit("bar with an invalid time or value")).cast("boolean"))
        return ok

    bars = F.filter(F.transform(zipped, typed), good)
    exploded = messages.select("symbol", *keep, F.explode(bars).alias("_t"))
    return exploded.select("symbol", F.col("_t.ts").alias("ts"),
                           *[F.col(f"_t.{f}").alias(f) for f in VALUE_FIELDS],
                           *keep, F.col("_t.pos").cast("int").alias("pos"))


def latest_version(bars: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   values: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of the row with the greatest ``order``.

    ``max(struct(order..., values...))`` is a plain aggregate, so Spark reduces each
    input partition to one row per key before shuffling.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(v) for v in values])
    agg = bars.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return agg.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def latest_bars(bars: DataFrame, values: Sequence[str] = VALUE_FIELDS) -> DataFrame:
    """One bar per (symbol, ts) from the latest message (record time, partition,
    offset), the lowest position within it.  Repeated records change nothing.  Only the
    columns named in ``values`` are shuffled."""
    order = [F.col("msg_time"), F.col("partition"), F.col("offset"), -F.col("pos")]
    return latest_version(bars, ["symbol", "ts"], order, values)


def ohlcv_aggregate(df: DataFrame, keys: Sequence[Column | str], order: Column,
                    count_name: str = "bars") -> DataFrame:
    """Coarser bars: open of the first row, close of the last, max high, min low,
    summed volume (NULL when all NULL) and the number of rows."""
    return df.groupBy(*keys).agg(
        F.min_by("open", order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order).alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias(count_name))


def resample(bars: DataFrame, interval: str = "1 hour", name: str = "hour") -> DataFrame:
    """Bars resampled to epoch-aligned buckets of ``interval`` (wall-clock bar time),
    keyed by the bucket start."""
    keyed = bars.withColumn(name, bucket_start(F.col("ts"), interval))
    return ohlcv_aggregate(keyed, ["symbol", name], F.col("ts"))


def daily_from_intraday(bars: DataFrame) -> DataFrame:
    """Daily bars per symbol and wall-clock date, extended hours included."""
    keyed = bars.withColumn("day", F.to_date(F.col("ts")))
    return ohlcv_aggregate(keyed, ["symbol", "day"], F.col("ts"))


def ticks_from_events(events: DataFrame) -> DataFrame:
    """Tick rows from the shared events table: the event type stands for the symbol,
    the value for the price and the JSON field ``k`` of ``props`` for the quantity."""
    qty = F.get_json_object(F.col("props"), "$.k").try_cast("bigint")
    return (events.filter(F.col("event_type").isNotNull() & F.col("ts").isNotNull()
                          & F.col("value").isNotNull())
            .select(F.col("event_type").alias("symbol"), F.col("ts").alias("tick_ts"),
                    "event_id", F.col("value").cast(PRICE).alias("price"), qty.alias("qty")))


def bars_from_ticks(ticks: DataFrame, interval: str = "5 minutes") -> DataFrame:
    """OHLCV bars of ``interval`` per symbol, buckets aligned to the epoch."""
    order = F.struct("tick_ts", "event_id")
    keyed = ticks.withColumn("ts", bucket_start(F.col("tick_ts"), interval))
    return keyed.groupBy("symbol", "ts").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("qty").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("ticks"))


# ---------------------------------------------------------------------------
# Bars read back from stored documents

def archive_bars(archive: DataFrame) -> DataFrame:
    """Typed bars of every archived message, each tagged with its blob."""
    msgs = M.decode_messages(archive, value_col="data")  # rejected rows carry NULL arrays
    return accepted_bars(msgs, keep=("blob_url", "last_modified"))


def archive_to_bars(archive: DataFrame) -> DataFrame:
    """One bar per (symbol, ts) over all archived messages, the latest blob winning."""
    bars = archive_bars(archive)
    order = [F.col("last_modified"), F.col("blob_url"), -F.col("pos")]
    return latest_version(bars, ["symbol", "ts"], order, VALUE_FIELDS)


def snapshot_bars(snapshot: DataFrame) -> DataFrame:
    """Typed bars unpacked from the all-text snapshot; repeats stay repeats."""
    parsed = M.parse_snapshot(snapshot).filter(F.col("symbol").isNotNull())
    parsed = parsed.withColumn("symbol", clean_symbol(F.col("symbol")))
    return accepted_bars(parsed, keep=()).select(*BAR_COLUMNS)


def daily_document_bars(dumps: DataFrame) -> DataFrame:
    """Typed daily bars of every landed daily document, tagged with their file."""
    from barflow.operators.responses import document_entries

    entries = document_entries(dumps, F.col("content"), F.lit("daily"),
                               keep=("file_path", "modified_at"))
    typed = type_bars(entries, time_parser=parse_day, time_col="day")
    return typed.filter(F.col("reason").isNull()).drop("reason")


def daily_dumps_to_bars(dumps: DataFrame) -> DataFrame:
    """One daily bar per (symbol, day), values from the latest file."""
    bars = daily_document_bars(dumps)
    order = [F.col("modified_at"), F.col("file_path")]
    return latest_version(bars, ["symbol", "day"], order, VALUE_FIELDS)


# ---------------------------------------------------------------------------
# SQL restatements (DuckDB dialect, tables as views by name) used to check the above.

def ticks_to_bars_sql(interval: str = "5 MINUTE") -> str:
    return f"""
WITH ticks AS (
  SELECT event_type AS symbol, ts AS tick_ts, event_id,
         CAST(value AS DECIMAL(18,4)) AS price,
         TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) AS qty
  FROM events
  WHERE event_type IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL)
SELECT symbol, time_bucket(INTERVAL {interval}, tick_ts) AS ts,
       arg_min(price, (tick_ts, event_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (tick_ts, event_id)) AS close, CAST(sum(qty) AS BIGINT) AS volume,
       count(*) AS ticks
FROM ticks GROUP BY 1, 2
"""


BARS_FROM_TICKS_SQL = ticks_to_bars_sql()

_PRICE_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

DAILY_DUMPS_TO_BARS_SQL = rf"""
WITH docs AS (
  SELECT file_path, modified_at, content,
         upper(trim(json_extract_string(content, '$."Meta Data"."2. Symbol"'))) AS symbol
  FROM daily_dumps WHERE json_valid(content)),
entries AS (
  SELECT *, unnest(json_keys(content, '$."Time Series (Daily)"')) AS k FROM docs),
fields AS (
  SELECT symbol, file_path, modified_at, k,
         json_extract_string(content, '$."Time Series (Daily)"."' || k || '"."1. open"') AS o,
         json_extract_string(content, '$."Time Series (Daily)"."' || k || '"."2. high"') AS h,
         json_extract_string(content, '$."Time Series (Daily)"."' || k || '"."3. low"') AS l,
         json_extract_string(content, '$."Time Series (Daily)"."' || k || '"."4. close"') AS c,
         json_extract_string(content, '$."Time Series (Daily)"."' || k || '"."5. volume"') AS v
  FROM entries),
typed AS (
  SELECT symbol, file_path, modified_at,
         CASE WHEN regexp_matches(k, '^\d{{4}}-\d{{2}}-\d{{2}}$') THEN TRY_CAST(k AS DATE) END AS day,
         o, h, l, c, v,
         CASE WHEN regexp_matches(o, '{_PRICE_RE}') THEN TRY_CAST(o AS DECIMAL(18,4)) END AS open,
         CASE WHEN regexp_matches(h, '{_PRICE_RE}') THEN TRY_CAST(h AS DECIMAL(18,4)) END AS high,
         CASE WHEN regexp_matches(l, '{_PRICE_RE}') THEN TRY_CAST(l AS DECIMAL(18,4)) END AS low,
         CASE WHEN regexp_matches(c, '{_PRICE_RE}') THEN TRY_CAST(c AS DECIMAL(18,4)) END AS close,
         CASE WHEN regexp_matches(v, '^-?\d+$') THEN TRY_CAST(v AS BIGINT) END AS volume
  FROM fields),
good AS (
  SELECT * FROM typed
  WHERE day IS NOT NULL
    AND (o IS NULL OR open IS NOT NULL) AND (h IS NULL OR high IS NOT NULL)
    AND (l IS NULL OR low IS NOT NULL) AND (c IS NULL OR close IS NOT NULL)
    AND (v IS NULL OR volume IS NOT NULL)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, day ORDER BY modified_at DESC, file_path DESC) AS rk
  FROM good)
SELECT symbol, day, open, high, low, close, volume FROM ranked WHERE rk = 1
"""


def daily_vwap(bars: DataFrame) -> DataFrame:
    """Volume-weighted average of each bar's typical price (high + low + close) / 3 per
    symbol and wall-clock day, over bars with all four values present.  The weighted sum
    of high + low + close is kept exact in decimal and divided once by three times the
    volume, so no per-bar rounding of the typical price enters the average."""
    hlc = F.col("high") + F.col("low") + F.col("close")
    ok = bars.filter(F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull()
                     & F.col("volume").isNotNull())
    agg = ok.groupBy("symbol", F.to_date("ts").alias("day")).agg(
        F.sum(hlc * F.col("volume")).alias("_pv"), F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"))
    vwap = F.col("_pv").cast("double") / (F.col("volume").cast("double") * 3)
    return agg.select("symbol", "day", F.when(F.col("volume") > 0, vwap).alias("vwap"),
                      F.col("volume").cast("bigint"), "bars")


# Regular trading session of the bar times (exchange wall clock): bars starting from
# 09:30 up to 15:55 are regular, earlier ones pre-market, 16:00 and later after-hours.
REGULAR_OPEN_MINUTE = 9 * 60 + 30
REGULAR_CLOSE_MINUTE = 16 * 60
SESSIONS = ("pre", "regular", "after")


def session_of(ts: Column) -> Column:
    """'pre', 'regular' or 'after' for a bar's start time; NULL for a NULL time."""
    minute = F.hour(ts) * 60 + F.minute(ts)
    return (F.when(minute < REGULAR_OPEN_MINUTE, "pre")
            .when(minute < REGULAR_CLOSE_MINUTE, "regular")
            .when(ts.isNotNull(), "after"))


def session_volume(bars: DataFrame) -> DataFrame:
    """Bars and traded volume per symbol, day and trading session (pre-market, regular,
    after-hours), to show how much of a symbol's volume trades outside regular hours.
    volume sums the non-NULL volumes and is NULL when a session has none; share is the
    session's part of the day's known volume.  One aggregation keyed by (symbol, day)
    with per-session counts and sums (combined map-side) gives the day total without a
    second shuffle; the sessions are then unfolded into rows, empty ones left out."""
    session = session_of(F.col("ts"))
    sums = []
    for name in SESSIONS:
        sums += [F.count_if(session == name).alias(f"{name}_bars"),
                 F.sum(F.when(session == name, F.col("volume"))).alias(f"{name}_volume")]
    days = bars.filter(F.col("ts").isNotNull()).groupBy("symbol", F.to_date("ts").alias("day")).agg(
        *sums, F.sum("volume").alias("_total"))
    total = F.col("_total")
    rows = F.array(*[F.struct(F.lit(name).alias("session"), F.col(f"{name}_bars").alias("bars"),
                              F.col(f"{name}_volume").cast("bigint").alias("volume"),
                              F.when(total > 0, F.col(f"{name}_volume").cast("double") / total).alias("share"))
                     for name in SESSIONS])
    unfolded = days.select("symbol", "day", F.inline(rows))
    return unfolded.filter(F.col("bars") > 0)


def _typed_sql(col: str, kind: str) -> str:
    text = f"trim({col}, '\"')"
    if kind == "price":
        return f"CASE WHEN regexp_matches({text}, '{_PRICE_RE}') THEN TRY_CAST({text} AS DECIMAL(18,4)) END"
    return f"CASE WHEN regexp_matches({text}, '^-?\\d+$') THEN TRY_CAST({text} AS BIGINT) END"


def _snapshot_bars_sql() -> str:
    from barflow.operators.messages import PARSE_ARRAY_TEXT_SQL

    kinds = {"open": "price", "high": "price", "low": "price", "close": "price", "volume": "volume"}
    typed = ",\n         ".join(f"{_typed_sql(c, k)} AS {c}_v" for c, k in kinds.items())
    present_ok = " AND ".join(f"({c} IS NULL OR {c}_v IS NOT NULL)" for c in kinds)
    return f"""
WITH parsed AS (SELECT * FROM ({PARSE_ARRAY_TEXT_SQL}) WHERE symbol IS NOT NULL),
unpacked AS (
  SELECT upper(trim(symbol)) AS symbol,
         unnest(coalesce(timeseries, [])) AS timeseries, unnest(coalesce(open, [])) AS open,
         unnest(coalesce(high, [])) AS high, unnest(coalesce(low, [])) AS low,
         unnest(coalesce(close, [])) AS close, unnest(coalesce(volume, [])) AS volume
  FROM parsed),
typed AS (
  SELECT symbol, open, high, low, close, volume,
         CASE WHEN regexp_matches(trim(timeseries, '"'), '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')
              THEN TRY_CAST(trim(timeseries, '"') AS TIMESTAMP) END AS ts,
         {typed}
  FROM unpacked)
SELECT symbol, ts, open_v AS open, high_v AS high, low_v AS low, close_v AS close, volume_v AS volume
FROM typed WHERE ts IS NOT NULL AND {present_ok}
"""


SNAPSHOT_TO_BARS_SQL = _snapshot_bars_sql()
