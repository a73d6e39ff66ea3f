"""Monitoring reports and checks: response and message quality, freshness, coverage,
consumer lag, missing bars, revised bars, duplicate archives, approximate statistics,
daily reconciliation, returns and top movers, daily gaps, and intraday drawdown and
realised volatility.

All are aggregations or joins on keys; joins put the smaller, key-bounded side (the
listing universe, per-partition commit points) against the larger one and leave the
broadcast decision to adaptive execution, which measures the side at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions.text import clean_symbol, collapse_spaces
from barflow.operators.messages import decode_messages
from barflow.operators.responses import classify_responses
from barflow.operators.sequence import block_window, core_rows
from barflow.schemas import PRICE

BAR_SLOT_MINUTES = 5


def response_quality(responses: DataFrame) -> DataFrame:
    """Responses per requested symbol, series and outcome (a reason or 'accepted')."""
    c = classify_responses(responses)
    return (c.groupBy(clean_symbol(F.col("symbol")).alias("symbol"), "series",
                      F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("responses"),
                 F.sum("bar_count").cast("bigint").alias("bars"),
                 F.max("captured_at").alias("last_captured")))


def message_quality(records: DataFrame) -> DataFrame:
    """Records per topic partition and outcome, with the bad and good bars of accepted
    records.  ``records`` must hold distinct records.  Bars are judged inside each
    record's own arrays, so the records are decoded and aggregated in one pass."""
    from barflow.operators.bars import bad_bar
    from barflow.schemas import ARRAY_FIELDS

    decoded = decode_messages(records)
    zipped = F.arrays_zip(*[F.coalesce(F.col(f), F.array().cast("array<string>")).alias(f)
                            for f in ARRAY_FIELDS])
    bad = F.size(F.filter(zipped, bad_bar))
    counted = decoded.select("partition", F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome"),
                             bad.alias("_bad"), (F.size(zipped) - bad).alias("_good"))
    return (counted.groupBy("partition", "outcome")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("_bad").cast("bigint").alias("bad_bars"),
                 F.sum("_good").cast("bigint").alias("good_bars")))


def capture_freshness(listings: DataFrame, responses: DataFrame, bars: DataFrame) -> DataFrame:
    """Per tracked listing: latest accepted capture, latest bar, failed responses.  ``bars`` may
    hold every version of a bar, since all have its time."""
    c = classify_responses(responses).withColumn("symbol", clean_symbol(F.col("symbol")))
    caps = c.groupBy("symbol").agg(
        F.max(F.when(F.col("reason").isNull(), F.col("captured_at"))).alias("last_capture"),
        F.count_if(F.col("reason").isNotNull()).alias("failures"))
    last_bar = bars.groupBy(F.col("symbol").alias("bar_symbol")).agg(F.max("ts").alias("last_bar"))
    tracked = listings.filter(F.col("tracked")).select(clean_symbol(F.col("symbol")).alias("symbol"))
    # A plain equality would first filter the bars by "symbol is not null", down at the scan of
    # their messages, which decodes every message again.  So NULL symbols are left out at the end.
    same_symbol = F.col("symbol").eqNullSafe(F.col("bar_symbol"))
    return (tracked.join(caps, "symbol", "left").join(last_bar, same_symbol, "left")
            .select("symbol", "last_capture", F.when(F.col("symbol").isNotNull(), F.col("last_bar")).alias("last_bar"),
                    F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))


def symbol_coverage(listings: DataFrame, intraday: DataFrame, daily: DataFrame,
                    archived: DataFrame) -> DataFrame:
    """Which symbols have intraday bars, daily bars and archived bars, and which appear
    without a listing.  Each input is reduced to one count per symbol, and the four
    small tables are combined with full outer joins, so every input is read once."""
    lst = listings.groupBy(clean_symbol(F.col("symbol")).alias("symbol")).agg(
        F.lit(True).alias("listed"), F.max(F.coalesce(F.col("tracked"), F.lit(False))).alias("tracked"))

    def counts(df, name):
        return df.groupBy(clean_symbol(F.col("symbol")).alias("symbol")).agg(F.count(F.lit(1)).alias(name))

    out = (lst.join(counts(intraday, "intraday_bars"), "symbol", "full")
           .join(counts(daily, "daily_bars"), "symbol", "full")
           .join(counts(archived, "archived_bars"), "symbol", "full")
           .filter(F.col("symbol").isNotNull()))
    return out.select("symbol",
                      F.coalesce("listed", F.lit(False)).alias("listed"),
                      F.coalesce("tracked", F.lit(False)).alias("tracked"),
                      *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                        for c in ("intraday_bars", "daily_bars", "archived_bars")])


def commit_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per consumer group and partition: last commit, end offset, records not yet read
    and how often the group rewound."""
    latest = (commits.groupBy("group_id", "partition")
              .agg(F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed")))
    offsets = records.select("partition", "offset").distinct()
    ends = offsets.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    behind = (latest.join(offsets, "partition")
              .filter(F.col("offset") >= F.col("committed"))
              .groupBy("group_id", "partition").agg(F.count(F.lit(1)).alias("lag")))
    ordered = commits.select("group_id", "partition", "committed_at", "committed_offset", "member_id")
    blocks = _commit_blocks(ordered)
    prev = F.lag("committed_offset", 1).over(block_window(["group_id", "partition"]))
    rewinds = (core_rows(blocks.withColumn("_prev", prev))
               .groupBy("group_id", "partition")
               .agg(F.count_if(F.col("committed_offset") < F.col("_prev")).alias("rewinds")))
    return (latest.join(ends, "partition", "left").join(behind, ["group_id", "partition"], "left")
            .join(rewinds, ["group_id", "partition"], "left")
            .select("group_id", "partition", "committed", "end_offset",
                    F.coalesce("lag", F.lit(0)).cast("bigint").alias("lag"),
                    F.coalesce("rewinds", F.lit(0)).cast("bigint").alias("rewinds")))


def _commit_blocks(commits: DataFrame) -> DataFrame:
    from barflow.operators.sequence import halo_blocks, number_rows

    order = [F.col("committed_at"), F.col("committed_offset"), F.col("member_id")]
    numbered = number_rows(commits, ["group_id", "partition"], order,
                           F.date_trunc("minute", F.col("committed_at")))
    return halo_blocks(numbered, before=1)


def bar_gaps(latest: DataFrame) -> DataFrame:
    """Runs of missing 5-minute bars between consecutive bars of a symbol on one day.
    A day holds a bounded number of bars, so each (symbol, day) is one window group."""
    w = Window.partitionBy("symbol", F.to_date("ts")).orderBy("ts")
    prev = F.lag("ts", 1).over(w)
    slot = F.make_dt_interval(mins=F.lit(BAR_SLOT_MINUTES))
    with_prev = latest.select("symbol", "ts", prev.alias("prev_ts"))
    gaps = with_prev.filter(F.col("prev_ts").isNotNull()
                            & (F.col("ts") > F.col("prev_ts") + slot))
    seconds = F.timestamp_diff("SECOND", F.col("prev_ts"), F.col("ts"))  # wall clock, no zone
    # Slots from one slot after the earlier bar to one before the later: none if they are closer.
    missing = F.floor(seconds / F.lit(60 * BAR_SLOT_MINUTES)) - 1
    return gaps.select("symbol", (F.col("prev_ts") + slot).alias("gap_start"),
                       (F.col("ts") - slot).alias("gap_end"),
                       missing.cast("int").alias("missing"))


def bar_revisions(versions: DataFrame) -> DataFrame:
    """Bars whose values differ between messages: distinct versions, first and last
    close."""
    vals = F.struct("open", "high", "low", "close", "volume")
    first = F.struct("msg_time", "partition", "offset", (-F.col("pos")).alias("npos"))
    first_order = F.struct("msg_time", "partition", "offset", "pos")
    agg = versions.groupBy("symbol", "ts").agg(
        F.count_distinct(vals).alias("versions"),
        F.min_by("close", first_order).alias("first_close"),
        F.max_by("close", first).alias("last_close"))
    return agg.filter(F.col("versions") >= 2)


def archive_duplicates(archive: DataFrame) -> DataFrame:
    """Archived messages stored more than once, and how many of their blob names
    misstate the symbol.

    Each blob is decoded where it is read (a per-row step), so a single aggregation gives
    the copies, the first blob and the misnamed count.  Blobs are grouped by the SHA-256
    digest of their data text rather than the text itself: equal texts have equal
    digests, and the shuffle carries a 64-character key per blob instead of the whole
    document (a digest collision between different texts is not a practical concern).
    """
    named = F.regexp_extract(F.col("blob_url"), r"-([^-/]*)\.json$", 1)
    decoded = decode_messages(archive.select("data", "blob_url", "last_modified"), value_col="data")
    blobs = decoded.select(F.sha2(F.col("data"), 256).alias("_digest"), "blob_url", "last_modified",
                           "symbol", named.alias("_named"))
    groups = blobs.groupBy("_digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("blob_url", F.struct("last_modified", "blob_url")).alias("first_blob"),
        F.first("symbol").alias("symbol"),
        F.count_if(~F.col("_named").eqNullSafe(F.col("symbol"))).alias("misnamed"))
    return groups.filter(F.col("copies") >= 2).select("first_blob", "symbol", "copies", "misnamed")


def volume_quantiles(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of bar volume per symbol (mergeable
    sketches, so partial aggregation applies)."""
    q = F.percentile_approx("volume", [0.5, 0.95], accuracy)
    agg = (latest.filter(F.col("volume").isNotNull()).groupBy("symbol")
           .agg(F.count(F.lit(1)).alias("bars"), q.alias("_q")))
    return agg.select("symbol", "bars", F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p95"))


def distinct_bar_times(versions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct bar times per symbol (HyperLogLog++) and exact versions."""
    return versions.groupBy("symbol").agg(
        F.approx_count_distinct("ts", rsd).cast("bigint").alias("distinct_ts"),
        F.count(F.lit(1)).alias("versions"))


def daily_reconciliation(daily: DataFrame, intraday_daily: DataFrame) -> DataFrame:
    """Provider daily bars against daily bars built from intraday bars."""
    vals = ("open", "high", "low", "close", "volume")
    left = daily.select("symbol", "day", *[F.col(v).alias(f"d_{v}") for v in vals], F.lit(True).alias("in_daily"))
    right = intraday_daily.select("symbol", "day", *[F.col(v).alias(f"i_{v}") for v in vals],
                                  F.lit(True).alias("in_intraday"))
    j = left.join(right, ["symbol", "day"], "full")
    both = F.coalesce("in_daily", F.lit(False)) & F.coalesce("in_intraday", F.lit(False))
    same = both
    for v in vals:
        same = same & F.col(f"d_{v}").eqNullSafe(F.col(f"i_{v}"))
    return j.select("symbol", "day",
                    F.coalesce("in_daily", F.lit(False)).alias("in_daily"),
                    F.coalesce("in_intraday", F.lit(False)).alias("in_intraday"),
                    (F.col("d_close") - F.col("i_close")).cast(PRICE).alias("close_diff"),
                    (F.col("d_volume") - F.col("i_volume")).cast("bigint").alias("volume_diff"),
                    same.alias("matches"))


def daily_returns(daily: DataFrame) -> DataFrame:
    """Close-to-close return per symbol and day.  A symbol has at most one bar per
    calendar day, so its daily series is bounded by the calendar and one window group
    per symbol holds it."""
    w = Window.partitionBy("symbol").orderBy("day")
    prev = F.lag("close", 1).over(w)
    ret = F.when(prev.isNotNull() & (prev != 0) & F.col("close").isNotNull(),
                 F.col("close").cast("double") / prev.cast("double") - 1.0)
    return daily.select("symbol", "day", "close", ret.alias("ret"))


def top_movers(returns: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the largest absolute return of each day (a top-k per
    day; a day holds one row per symbol)."""
    w = Window.partitionBy("day").orderBy(F.abs("ret").desc(), F.col("symbol").asc())
    ranked = returns.filter(F.col("ret").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("day", F.col("rank").cast("int"), "symbol", "ret")


def daily_bar_gaps(daily: DataFrame) -> DataFrame:
    """Runs of trading days missing from a symbol's daily bars between its first and
    last day, one row per run: the bars either side, the first and last missing day
    and how many trading days are missing.

    The trading calendar is every day on which any symbol has a daily bar, so weekends
    and market holidays never count as missing.  Consecutive bars of a symbol more than
    one day apart expand to the dates between them, and an equi-join with the calendar
    keeps the trading days among them: work grows with the gaps, not with symbols times
    days, and no range join is needed.  The calendar holds one row per trading day, so
    adaptive execution broadcasts it once measured small; a symbol's daily series is
    bounded by the calendar, so one window group per symbol holds it.  ``daily`` is read
    twice (calendar and pairs); callers with a costly lineage store it first."""
    days = (daily.filter(F.col("symbol").isNotNull() & F.col("day").isNotNull())
            .select("symbol", "day"))
    w = Window.partitionBy("symbol").orderBy("day")
    pairs = days.select("symbol", F.lag("day", 1).over(w).alias("prev_day"),
                        F.col("day").alias("next_day"))
    calendar = days.select("day").distinct()
    wide = pairs.filter(F.datediff("next_day", "prev_day") > 1)
    between = F.sequence(F.date_add("prev_day", 1), F.date_sub("next_day", 1))
    dates = wide.select("symbol", "prev_day", "next_day", F.explode(between).alias("day"))
    missing = dates.join(calendar, "day")
    runs = missing.groupBy("symbol", "prev_day", "next_day").agg(
        F.min("day").alias("first_missing"), F.max("day").alias("last_missing"),
        F.count(F.lit(1)).alias("missing"))
    return runs.select("symbol", "prev_day", "first_missing", "last_missing", "next_day", "missing")


def listing_join(daily: DataFrame, listings: DataFrame) -> DataFrame:
    """Daily intraday-derived bars with exchange, asset type and cleaned name."""
    lst = listings.select(clean_symbol(F.col("symbol")).alias("symbol"), "exchange", "asset_type",
                          collapse_spaces(F.col("name")).alias("name"))
    return (daily.join(lst, "symbol", "left")
            .select("symbol", "day", "exchange", "asset_type", "name", "close", "volume"))


# ---------------------------------------------------------------------------
# SQL restatements (DuckDB dialect, tables as views by name) used to check the above.

def _classification_sql():
    from barflow.operators.responses import RESPONSE_CLASSIFICATION_SQL
    return RESPONSE_CLASSIFICATION_SQL


RESPONSE_QUALITY_SQL = f"""
SELECT upper(trim(symbol)) AS symbol, series, coalesce(reason, 'accepted') AS outcome,
       count(*) AS responses, CAST(sum(bar_count) AS BIGINT) AS bars, max(captured_at) AS last_captured
FROM ({_classification_sql()})
GROUP BY ALL
"""

COMMIT_LAG_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY group_id, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC) AS rk
  FROM offset_commits),
latest AS (SELECT group_id, "partition", committed_offset AS committed FROM ranked WHERE rk = 1),
offsets AS (SELECT DISTINCT "partition", "offset" FROM market_topic),
ends AS (SELECT "partition", max("offset") + 1 AS end_offset FROM offsets GROUP BY 1),
behind AS (
  SELECT l.group_id, l."partition", count(o."offset") AS lag
  FROM latest l LEFT JOIN offsets o ON o."partition" = l."partition" AND o."offset" >= l.committed
  GROUP BY 1, 2),
stepped AS (
  SELECT group_id, "partition", committed_offset,
         lag(committed_offset) OVER (PARTITION BY group_id, "partition"
                                     ORDER BY committed_at, committed_offset, member_id) AS prev
  FROM offset_commits),
rewinds AS (
  SELECT group_id, "partition", CAST(coalesce(sum(CASE WHEN committed_offset < prev THEN 1 ELSE 0 END), 0) AS BIGINT) AS rewinds
  FROM stepped GROUP BY 1, 2)
SELECT l.group_id, l."partition", l.committed, e.end_offset, b.lag, r.rewinds
FROM latest l
LEFT JOIN ends e USING ("partition")
LEFT JOIN behind b USING (group_id, "partition")
LEFT JOIN rewinds r USING (group_id, "partition")
"""


def _daily_sql():
    from barflow.operators.bars import DAILY_DUMPS_TO_BARS_SQL
    return DAILY_DUMPS_TO_BARS_SQL


DAILY_RETURNS_SQL = f"""
WITH daily AS ({_daily_sql()}),
prev AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY day) AS p FROM daily)
SELECT symbol, day, close,
       CASE WHEN p IS NOT NULL AND p <> 0 AND close IS NOT NULL
            THEN CAST(close AS DOUBLE) / CAST(p AS DOUBLE) - 1 END AS ret
FROM prev
"""

DAILY_BAR_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT symbol, day FROM ({_daily_sql()}) WHERE symbol IS NOT NULL AND day IS NOT NULL),
cal AS (SELECT DISTINCT day FROM d),
span AS (SELECT symbol, min(day) AS lo, max(day) AS hi FROM d GROUP BY symbol),
miss AS (
  SELECT s.symbol, c.day FROM span s JOIN cal c ON c.day > s.lo AND c.day < s.hi
  WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.symbol = s.symbol AND d.day = c.day)),
bounded AS (
  SELECT m.symbol, m.day,
         (SELECT max(d.day) FROM d WHERE d.symbol = m.symbol AND d.day < m.day) AS prev_day,
         (SELECT min(d.day) FROM d WHERE d.symbol = m.symbol AND d.day > m.day) AS next_day
  FROM miss m)
SELECT symbol, prev_day, min(day) AS first_missing, max(day) AS last_missing, next_day,
       count(*) AS missing
FROM bounded GROUP BY symbol, prev_day, next_day
"""

TOP_MOVERS_SQL = f"""
WITH r AS ({DAILY_RETURNS_SQL}),
ranked AS (
  SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY abs(ret) DESC, symbol) AS INTEGER) AS rank,
         symbol, ret
  FROM r WHERE ret IS NOT NULL)
SELECT * FROM ranked WHERE rank <= 10
"""


def daily_drawdown(latest: DataFrame) -> DataFrame:
    """Largest fall of close from its running peak within each symbol's day: the peak,
    the trough after it and the fall as a fraction of the peak (0 when close never
    falls).  A day holds a bounded number of bars, so each (symbol, day) is one window
    group."""
    day = F.to_date("ts")
    w = Window.partitionBy("symbol", day).orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    staged = (latest.filter(F.col("close").isNotNull())
              .select("symbol", day.alias("day"), "ts", "close", F.max("close").over(w).alias("peak")))
    staged = staged.withColumn("fall", F.coalesce(
        F.try_divide((F.col("peak") - F.col("close")).cast("double"), F.col("peak").cast("double")), F.lit(0.0)))
    worst = staged.groupBy("symbol", "day").agg(
        # Ties on the fall go to the earliest bar (wall-clock microseconds, no zone).
        F.max_by(F.struct("peak", "close", "ts"),
                 F.struct("fall", (-F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"),
                                                     F.col("ts"))).alias("t"))).alias("_w"),
        F.max("fall").alias("drawdown"))
    return worst.select("symbol", "day", F.col("_w.peak").alias("peak_close"),
                        F.col("_w.close").alias("trough_close"), F.col("_w.ts").alias("trough_ts"),
                        F.coalesce("drawdown", F.lit(0.0)).alias("drawdown"))


def daily_volatility(latest: DataFrame) -> DataFrame:
    """Realised volatility of each symbol's day: the log returns ln(close / previous close)
    between consecutive bars of the same day with a positive close, their count, the
    square root of their sum of squares (``realized_vol``) and their sample standard
    deviation (``return_stddev``, NULL below two returns).  The first bar of a day has no
    return, so overnight moves stay out.  Bars with a NULL or non-positive close are
    skipped, the next bar then comparing with the last one kept.

    The day is one window group: its bar count is bounded by the clock, so a hot symbol
    spreads over its days.  The window and the aggregate share the (symbol, day)
    partitioning, so the bars are shuffled once."""
    w = Window.partitionBy("symbol", "day").orderBy("ts")
    kept = (latest.filter(F.col("close") > 0)
            .select("symbol", F.to_date("ts").alias("day"), "ts", F.col("close").cast("double").alias("c")))
    ret = F.ln(F.col("c") / F.lag("c").over(w))
    staged = kept.select("symbol", "day", ret.alias("r"))
    agg = staged.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("bars"), F.count("r").alias("returns"),
        F.sum(F.col("r") * F.col("r")).alias("_ss"), F.stddev_samp("r").alias("return_stddev"))
    return agg.select("symbol", "day", F.col("bars").cast("bigint"), F.col("returns").cast("bigint"),
                      F.sqrt("_ss").alias("realized_vol"), "return_stddev")
