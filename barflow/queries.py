"""Named queries over a folder of stored tables.

Each function takes a ``SparkSession`` and the folder holding the tables (one Parquet
file or folder per table name, see ``barflow.sources.tables``) and returns a DataFrame;
nothing is collected.  They are thin compositions of the operators, and double as the
catalogue of what the package computes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.operators import bars as B
from barflow.operators import indicators as I
from barflow.operators import messages as M
from barflow.operators import responses as R
from barflow.operators import series as S
from barflow.schemas import ARRAY_FIELDS, OFFSET_COMMITS
from barflow.session import materialize
from barflow.sources.tables import read_table as _read_table
from barflow.sources.tables import read_written, spread, with_row_position
from barflow.sources.topic import distinct_records


# ---------------------------------------------------------------------------
# Shared inputs

# Tables whose rows carry whole documents; their scans are spread before decoding.
DOCUMENT_TABLES = {"market_topic", "quote_responses", "blob_archive", "daily_dumps", "topic_snapshot"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = _read_table(spark, data_dir, name)
    return spread(df) if name in DOCUMENT_TABLES else df

def topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_topic")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct topic records: a record read twice counts once.  The de-duplicating
    shuffle already spreads the records over the cluster, so the scan is not spread."""
    return distinct_records(_read_table(spark, data_dir, "market_topic"))


def messages(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Accepted messages (filtered; for message-level outputs)."""
    src = records(spark, data_dir) if distinct else topic(spark, data_dir)
    return M.accepted_messages(src)


def unfiltered_messages(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """All decoded records; only accepted ones carry arrays (for bar-level outputs)."""
    src = records(spark, data_dir) if distinct else topic(spark, data_dir)
    return M.decoded_messages(src)


def bar_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted bar version, one row per (partition, offset, pos)."""
    return B.accepted_bars(unfiltered_messages(spark, data_dir))


def latest(spark: SparkSession, data_dir: str, values: Sequence[str] = B.VALUE_FIELDS) -> DataFrame:
    """One bar per (symbol, ts).  Re-read copies of a record cannot change the latest
    version, so the topic is not de-duplicated first (that would shuffle every record)."""
    return B.latest_bars(B.accepted_bars(unfiltered_messages(spark, data_dir, distinct=False)), values)


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_responses")


# ---------------------------------------------------------------------------
# Responses

def filter_status(spark, data_dir):
    """Every response with whether its HTTP status passes (200) and why not."""
    return R.filter_status(responses(spark, data_dir))


def filter_series_key(spark, data_dir):
    """Every response classified by status, JSON validity and series key, with its bar count."""
    return R.classify_responses(responses(spark, data_dir)).select(
        "response_id", "symbol", "series", "reason", "bar_count")


def flatten_series(spark, data_dir):
    """One text row per distinct bar time of each accepted provider document, in document order."""
    return R.flatten_series(responses(spark, data_dir)).select(
        "response_id", "pos", "symbol", *ARRAY_FIELDS)


def pack_bars(spark, data_dir):
    """One packed message (symbol and six aligned arrays) per accepted intraday document with bars."""
    return R.pack_documents(responses(spark, data_dir))


def json_encode(spark, data_dir):
    """The JSON text of every packed message."""
    return M.encode_messages(R.pack_documents(responses(spark, data_dir)), keep=("response_id",))


def capture_name(spark, data_dir):
    """Archive object name and daily file name of each accepted capture."""
    return R.capture_names(responses(spark, data_dir))


def source_intraday(spark, data_dir):
    """The latest intraday response of every tracked, active symbol (or a no_response row)."""
    universe = R.capture_universe(read_table(spark, data_dir, "listings"))
    return R.latest_response_per_symbol(universe, responses(spark, data_dir), "intraday")


def source_daily(spark, data_dir):
    """The latest daily response of every tracked, active symbol (or a no_response row)."""
    universe = R.capture_universe(read_table(spark, data_dir, "listings"))
    return R.latest_response_per_symbol(universe, responses(spark, data_dir), "daily")


# ---------------------------------------------------------------------------
# Topic records and messages

def json_decode(spark, data_dir):
    """Every distinct topic record decoded into the seven message fields, with a rejection reason."""
    return M.json_decode(records(spark, data_dir))


def filter_malformed(spark, data_dir):
    """Every distinct topic record marked accepted or rejected with its reason and key text."""
    return M.classify_records(records(spark, data_dir))


def project_message(spark, data_dir):
    """Accepted messages with their fields as columns and their record position."""
    return M.project_message(messages(spark, data_dir))


def zip_arrays(spark, data_dir):
    """Accepted messages with their six arrays aligned into one array of bar records."""
    return M.zip_bars(messages(spark, data_dir))


def explode_bars(spark, data_dir):
    """One text row per bar position of every accepted message."""
    return M.explode_bars(unfiltered_messages(spark, data_dir)).select(
        "symbol", "partition", "offset", "msg_time", "pos", *ARRAY_FIELDS)


def project_bars(spark, data_dir):
    """Every accepted, typed bar version, one row per (partition, offset, pos)."""
    return bar_versions(spark, data_dir)


def parse_timestamp(spark, data_dir):
    """Every bar time text of accepted messages with its parsed wall-clock time."""
    from barflow.functions.time import parse_bar_time

    ex = M.explode_bars(unfiltered_messages(spark, data_dir))
    ts = parse_bar_time(F.col("timeseries"))
    return ex.select("partition", "offset", "pos", "timeseries", ts.alias("ts"),
                     ts.isNotNull().alias("valid"))


def cast_numeric(spark, data_dir):
    """Every bar of accepted messages with typed prices and volume, or bad_value."""
    typed = B.type_bars(M.explode_bars(unfiltered_messages(spark, data_dir)))
    return typed.select("partition", "offset", "pos", *B.VALUE_FIELDS, "reason")


def latest_bars(spark, data_dir):
    """One bar per (symbol, ts): the latest version."""
    return latest(spark, data_dir)


def json_decode_dynamic(spark, data_dir):
    """Every distinct record value decoded as any JSON value: kind, compact text, key count."""
    return M.decode_dynamic(records(spark, data_dir))


# ---------------------------------------------------------------------------
# Indicators and chart datasets

def price_change(spark, data_dir):
    """Close minus the previous close per symbol in time order."""
    return I.price_change(latest(spark, data_dir))


def gain_loss(spark, data_dir):
    """Each bar's change split into a non-negative gain and loss."""
    return I.gain_loss(latest(spark, data_dir))


def rolling_mean(spark, data_dir):
    """Mean gain and loss over each symbol's last 14 bars."""
    return I.rolling_mean(latest(spark, data_dir))


def rsi(spark, data_dir):
    """The 14-bar RSI per symbol in bar-time order."""
    return I.rsi(latest(spark, data_dir))


def rsi_arrival_order(spark, data_dir):
    """The 14-row RSI per symbol in message arrival order over every bar version."""
    return I.rsi_arrival_order(bar_versions(spark, data_dir))


def moving_average(spark, data_dir, n: int = I.RSI_PERIOD):
    """Simple moving average of close over the last n bars per symbol."""
    return I.moving_average(latest(spark, data_dir), n)


def ema_close(spark, data_dir, n: int = I.RSI_PERIOD):
    """Exponential moving average of close per symbol.  The closes are stored once, since
    those that are NULL take a way of their own."""
    return I.ema_close(materialize(latest(spark, data_dir).select("symbol", "ts", "close"), "closes"), n)


def rsi_zones(spark, data_dir):
    """Each bar's RSI labelled overbought, oversold or neutral."""
    return I.rsi_zones(I.rsi(latest(spark, data_dir)))


def rsi_zone_crossings(spark, data_dir):
    """One event per change of RSI zone per symbol."""
    return I.zone_crossings(rsi_zones(spark, data_dir))


def series_close(spark, data_dir, **filters):
    """Close per symbol and bar time (closing-price chart)."""
    return S.series_close(latest(spark, data_dir), **filters)


def series_candlestick(spark, data_dir, **filters):
    """Open, high, low and close per bar (candlestick chart)."""
    return S.series_candlestick(latest(spark, data_dir), **filters)


def series_prices(spark, data_dir, **filters):
    """Open, low and close of every bar in long form (price-lines chart)."""
    return S.series_prices(latest(spark, data_dir), **filters)


def series_volume(spark, data_dir, **filters):
    """Volume per bar (volume chart)."""
    return S.series_volume(latest(spark, data_dir), **filters)


def series_close_rsi(spark, data_dir, symbols=None, **times):
    """Close and RSI per bar on one time axis (close-with-RSI chart).  Only the asked-for
    symbols are scored; filters on time wait, so that they don't restart the RSI."""
    return S.series_close_rsi(I.rsi(S.filter_bars(latest(spark, data_dir), symbols)), **times)


def preview_bars(spark, data_dir, n: int = 20):
    """The first n latest bars by (symbol, ts)."""
    return S.preview(latest(spark, data_dir), n)


# ---------------------------------------------------------------------------
# Stored documents and snapshots

def archive_to_bars(spark, data_dir):
    """One typed bar per (symbol, ts) from the archived messages, the latest blob winning."""
    return B.archive_to_bars(read_table(spark, data_dir, "blob_archive"))


def daily_dumps_to_bars(spark, data_dir):
    """One daily bar per (symbol, day) from the landed daily documents, the latest file winning."""
    return B.daily_dumps_to_bars(read_table(spark, data_dir, "daily_dumps"))


def snapshot_to_bars(spark, data_dir):
    """Typed bars unpacked from the all-text message snapshot."""
    return B.snapshot_bars(read_table(spark, data_dir, "topic_snapshot"))


def parse_array_text(spark, data_dir):
    """The snapshot's array texts turned back into arrays."""
    return M.parse_snapshot(read_table(spark, data_dir, "topic_snapshot"))


def strip_quotes(spark, data_dir):
    """The comma-split elements of the snapshot's close text, without surrounding quotes."""
    snapshot = _read_table(spark, data_dir, "topic_snapshot").select("close")
    return M.split_array_text(spread(with_row_position(snapshot, "row_pos")), "close")


# ---------------------------------------------------------------------------
# Bar building and resampling

def bars_from_ticks(spark, data_dir, interval: str = "5 minutes"):
    """OHLCV bars of an interval built from tick events."""
    return B.bars_from_ticks(B.ticks_from_events(read_table(spark, data_dir, "events")), interval)


def resample_hourly(spark, data_dir):
    """Hourly bars per symbol from latest 5-minute bars."""
    return B.resample(latest(spark, data_dir), "1 hour", "hour")


def daily_from_intraday(spark, data_dir):
    """Daily bars per symbol from latest intraday bars."""
    return B.daily_from_intraday(latest(spark, data_dir))


# ---------------------------------------------------------------------------
# Reports

def _rep():
    from barflow.operators import reports
    return reports


def response_quality_report(spark, data_dir):
    """Responses per requested symbol, series and outcome."""
    return _rep().response_quality(responses(spark, data_dir))


def message_quality_report(spark, data_dir):
    """Topic records and bad/good bars per partition and outcome."""
    return _rep().message_quality(records(spark, data_dir))


def capture_freshness(spark, data_dir):
    """Per tracked symbol: latest accepted capture, latest bar and failures."""
    return _rep().capture_freshness(read_table(spark, data_dir, "listings"), responses(spark, data_dir),
                                    B.accepted_bars(unfiltered_messages(spark, data_dir, distinct=False)))


def symbol_universe_coverage(spark, data_dir):
    """Which symbols have intraday, daily and archived bars, and whether they are listed."""
    return _rep().symbol_coverage(read_table(spark, data_dir, "listings"), latest(spark, data_dir),
                                  daily_dumps_to_bars(spark, data_dir), archive_to_bars(spark, data_dir))


def commit_lag(spark, data_dir):
    """Per consumer group and partition: last commit, end offset, lag and rewinds."""
    return _rep().commit_lag(read_table(spark, data_dir, "offset_commits"), topic(spark, data_dir))


def bar_gaps(spark, data_dir):
    """Runs of missing 5-minute bars within a symbol's day."""
    return _rep().bar_gaps(latest(spark, data_dir))


def bar_revisions(spark, data_dir):
    """Bars revised between messages: versions, first and last close.  Re-read copies of a
    record change none of these, so the topic is not de-duplicated first."""
    return _rep().bar_revisions(B.accepted_bars(unfiltered_messages(spark, data_dir, distinct=False)))


def archive_duplicates(spark, data_dir):
    """Messages archived more than once, and how many blob names misstate the symbol."""
    return _rep().archive_duplicates(read_table(spark, data_dir, "blob_archive"))


def approx_volume_quantiles(spark, data_dir):
    """Approximate median and 95th percentile of bar volume per symbol."""
    return _rep().volume_quantiles(latest(spark, data_dir))


def approx_distinct_bars(spark, data_dir):
    """Approximate distinct bar times and exact versions per symbol."""
    return _rep().distinct_bar_times(bar_versions(spark, data_dir))


def daily_reconciliation(spark, data_dir):
    """Provider daily bars against daily bars built from intraday bars."""
    return _rep().daily_reconciliation(daily_dumps_to_bars(spark, data_dir), daily_from_intraday(spark, data_dir))


def daily_returns(spark, data_dir):
    """Close-to-close daily return per symbol from the landed daily documents."""
    return _rep().daily_returns(daily_dumps_to_bars(spark, data_dir))


def daily_bar_gaps(spark, data_dir):
    """Runs of trading days missing from each symbol's landed daily bars.  The decoded
    (symbol, day) rows are stored once, since the calendar and the per-symbol pairs
    both read them and decoding the documents is the costly part."""
    from barflow.session import materialize
    days = materialize(daily_dumps_to_bars(spark, data_dir).select("symbol", "day"), "daily_days")
    return _rep().daily_bar_gaps(days)


def correlated_peers(spark, data_dir, k: int = 10, min_days: int = 20):
    """For each symbol the k others whose daily returns move most closely with its own."""
    from barflow.operators import peers
    return peers.correlated_peers(daily_returns(spark, data_dir), k, min_days)


def peer_groups(spark, data_dir, min_days: int = 20):
    """Groups of symbols whose daily returns move together, at every level of closeness."""
    from barflow.operators import peers
    return peers.peer_groups(daily_returns(spark, data_dir), min_days)


def index_sensitivity(spark, data_dir, min_days: int = 20):
    """The market index that each symbol's daily returns follow most closely, and its beta."""
    from barflow.operators import peers
    return peers.index_sensitivity(daily_returns(spark, data_dir), index_move_alerts(spark, data_dir), min_days)


def top_movers(spark, data_dir, k: int = 10):
    """The k symbols with the largest absolute daily return per day."""
    return _rep().top_movers(daily_returns(spark, data_dir), k)


def listing_join_bars(spark, data_dir):
    """Daily intraday-derived bars with listing exchange, asset type and name."""
    return _rep().listing_join(daily_from_intraday(spark, data_dir), read_table(spark, data_dir, "listings"))


def latest_rsi_by_symbol(spark, data_dir):
    """Each symbol's last bar with close, RSI and zone."""
    scored = I.rsi(latest(spark, data_dir))
    last = scored.groupBy("symbol").agg(F.max_by(F.struct("ts", "close", "rsi"), "ts").alias("_r"))
    return last.select("symbol", F.col("_r.ts").alias("ts"), F.col("_r.close").alias("close"),
                       F.col("_r.rsi").alias("rsi"), I.zone(F.col("_r.rsi")).alias("zone"))


# ---------------------------------------------------------------------------
# Capture jobs and sinks (outputs go below the session's checkpoint folder)


def _scratch(spark, name):
    from barflow.session import scratch_path
    return scratch_path(spark, name)


# ---------------------------------------------------------------------------
# Streaming jobs (the stored topic is read as a file stream from its first record)

def _stream(spark, data_dir, name="market_topic"):
    """A stored table as a stream.  Many files are read by as many tasks as they need; few are
    spread over tasks whose number grows with their size."""
    from barflow.sources.tables import stream_table
    stream, stored = stream_table(spark, data_dir, name), _read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    if len(stored.inputFiles()) >= cores:
        return stream
    return stream.repartition(cores * max(1, stored.rdd.getNumPartitions()))


def topic_stream_scan(spark, data_dir):
    """Stream the topic from its first record and return every record once."""
    from barflow.streaming import ingest
    root = _scratch(spark, "topic_stream_scan")
    return ingest.scan_topic(spark, _stream(spark, data_dir), f"{root}/records", f"{root}/_checkpoint")


def stream_drain(spark, data_dir):
    """Stream the topic into a bar table until drained and return the bars."""
    from barflow.streaming import ingest
    root = _scratch(spark, "stream_drain")
    return ingest.drain_to_bars(spark, _stream(spark, data_dir), f"{root}/bars", f"{root}/_checkpoint")


def topic_ingest_stream(spark, data_dir):
    """Stream the topic into a bar table with a quarantine of rejects; return the bars."""
    from barflow.streaming import ingest
    root = _scratch(spark, "topic_ingest_stream")
    ingest.ingest_with_quarantine(spark, _stream(spark, data_dir), root, f"{root}/_checkpoint")
    bars, _ = ingest.read_ingested(spark, root)
    return bars


def sink_table(spark, data_dir, name: str | None = None):
    import uuid

    from barflow.streaming import ingest
    root = _scratch(spark, "sink_table")
    name = name or f"bar_messages_{uuid.uuid4().hex[:12]}"
    return ingest.message_table(spark, _stream(spark, data_dir), name, f"{root}/table", f"{root}/_checkpoint")


def streaming_rsi(spark, data_dir, n: int = I.RSI_PERIOD):
    """RSI kept up to date per symbol as bars stream in, each bar scored once."""
    from barflow.streaming import ingest, stateful
    root = _scratch(spark, "streaming_rsi")
    scored = stateful.streaming_rsi(ingest.bars_of_records(_stream(spark, data_dir)), n)
    ingest.write_stream(scored, f"{root}/rsi", f"{root}/_checkpoint")
    return read_written(spark, stateful.RSI_OUT, f"{root}/rsi")


def stream_latest_close(spark, data_dir):
    """Per symbol, the latest bar time, close and volume, maintained as bars stream in."""
    from barflow.streaming import ingest, stateful
    root = _scratch(spark, "stream_latest_close")
    slots = stateful.daily_slots(ingest.bars_of_records(_stream(spark, data_dir)))
    stateful.write_updates(slots, f"{root}/slots", f"{root}/_checkpoint")
    latest_slots = stateful.read_latest_updates(spark, f"{root}/slots", ["symbol", "slot"])
    return stateful.latest_close_from_slots(latest_slots)


def stream_volume_windows(spark, data_dir):
    """Hourly volume per symbol, maintained as bars stream in."""
    from barflow.streaming import ingest, stateful
    root = _scratch(spark, "stream_volume_windows")
    slots = stateful.hourly_volume(ingest.bars_of_records(_stream(spark, data_dir)))
    stateful.write_updates(slots, f"{root}/slots", f"{root}/_checkpoint")
    latest_slots = stateful.read_latest_updates(spark, f"{root}/slots", ["symbol", "slot"])
    return latest_slots.select("symbol", F.col("slot").alias("window_start"), "volume", "bars")


def bars_upsert(spark, data_dir):
    """Merge streamed bars into a keyed bar table batch by batch; return the table."""
    from barflow.streaming import ingest, upsert
    root = _scratch(spark, "bars_upsert")
    table = upsert.bar_table(f"{root}/table")
    upsert.merge_stream(ingest.bars_of_records(_stream(spark, data_dir)), table, f"{root}/_checkpoint")
    return table.read(spark).select(*B.BAR_COLUMNS)


def daily_bars_upsert(spark, data_dir):
    """Merge landed daily documents into a keyed daily bar table; return the table."""
    from barflow.streaming import upsert
    root = _scratch(spark, "daily_bars_upsert")
    table = upsert.daily_bar_table(f"{root}/table")
    upsert.merge_stream(B.daily_document_bars(_stream(spark, data_dir, "daily_dumps")), table,
                        f"{root}/_checkpoint")
    return table.read(spark).select("symbol", "day", *B.VALUE_FIELDS)


# ---------------------------------------------------------------------------
# Replay, analysis and the flagship slice

def topic_replay(spark, data_dir):
    """Every retained record decoded as UTF-8 text with whether it is one JSON value."""
    from barflow.plans import replay
    return replay.replay(records(spark, data_dir))


def default_group(commits: DataFrame) -> str | None:
    """The first consumer group by name (a single value)."""
    row = commits.agg(F.min("group_id").alias("g")).first()
    return row["g"] if row else None


def topic_replay_consumer(spark, data_dir, group_id: str | None = None, commit_log: str | None = None):
    """Replay for one consumer group from its last commit, in ``offset_commits`` or in the
    commit log (below the checkpoint folder unless given).  The records are stored before
    the log takes the group's progress, so a run that stops early is repeated."""
    from barflow.plans import replay
    log = commit_log or f"{_scratch(spark, 'topic_replay_consumer')}/commits"
    commits = read_table(spark, data_dir, "offset_commits").unionByName(read_written(spark, OFFSET_COMMITS, log))
    group_id = group_id or default_group(commits)
    consumed = materialize(replay.consume(records(spark, data_dir), commits, group_id), "replayed")
    replay.commit(consumed, group_id, "barflow-replay", log)
    return consumed.drop("topic")


def events_close_rsi(spark, data_dir):
    """Close and RSI from tick events through the whole pack/encode/decode/unpack path."""
    from barflow.plans.flagship import events_close_rsi as run
    return run(read_table(spark, data_dir, "events"))


SNAPSHOT_COUNTS_SQL = """
SELECT symbol,
       COUNT(DISTINCT msg_partition, msg_offset) AS messages,
       SUM(bar_count) AS bars,
       MIN(msg_time) AS first_msg,
       MAX(msg_time) AS last_msg
FROM {table}
GROUP BY symbol
"""


def snapshot_sql(spark, data_dir, sql: str = SNAPSHOT_COUNTS_SQL):
    """SQL over the snapshot of everything the topic stream delivered: the stream is
    drained into a message table, which the SQL text reads by name."""
    snap = sink_table(spark, data_dir)
    view = f"topic_snapshot_{abs(hash(snap.semanticHash())) % 10**9}"
    snap.createOrReplaceTempView(view)
    return spark.sql(sql.format(table=view)).select(
        "symbol", F.col("messages").cast("bigint"), F.col("bars").cast("bigint"), "first_msg", "last_msg")


# ---------------------------------------------------------------------------
# Models and the monitoring board

def next_bar_direction_model(spark, data_dir):
    """Held-out probabilities that the next 5-minute close rises."""
    from barflow.plans import models
    return models.next_bar_direction(latest(spark, data_dir))


def price_forecast(spark, data_dir):
    """Held-out next-day close forecasts and each symbol's next-day forecast."""
    from barflow.plans import models
    return models.price_forecast(daily_from_intraday(spark, data_dir), daily_dumps_to_bars(spark, data_dir))


def intraday_vwap(spark, data_dir):
    """Volume-weighted average price per symbol and day from latest bars."""
    return B.daily_vwap(latest(spark, data_dir))


def session_volume(spark, data_dir):
    """Bars, volume and volume share per symbol, day and trading session from latest bars."""
    return B.session_volume(latest(spark, data_dir))


def symbol_drawdown(spark, data_dir):
    """Largest intraday fall of close from its running peak per symbol and day."""
    return _rep().daily_drawdown(latest(spark, data_dir))


def realized_volatility(spark, data_dir):
    """Realised volatility of 5-minute log returns per symbol and day from latest bars."""
    return _rep().daily_volatility(latest(spark, data_dir))


def index_move_alerts(spark, data_dir):
    """Daily move of every market index and the first large one of the day, kept up to date
    as levels stream in."""
    from barflow.streaming import index_board
    root = _scratch(spark, "index_move_alerts")
    index_board.follow_indices(_stream(spark, data_dir, "index_levels"), root, f"{root}/_checkpoint")
    return index_board.read_board(spark, root)


def news_alerts(spark, data_dir):
    """One alert per story and tracked symbol, with the price before and an hour after it."""
    from barflow.operators import moments
    universe = R.capture_universe(read_table(spark, data_dir, "listings"))
    return moments.news_alerts(read_table(spark, data_dir, "news_events"), universe, latest(spark, data_dir))


def rsi_backtest(spark, data_dir):
    """Trades and returns of buying oversold and selling overbought symbols."""
    from barflow.operators import moments
    return moments.rsi_backtest(materialize(latest(spark, data_dir), "backtest_bars"))


def bars_as_known_at(spark, data_dir):
    """Write the history of every bar's values with the span in which each was the known one."""
    from barflow.operators import history
    versions = B.accepted_bars(unfiltered_messages(spark, data_dir, distinct=False))  # repeats change nothing
    return history.write_history(history.bar_validity(versions), _scratch(spark, "bar_validity")).drop("day")


def similar_days(spark, data_dir, k: int = 5, min_bars: int = 60):
    """For each symbol and day the k earlier days of any symbol with the nearest price path."""
    from barflow.operators import precedents
    return precedents.similar_days(precedents.price_paths(latest(spark, data_dir, ["close"]), min_bars), k)


def silent_symbols(spark, data_dir, limit: timedelta = timedelta(days=4)):
    """Silences of tracked symbols, worked out from the topic as it streams in."""
    from barflow.streaming import watch
    root = _scratch(spark, "silent_symbols")
    watch.follow_symbols(_stream(spark, data_dir), f"{root}/seen", f"{root}/_checkpoint")
    return watch.silences(watch.read_seen(spark, f"{root}/seen"), R.capture_universe(read_table(spark, data_dir, "listings")), limit)


def unarchived_messages(spark, data_dir, limit: timedelta = timedelta(hours=1)):
    """Streamed messages of which no copy reached the archive in time."""
    from barflow.streaming import watch
    root = _scratch(spark, "unarchived_messages")
    watch.follow_archive(_stream(spark, data_dir), _stream(spark, data_dir, "blob_archive"), root, f"{root}/_checkpoint")
    return watch.unarchived(*watch.read_followed(spark, root), limit)


def volume_sketches(spark, data_dir, days: int = 20):
    """Usual bar volume per symbol over its last days, from a stored summary of each day."""
    from barflow.operators import sketches
    return sketches.trailing_volumes(materialize(sketches.volume_summaries(latest(spark, data_dir)), "volume_summaries"), days)


def volatility_regimes(spark, data_dir, penalty: float = 3.0):
    """Periods of one level of volatility per symbol."""
    from barflow.operators import regimes
    return regimes.volatility_regimes(regimes.five_minute_volatility(latest(spark, data_dir)), penalty)


def publishing_bursts(spark, data_dir, gap: timedelta = timedelta(minutes=10)):
    """Bursts of messages per symbol, worked out from the topic as it streams in."""
    from barflow.streaming import bursts
    root = _scratch(spark, "publishing_bursts")
    bursts.follow_messages(_stream(spark, data_dir), f"{root}/sent", f"{root}/_checkpoint")
    return bursts.publishing_bursts(bursts.read_sent(spark, f"{root}/sent"), gap)
