"""Physical plans of the batch queries: no all-pairs joins, Python only where a query
needs it, and no row window that gathers a symbol's whole intraday series in one task."""

import pytest

from barflow import queries as Q
from tests.conftest import data_dir

BATCH = [
    "filter_status", "filter_series_key", "flatten_series", "pack_bars", "json_encode", "capture_name",
    "source_intraday", "source_daily", "json_decode", "filter_malformed", "project_message", "zip_arrays",
    "explode_bars", "project_bars", "parse_timestamp", "cast_numeric", "latest_bars", "price_change",
    "gain_loss", "rolling_mean", "rsi", "rsi_arrival_order", "moving_average", "rsi_zones", "series_close",
    "series_candlestick", "series_prices", "series_volume", "series_close_rsi", "preview_bars",
    "archive_to_bars", "daily_dumps_to_bars", "snapshot_to_bars", "parse_array_text", "strip_quotes",
    "bars_from_ticks", "resample_hourly", "daily_from_intraday", "response_quality_report",
    "message_quality_report", "capture_freshness", "symbol_universe_coverage", "commit_lag", "bar_gaps",
    "bar_revisions", "archive_duplicates", "approx_volume_quantiles", "approx_distinct_bars",
    "daily_reconciliation", "daily_returns", "top_movers", "listing_join_bars", "latest_rsi_by_symbol",
    "rsi_zone_crossings", "events_close_rsi", "topic_replay", "intraday_vwap", "symbol_drawdown",
    "daily_bar_gaps", "session_volume", "realized_volatility",
]
# Queries whose work includes a documented pandas step.
PYTHON_OK = {"json_decode_dynamic", "ema_close"}
# Windows over daily series or one day's symbols: bounded by the calendar or the universe.
SYMBOL_WINDOW_OK = {"daily_returns", "top_movers", "daily_bar_gaps"}


def _nodes(plan):
    stack = [plan]
    while stack:
        node = stack.pop()
        yield node
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
            continue
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))


PASS_THROUGH = {"Sort", "Exchange", "Project", "Filter", "AQEShuffleRead", "ShuffleQueryStage"}


def _over_aggregate(window) -> bool:
    """True when the window reads a per-chunk summary (an aggregate grouped by a chunk
    or input-file column), a table with one row per chunk rather than per bar."""
    node = window.children().apply(0)
    while node.nodeName() in PASS_THROUGH:
        node = node.children().apply(0)
    if node.nodeName() not in {"HashAggregate", "SortAggregate", "ObjectHashAggregate"}:
        return False
    grouping = node.groupingExpressions().toString()
    return "_chunk" in grouping or "_file" in grouping


def _keys(window):
    text = window.partitionSpec().toString()
    inner = text[text.index("(") + 1:-1]
    return [k.split("#")[0] for k in inner.split(", ") if k]


@pytest.mark.parametrize("name", BATCH)
def test_plan_shape(spark, name):
    df = getattr(Q, name)(spark, data_dir("sf0.001"))
    nodes = list(_nodes(df._jdf.queryExecution().executedPlan()))
    names = [n.nodeName() for n in nodes]
    assert "CartesianProduct" not in names and "BroadcastNestedLoopJoin" not in names
    if name not in PYTHON_OK:
        assert not any("EvalPython" in n or "FlatMapGroupsInPandas" in n for n in names)
    windows = [n for n in nodes if n.nodeName() == "Window"]
    for w in windows:
        keys = _keys(w)
        if not keys or (keys == ["symbol"] and name not in SYMBOL_WINDOW_OK):
            assert _over_aggregate(w), f"{name}: window over {keys} reads raw rows"
