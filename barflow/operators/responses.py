"""Provider responses: status and document gates, flattening and packing.

A provider document is a JSON object with a ``Meta Data`` object (``2. Symbol`` names
the symbol) and a series object keyed by bar time, newest first, each value holding the
text fields ``1. open`` .. ``5. volume``.  Everything here is a per-row expression, so a
document of any length is handled inside one row without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.functions import json as J
from barflow.functions.text import clean_symbol
from barflow.functions.time import utc_date, utc_format
from barflow.schemas import ARRAY_FIELDS, PROVIDER_BAR_FIELDS, PROVIDER_DOCUMENT, SERIES_KEYS
from barflow.session import apply_json_settings

RESPONSE_REASONS = ("transport_error", "http_status", "malformed_json", "missing_series")


def series_key(series: Column) -> Column:
    """Top-level key of the series object for a series name ('intraday' or 'daily')."""
    expr = F.lit(None).cast("string")
    for name, key in SERIES_KEYS.items():
        expr = F.when(series == name, key).otherwise(expr)
    return expr


def status_reason(status: Column) -> Column:
    return (F.when(status.isNull(), "transport_error")
            .when(status != 200, "http_status"))


def filter_status(responses: DataFrame) -> DataFrame:
    """Pass status 200; name transport errors and other statuses.  The body is not read."""
    reason = status_reason(F.col("status"))
    return responses.select("response_id", "status", reason.isNull().alias("passed"),
                            reason.alias("reason"))


def _series_object(v: Column, series: Column, kind: str = "map<string,variant>") -> Column:
    """The series object of a document, by default as a map of bar time to variant, NULL
    when the key is missing or its value is not an object."""
    out = F.lit(None).cast(kind)
    for name, key in SERIES_KEYS.items():
        obj = F.try_variant_get(J.field_variant(v, key), "$", kind)
        out = F.when(series == name, obj).otherwise(out)
    return out


def _last_occurrences(entries: Column) -> Column:
    """The entries of a document's series with a repeated time keeping its last
    occurrence, as ``struct(k, p, v)`` sorted by time: each entry is tagged with its
    position, the array is sorted by (time, position), paired with its successor, and an
    entry is kept when the successor has another time.  O(n log n) per document."""
    indexed = F.transform(entries, lambda e, i: F.struct(e["key"].alias("k"), i.alias("p"),
                                                         e["value"].alias("v")))
    sorted_ = F.array_sort(indexed)
    pairs = F.arrays_zip(sorted_.alias("cur"), F.slice(sorted_, 2, F.greatest(F.size(sorted_), F.lit(1))).alias("nxt"))
    kept = F.filter(pairs, lambda z: z["nxt"].isNull() | (z["nxt"]["k"] != z["cur"]["k"]))
    return F.transform(kept, lambda z: z["cur"])


def _field_of(struct_field: str, name: str):
    """A one-argument lambda for ``transform`` reading ``name`` of an element's struct."""
    return lambda e: e[struct_field][name]


def _document_symbol(doc: Column) -> Column:
    return clean_symbol(doc["Meta Data"]["2. Symbol"])


def classify_responses(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``reason`` (first that applies: transport_error, http_status, malformed_json,
    missing_series; NULL when accepted) and ``bar_count`` (distinct bar times of an
    accepted document's series, else NULL).  A repeated key counts once, last winning."""
    apply_json_settings(responses.sparkSession)
    staged = responses.withColumn("_v", J.parse_variant(F.col(body_col)))
    staged = staged.withColumn("_series", _series_object(F.col("_v"), F.col("series")))
    # A struct takes no entries out of the object, as those who need no bar count ask.
    present = _series_object(F.col("_v"), F.col("series"), "struct<_:boolean>").isNotNull()
    reason = (status_reason(F.col("status"))
              .when(F.col("_v").isNull(), "malformed_json")
              .when(~present, "missing_series"))
    return (staged.withColumn("reason", reason)
            .withColumn("bar_count", F.when(F.col("reason").isNull(),
                                            F.size(F.map_keys("_series")).cast("int")))
            .drop("_v", "_series"))


def document_entries(docs: DataFrame, body: Column, series: Column,
                     keep: tuple[str, ...]) -> DataFrame:
    """One text row per distinct bar time of each document's series, in document order.

    ``pos`` is the 0-based position in the document counting repeats; a time listed more
    than once keeps its last occurrence.  ``symbol`` is the document's ``2. Symbol``,
    trimmed and upper-cased.  The duplicate check sorts each document's entries by
    (time, position) inside the row, so no shuffle is needed.
    """
    doc = F.from_json(body, PROVIDER_DOCUMENT)
    staged = docs.select(*keep, series.alias("_series_name"), doc.alias("_doc"))
    entries = F.lit(None).cast("array<struct<key:string,value:struct<`1. open`:string,`2. high`:string,"
                               "`3. low`:string,`4. close`:string,`5. volume`:string>>>")
    for name, key in SERIES_KEYS.items():
        entries = F.when(F.col("_series_name") == name,
                         F.map_entries(F.col("_doc")[key])).otherwise(entries)
    staged = staged.select(*keep, _document_symbol(F.col("_doc")).alias("symbol"),
                           _last_occurrences(entries).alias("_last"))
    ex = staged.select(*keep, "symbol", F.explode("_last").alias("_e"))
    names = dict(zip(ARRAY_FIELDS[1:], PROVIDER_BAR_FIELDS))
    return ex.select(*keep, F.col("_e.p").cast("int").alias("pos"), "symbol",
                     F.col("_e.k").alias("timeseries"),
                     *[F.col("_e.v")[src].alias(dst) for dst, src in names.items()])


def accepted_responses(responses: DataFrame) -> DataFrame:
    from barflow.operators.filtering import accepted
    return accepted(classify_responses(responses))


def flatten_series(responses: DataFrame) -> DataFrame:
    """One text row per distinct bar time of each accepted document (both series)."""
    ok = accepted_responses(responses)
    return document_entries(ok, F.col("body"), F.col("series"), keep=("response_id",))


def pack_documents(responses: DataFrame, keep: tuple[str, ...] = ("response_id",)) -> DataFrame:
    """One packed message per accepted intraday document with at least one bar: its
    symbol and six position-aligned arrays in document order.

    Packing works on the document's own entry array, so it needs no grouping: a message
    is exactly the flattened rows of its response, put back in position order.
    """
    ok = accepted_responses(responses.filter(F.col("series") == "intraday"))  # others are not decoded
    doc =F.from_json(F.col("body"), PROVIDER_DOCUMENT)
    key = SERIES_KEYS["intraday"]
    staged = ok.select(*keep, doc.alias("_doc"))
    last = _last_occurrences(F.map_entries(F.col("_doc")[key]))
    by_pos = F.array_sort(F.transform(last, lambda e: F.struct(e["p"].alias("p"), e["k"].alias("k"), e["v"].alias("v"))))
    staged = staged.select(*keep, _document_symbol(F.col("_doc")).alias("symbol"),
                           by_pos.alias("_bars")).filter(F.size("_bars") > 0)
    names = dict(zip(ARRAY_FIELDS[1:], PROVIDER_BAR_FIELDS))
    arrays = [F.transform("_bars", lambda e: e["k"]).alias("timeseries")]
    arrays += [F.transform("_bars", _field_of("v", src)).alias(dst) for dst, src in names.items()]
    return staged.select(*keep, "symbol", *arrays)


def capture_names(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Archive object name and daily file name of each accepted capture, built from the
    UTC capture time (to the second) and the requested symbol, trimmed and upper-cased."""
    sym = clean_symbol(F.col("symbol"))
    ok = accepted_responses(responses)
    return ok.select(
        "response_id", *keep,
        utc_date(F.col("captured_at")).alias("capture_date"),
        F.concat(F.lit("raw_market-data/"), utc_format(F.col("captured_at"), "yyyyMMdd-HHmmss"),
                 F.lit("-"), sym, F.lit(".json")).alias("archive_name"),
        F.concat(F.lit("data_"), sym, F.lit("_"), utc_format(F.col("captured_at"), "yyyyMMddHHmmss"),
                 F.lit(".json")).alias("file_name"))


RESPONSE_COLUMNS = ("response_id", "series", "status", "body", "error", "captured_at")


def latest_response_per_symbol(universe: DataFrame, responses: DataFrame, series: str) -> DataFrame:
    """For every universe symbol, its latest response of ``series`` (by capture time,
    then response id); a symbol without one gets NULL response columns and error
    'no_response'.  Failed responses are returned as they are."""
    rs = responses.filter(F.col("series") == series).withColumn("_sym", clean_symbol(F.col("symbol")))
    order = F.struct("captured_at", "response_id")
    latest = rs.groupBy("_sym").agg(F.max_by(F.struct(*RESPONSE_COLUMNS), order).alias("_r"))
    joined = universe.select("symbol").join(latest, universe["symbol"] == latest["_sym"], "left")
    return joined.select(
        "symbol",
        *[F.col(f"_r.{c}").alias(c) for c in ("response_id", "series", "status", "body")],
        F.when(F.col("_r").isNull(), F.lit("no_response")).otherwise(F.col("_r.error")).alias("error"),
        F.col("_r.captured_at").alias("captured_at"))


def capture_universe(listings: DataFrame) -> DataFrame:
    """Symbols the capture jobs fetch: tracked and active listings."""
    return listings.filter(F.col("tracked") & (F.col("status") == "Active")).select("symbol")


# ---------------------------------------------------------------------------
# SQL restatements (DuckDB dialect, tables as views by name) used to check the above.

RESPONSE_CLASSIFICATION_SQL = """
WITH keyed AS (
  SELECT *, CASE series WHEN 'intraday' THEN 'Time Series (5min)'
                        WHEN 'daily' THEN 'Time Series (Daily)' END AS series_key
  FROM quote_responses),
classified AS (
  SELECT *,
    CASE WHEN status IS NULL THEN 'transport_error'
         WHEN status <> 200 THEN 'http_status'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed_json'
         WHEN series_key IS NULL
              OR json_type(body, '$."' || series_key || '"') IS DISTINCT FROM 'OBJECT' THEN 'missing_series'
    END AS reason
  FROM keyed)
SELECT *,
  CASE WHEN reason IS NULL
       THEN CAST(len(list_distinct(json_keys(body, '$."' || series_key || '"'))) AS INTEGER) END AS bar_count
FROM classified
"""

FILTER_STATUS_SQL = """
SELECT response_id, status,
       coalesce(status = 200, false) AS passed,
       CASE WHEN status IS NULL THEN 'transport_error' WHEN status <> 200 THEN 'http_status' END AS reason
FROM quote_responses
"""

FILTER_SERIES_KEY_SQL = f"""
SELECT response_id, symbol, series, reason, bar_count
FROM ({RESPONSE_CLASSIFICATION_SQL})
"""

CAPTURE_NAME_SQL = f"""
SELECT response_id,
       CAST(captured_at AT TIME ZONE 'UTC' AS DATE) AS capture_date,
       'raw_market-data/' || strftime(captured_at AT TIME ZONE 'UTC', '%Y%m%d-%H%M%S') || '-'
         || upper(trim(symbol)) || '.json' AS archive_name,
       'data_' || upper(trim(symbol)) || '_' || strftime(captured_at AT TIME ZONE 'UTC', '%Y%m%d%H%M%S')
         || '.json' AS file_name
FROM ({RESPONSE_CLASSIFICATION_SQL})
WHERE reason IS NULL
"""


def latest_response_sql(series: str) -> str:
    return f"""
WITH universe AS (SELECT symbol FROM listings WHERE tracked AND status = 'Active'),
ranked AS (
  SELECT *, upper(trim(symbol)) AS sym,
         row_number() OVER (PARTITION BY upper(trim(symbol)) ORDER BY captured_at DESC, response_id DESC) AS rk
  FROM quote_responses WHERE series = '{series}')
SELECT u.symbol, r.response_id, r.series, r.status, r.body,
       CASE WHEN r.response_id IS NULL THEN 'no_response' ELSE r.error END AS error, r.captured_at
FROM universe u LEFT JOIN ranked r ON r.sym = u.symbol AND r.rk = 1
"""


SOURCE_INTRADAY_SQL = latest_response_sql("intraday")
SOURCE_DAILY_SQL = latest_response_sql("daily")
