"""Declared schemas of every input and of the canonical intermediate tables.

Nothing in the package infers a schema: sources are read with these, and JSON text is
decoded with these.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 4)

LISTINGS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("asset_type", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("ipo_date", T.DateType()),
    T.StructField("status", T.StringType()),
    T.StructField("tracked", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

QUOTE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("interval", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("elapsed_ms", T.IntegerType()),
])

# The columns of Spark's Kafka source; the offline topic stand-in has the same layout.
TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

OFFSET_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("member_id", T.StringType()),
])

BLOB_ARCHIVE = T.StructType([
    T.StructField("blob_url", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("content_length", T.LongType()),
    T.StructField("last_modified", T.TimestampType()),
])

DAILY_DUMPS = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])

TOPIC_SNAPSHOT = T.StructType(
    [T.StructField(c, T.StringType())
     for c in ("symbol", "timeseries", "open", "high", "low", "close", "volume")])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

INDEX_LEVELS = T.StructType([
    T.StructField("level_id", T.LongType()),
    T.StructField("index_code", T.StringType()),
    T.StructField("quoted_at", T.TimestampType()),
    T.StructField("level", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

NEWS_EVENTS = T.StructType([
    T.StructField("news_id", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("headline", T.StringType()),
    T.StructField("symbols", T.ArrayType(T.StringType())),
])

TABLES = {
    "listings": LISTINGS,
    "quote_responses": QUOTE_RESPONSES,
    "market_topic": TOPIC_RECORDS,
    "offset_commits": OFFSET_COMMITS,
    "blob_archive": BLOB_ARCHIVE,
    "daily_dumps": DAILY_DUMPS,
    "topic_snapshot": TOPIC_SNAPSHOT,
    "events": EVENTS,
    "index_levels": INDEX_LEVELS,
    "news_events": NEWS_EVENTS,
}

# The six parallel arrays of a packed message, in message order.
ARRAY_FIELDS = ("timeseries", "open", "high", "low", "close", "volume")
PRICE_FIELDS = ("open", "high", "low", "close")

# A packed message as it travels on the topic: a symbol and six aligned arrays of text.
MESSAGE = T.StructType(
    [T.StructField("symbol", T.StringType())]
    + [T.StructField(c, T.ArrayType(T.StringType())) for c in ARRAY_FIELDS])

# The five text fields of one bar inside a provider document, in document order.
PROVIDER_BAR_FIELDS = ("1. open", "2. high", "3. low", "4. close", "5. volume")
PROVIDER_BAR = T.StructType([T.StructField(f, T.StringType()) for f in PROVIDER_BAR_FIELDS])

# Top-level keys of the provider's intraday and daily documents.
SERIES_KEYS = {"intraday": "Time Series (5min)", "daily": "Time Series (Daily)"}

PROVIDER_DOCUMENT = T.StructType([
    T.StructField("Meta Data", T.StructType([T.StructField("2. Symbol", T.StringType())])),
    T.StructField(SERIES_KEYS["intraday"], T.MapType(T.StringType(), PROVIDER_BAR)),
    T.StructField(SERIES_KEYS["daily"], T.MapType(T.StringType(), PROVIDER_BAR)),
])

# Typed bars: one row per accepted bar version, with the record that carried it.
BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("open", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("close", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("pos", T.IntegerType()),
])

# Text format of bar times inside messages and provider documents.
VALUE_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
