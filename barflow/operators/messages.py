"""Topic messages: decode, validate, unpack and re-encode.

A message is one JSON object ``{"symbol": S, "timeseries": [...], "open": [...],
"high": [...], "low": [...], "close": [...], "volume": [...]}``: six position-aligned
arrays of text, one element per bar.  All of these transforms are per-row expressions
(no shuffle), so they serve batch and streaming input alike.
"""

from __future__ import annotations

import json
import math
import re
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.functions import json as J
from barflow.functions.text import btrim_brackets, clean_symbol, strip_quotes_and_spaces
from barflow.schemas import ARRAY_FIELDS, MESSAGE
from barflow.session import apply_json_settings

MESSAGE_FIELDS = ("symbol",) + ARRAY_FIELDS
REJECT_REASONS = ("null_value", "invalid_utf8", "malformed_json", "wrong_shape", "missing_field")


def message_reason(value: Column, text: Column, v: Column, parsed: Column) -> Column:
    """Why a record value is not a well-formed message, or NULL when it is.

    The first that applies: null_value, invalid_utf8, malformed_json, wrong_shape (not
    an object, symbol not a string, or an array field not an array), missing_field (a
    field absent or JSON null).  ``v`` is the value's variant and ``parsed`` its
    ``from_json`` struct, in which a field of the wrong type is NULL.
    """
    present = {f: J.field_present(v, f) for f in MESSAGE_FIELDS}
    wrong = ~J.text_is_object(text)
    wrong = wrong | (present["symbol"] & (F.schema_of_variant(J.field_variant(v, "symbol")) != "STRING"))
    for f in ARRAY_FIELDS:
        wrong = wrong | (present[f] & parsed[f].isNull())
    missing = F.lit(False)
    for f in MESSAGE_FIELDS:
        missing = missing | ~present[f]
    return (F.when(value.isNull(), "null_value")
            .when(~F.is_valid_utf8(text), "invalid_utf8")
            .when(v.isNull(), "malformed_json")
            .when(wrong, "wrong_shape")
            .when(missing, "missing_field"))


# A number outside any string, after all that comes before it; and a quick sign of one.
_BARE_NUMBER = (r'\G((?:[^0-9"-]*+"[^"\\]*+(?:\\.[^"\\]*+)*+")*+[^0-9"-]*+)'
                r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-])")
_MAY_HOLD_NUMBER = r'[\[,]\s*-?[0-9]|":\s*-?[0-9]'


def quote_numbers(text: Column) -> Column:
    """JSON text with its numbers turned into strings, so that they keep their digits."""
    return F.when(text.rlike(_MAY_HOLD_NUMBER), F.regexp_replace(text, _BARE_NUMBER, '$1"$2"')).otherwise(text)


def decode_messages(records: DataFrame, value_col: str = "value", clean: bool = True) -> DataFrame:
    """Decode record values into the seven message fields with a declared schema.

    Adds ``symbol`` (trimmed, upper-cased), the six arrays of text and ``reason``
    (NULL when accepted).  Rejected rows keep NULL fields.  Number elements keep their
    JSON text and JSON null elements become NULL.  Other columns pass through.
    ``clean=False`` keeps the symbol exactly as written.
    """
    apply_json_settings(records.sparkSession)
    staged = (records.withColumn("_text", F.col(value_col).cast("string"))
              .withColumn("_v", J.parse_variant(F.col("_text")))
              .withColumn("_m", F.from_json(quote_numbers(F.col("_text")), MESSAGE)))
    staged = staged.withColumn(
        "reason", message_reason(F.col(value_col), F.col("_text"), F.col("_v"), F.col("_m")))
    ok = F.col("reason").isNull()
    cols = [F.col(c) for c in records.columns if c not in MESSAGE_FIELDS]
    symbol = clean_symbol(F.col("_m.symbol")) if clean else F.col("_m.symbol")
    cols.append(F.when(ok, symbol).alias("symbol"))
    cols += [F.when(ok, F.col(f"_m.{f}")).alias(f) for f in ARRAY_FIELDS]
    cols.append(F.col("reason"))
    return staged.select(*cols)


def json_decode(records: DataFrame) -> DataFrame:
    """Every record with its decoded fields and rejection reason."""
    d = decode_messages(records)
    return d.select("partition", "offset", F.col("timestamp").alias("msg_time"),
                    "symbol", *ARRAY_FIELDS, "reason")


def classify_records(records: DataFrame) -> DataFrame:
    """Accepted or rejected with reason, for every record; nothing is dropped."""
    text = F.col("key").cast("string")
    d = decode_messages(records)
    return d.select("partition", "offset",
                    F.when(F.is_valid_utf8(text), text).alias("key_text"),
                    F.col("reason").isNull().alias("accepted"), "reason")


def accepted_messages(records: DataFrame, clean: bool = True) -> DataFrame:
    """Decoded messages of accepted records, with their record position and time."""
    from barflow.operators.filtering import accepted
    return accepted(decoded_messages(records, clean)).drop("reason")


def decoded_messages(records: DataFrame, clean: bool = True) -> DataFrame:
    """Every record decoded, with ``reason``; rejected records have NULL arrays, so
    exploding them yields no bars.  Unpacking from here instead of from the filtered
    messages keeps the optimiser from evaluating the decoder a second time in a pushed
    down filter."""
    d = decode_messages(records, clean=clean)
    return d.select("partition", "offset", F.col("timestamp").alias("msg_time"),
                    "symbol", *ARRAY_FIELDS, "reason")


def longest_array(*cols: Column) -> Column:
    return F.greatest(*[F.coalesce(F.size(c), F.lit(0)) for c in cols])


def project_message(messages: DataFrame) -> DataFrame:
    """Message fields as top-level columns with the record position as its sequence."""
    return messages.select(
        F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        "msg_time", "symbol", *ARRAY_FIELDS,
        longest_array(*[F.col(f) for f in ARRAY_FIELDS]).cast("int").alias("bar_count"))


def zip_bars(messages: DataFrame) -> DataFrame:
    """The six arrays aligned by position into one array of bar records; shorter arrays
    are padded with NULL."""
    zipped = F.arrays_zip(*[F.col(f) for f in ARRAY_FIELDS])
    return messages.select("partition", "offset", "symbol", zipped.alias("bars"))


def explode_bars(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "msg_time")) -> DataFrame:
    """One text row per bar position of each message, with ``pos`` (0-based)."""
    zipped = F.arrays_zip(*[F.coalesce(F.col(f), F.array().cast("array<string>")).alias(f)
                            for f in ARRAY_FIELDS])
    exploded = messages.select("symbol", *keep, F.posexplode(zipped).alias("pos", "_b"))
    return exploded.select("symbol", *keep, F.col("pos").cast("int").alias("pos"),
                           *[F.col(f"_b.{f}").alias(f) for f in ARRAY_FIELDS])


def encode_messages(packed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """JSON text of each packed message, with every field present (NULL as null)."""
    body = F.to_json(F.struct(*[F.col(f) for f in MESSAGE_FIELDS]),
                     {"ignoreNullFields": "false"})
    return packed.select(*keep, body.alias("value"))


# ---------------------------------------------------------------------------
# Messages stored as text columns (the consumer's seven-string snapshot)

def parse_array_text(c: Column) -> Column:
    """The array held by a JSON array text, elements as text; NULL when the text is not
    a JSON array."""
    v = J.parse_variant(c)
    is_array = F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))
    return F.when(is_array, F.from_json(quote_numbers(c), T.ArrayType(T.StringType())))


def parse_snapshot(snapshot: DataFrame) -> DataFrame:
    """Each snapshot row with its six array texts turned back into arrays."""
    apply_json_settings(snapshot.sparkSession)
    return snapshot.select("symbol", *[parse_array_text(F.col(f)).alias(f) for f in ARRAY_FIELDS])


def split_array_text(snapshot: DataFrame, field: str = "close") -> DataFrame:
    """The consumer's comma split of one array text, one row per element.

    ``row_pos`` is the snapshot row's own, ``elem_pos`` the element's 0-based position;
    ``value`` is the element without surrounding quotes and spaces.
    """
    parts = F.split(btrim_brackets(F.col(field)), ",")
    ex = snapshot.select("row_pos", F.posexplode(parts).alias("elem_pos", "element"))
    return ex.select("row_pos", F.col("elem_pos").cast("int"), "element",
                     strip_quotes_and_spaces(F.col("element")).alias("value"))


# ---------------------------------------------------------------------------
# Schemaless decoding

def _compact_json(texts: pd.Series) -> pd.Series:
    mark = uuid.uuid4().hex  # goes before numbers beyond a double's range, which keep their text

    def number(text):
        value = float(text)
        return value if math.isfinite(value) else mark + text

    decoder = json.JSONDecoder(parse_float=number)

    def one(s):
        if s is None:
            return None
        try:
            value, _ = decoder.raw_decode(s.lstrip(" \t\n\r"))
        except ValueError:
            return None
        out = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        return re.sub(f'"{mark}([^"]*)"', r"\1", out) if mark in out else out

    return texts.map(one)


compact_json = F.pandas_udf(_compact_json, T.StringType())


def decode_dynamic(records: DataFrame) -> DataFrame:
    """Each record value decoded as any JSON value: its kind, compact re-serialisation
    (keys in first-appearance order, a repeated key's last value) and key count."""
    apply_json_settings(records.sparkSession)
    text = F.col("value").cast("string")
    staged = (records.select("partition", "offset", "timestamp",
                             F.when(F.is_valid_utf8(text), text).alias("_text"))
              .withColumn("_v", J.parse_variant(F.col("_text")))
              .withColumn("kind", J.json_kind(F.col("_text"), F.col("_v"))))
    return staged.select(
        "partition", "offset",
        "kind",
        F.when(F.col("kind").isNotNull(), compact_json(F.col("_text"))).alias("doc"),
        F.when(F.col("kind") == "object", J.object_key_count(F.col("_v"))).cast("int").alias("field_count"))


# ---------------------------------------------------------------------------
# SQL restatements (DuckDB dialect, tables as views by name) used to check the above.

def _array_text_sql(col: str) -> str:
    return (f"CASE WHEN json_valid({col}) AND json_type({col}) = 'ARRAY' "
            f"THEN from_json({col}, '[\"VARCHAR\"]') END")


PARSE_ARRAY_TEXT_SQL = "SELECT symbol, " + ", ".join(
    f"{_array_text_sql(c)} AS {c}" for c in ARRAY_FIELDS) + " FROM topic_snapshot"
