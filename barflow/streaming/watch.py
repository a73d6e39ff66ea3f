"""Live watches over the message topic: symbols that fall silent, messages nobody archived.

Both streams store small summaries, a folder for each batch, and alerts are worked out from
these whenever they are asked for.  A late record only adds to the summaries, so it can undo
an alert, and neither arrival order nor batch boundaries nor restarts change the result.

Both rest on slots of time.  Two moments in one slot are closer than its width, so of each
slot only the first and the last moment matter.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.operators import messages as M
from barflow.operators.filtering import accepted
from barflow.sources.tables import read_written
from barflow.streaming.ingest import start, stream_id, write_stream

SILENCE = timedelta(days=4)  # longer than a long weekend
ARCHIVE_DELAY = timedelta(hours=1)
SLOT = timedelta(hours=1)
SEEN_SCHEMA = "symbol string, slot bigint, first timestamp, last timestamp"
MESSAGE_SCHEMA = "partition int, offset bigint, msg_time timestamp, symbol string, content string"
COPY_SCHEMA = "content string, last_modified timestamp"


def _micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def _slot(time: str, width: timedelta) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(_micros(width))).cast("bigint")


def _later(time: str, span: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(time) + F.lit(_micros(span)))


# ---------------------------------------------------------------------------
# Symbols that stop sending

def follow_symbols(records: DataFrame, path: str, checkpoint: str, after_batch: Callable[[DataFrame], None] | None = None,
                   processing_time: str | None = None) -> StreamingQuery:
    """Stream topic records and store below ``path`` when each symbol's messages were sent:
    the first and last time in every hour.  Rejected records count under no symbol.

    ``after_batch`` is called with everything stored so far once a batch is in, for example to
    refresh the alerts: ``lambda seen: silences(seen, universe).write...``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = M.decoded_messages(batch).groupBy("symbol", _slot("msg_time", SLOT).alias("slot")).agg(
            F.min("msg_time").alias("first"), F.max("msg_time").alias("last"))
        seen.write.mode("overwrite").parquet(f"{path}/stream={stream_id(spark, checkpoint)}/batch={batch_id}")
        if after_batch:
            after_batch(read_seen(spark, path))

    return start(records.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint), processing_time)


def read_seen(spark: SparkSession, path: str) -> DataFrame:
    return read_written(spark, SEEN_SCHEMA, path).select("symbol", "slot", "first", "last")


def silences(seen: DataFrame, universe: DataFrame, limit: timedelta = SILENCE) -> DataFrame:
    """One row per silence of a symbol in ``universe``: ``last_seen``, ``alert_at`` (``limit``
    later) and ``resumed_at``, NULL while it lasts.

    A silence is a gap of more than ``limit``, at least an hour, between one message and the
    next, or else the latest record of any symbol.  A symbol that never sent has none."""
    if limit < SLOT:
        raise ValueError("the limit must be an hour or more")
    newest = seen.agg(F.max("last")).first()[0]
    slots = (seen.join(universe.select("symbol").distinct(), "symbol", "left_semi")
             .groupBy("symbol", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    following = F.lead("first").over(Window.partitionBy("symbol").orderBy("slot"))  # a row for each hour at most
    gaps = slots.select("symbol", F.col("last").alias("last_seen"), _later("last", limit).alias("alert_at"), following.alias("resumed_at"))
    return gaps.filter(F.coalesce("resumed_at", F.lit(newest)) > F.col("alert_at"))


# ---------------------------------------------------------------------------
# Messages without an archived copy

def _content() -> Column:
    """What two copies of a message share: a digest of symbol and arrays, NULLs included."""
    return F.sha2(F.to_json(F.struct(*M.MESSAGE_FIELDS), {"ignoreNullFields": "false"}), 256)


def follow_archive(records: DataFrame, blobs: DataFrame, root: str, checkpoint: str) -> None:
    """Stream topic records and archived blobs, each from where its last run stopped, and
    store below ``root`` what identifies their content.  Undecodable ones are left out."""
    messages = M.accepted_messages(records).select("partition", "offset", "msg_time", "symbol", _content().alias("content"))
    copies = accepted(M.decode_messages(blobs, value_col="data")).select(_content().alias("content"), "last_modified")
    write_stream(messages, f"{root}/messages", f"{checkpoint}/messages")
    write_stream(copies, f"{root}/copies", f"{checkpoint}/copies")


def read_followed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (read_written(spark, MESSAGE_SCHEMA, f"{root}/messages"), read_written(spark, COPY_SCHEMA, f"{root}/copies"))


def unarchived(messages: DataFrame, copies: DataFrame, limit: timedelta = ARCHIVE_DELAY) -> DataFrame:
    """Messages of which no copy was stored within ``limit`` before or after they were sent.

    Copies are summed up by slots of that width: one in a message's own slot is near enough,
    and of the slots beside it only the nearest copy matters.  Each message so meets one row,
    however often its content was archived."""
    stored = copies.groupBy("content", _slot("last_modified", limit).alias("slot")).agg(
        F.min("last_modified").alias("first"), F.max("last_modified").alias("last"))
    none = F.lit(None).cast("timestamp")
    beside = F.explode(F.array(
        F.struct(F.col("slot"), F.lit(True).alias("inside"), none.alias("before"), none.alias("after")),
        F.struct((F.col("slot") + 1).alias("slot"), F.lit(False).alias("inside"), F.col("last").alias("before"), none.alias("after")),
        F.struct((F.col("slot") - 1).alias("slot"), F.lit(False).alias("inside"), none.alias("before"), F.col("first").alias("after"))))
    near = (stored.select("content", beside.alias("_s")).groupBy("content", F.col("_s.slot").alias("slot"))
            .agg(F.max("_s.inside").alias("inside"), F.max("_s.before").alias("before"), F.min("_s.after").alias("after")))
    found = messages.withColumn("slot", _slot("msg_time", limit)).join(near, ["content", "slot"], "left")
    archived = (F.col("inside") | (_later("before", limit) >= F.col("msg_time")) | (F.col("after") <= _later("msg_time", limit)))
    return (found.filter(~F.coalesce(archived, F.lit(False))).select("partition", "offset", "msg_time", "symbol")
            .dropDuplicates(["partition", "offset"]))
