"""Bursts of messages: producers that retry or publish too often.

The stream stores when each message was sent and a digest of its bytes.  Bursts are worked out
from these on demand, so late records extend or join them, and neither arrival order nor
restarts change the result.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.operators import messages as M
from barflow.operators.filtering import accepted
from barflow.sources.tables import read_written
from barflow.streaming.ingest import write_stream

GAP = timedelta(minutes=10)
SENT_SCHEMA = "partition int, offset bigint, msg_time timestamp, symbol string, content string"


def follow_messages(records: DataFrame, path: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Stream topic records and store each accepted message's position, time, symbol and digest."""
    sent = accepted(M.decode_messages(records.withColumn("content", F.sha2("value", 256))))
    return write_stream(sent.select("partition", "offset", F.col("timestamp").alias("msg_time"), "symbol", "content"),
                        path, checkpoint, processing_time=processing_time)


def read_sent(spark: SparkSession, path: str) -> DataFrame:
    """The stored messages, records that were read twice counting once."""
    return read_written(spark, SENT_SCHEMA, path).dropDuplicates(["partition", "offset"])


def publishing_bursts(sent: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """One row per burst of two or more messages of a symbol, each less than ``gap`` after the
    one before: ``started_at``, ``ended_at``, ``messages``, and ``repeats``, the messages whose
    bytes another one of the burst has, too.

    Messages are first summed up in slots as wide as the gap.  Those of one slot always belong
    together, so only slots are put in order, however many messages a symbol sends."""
    width = F.lit(gap // timedelta(microseconds=1))
    slotted = sent.groupBy("symbol", F.floor(F.unix_micros("msg_time") / width).cast("bigint").alias("slot"), "content").agg(
        F.min("msg_time").alias("first"), F.max("msg_time").alias("last"), F.count("*").alias("messages"))
    slots = slotted.groupBy("symbol", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_time = Window.partitionBy("symbol").orderBy("slot")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time)) >= width
    burst = slots.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).select("symbol", "slot", F.sum("_new").over(in_time).alias("burst"))
    contents = slotted.join(burst, ["symbol", "slot"]).groupBy("symbol", "burst", "content").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("messages").alias("messages"))
    return (contents.groupBy("symbol", "burst").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("messages").alias("messages"),
        (F.sum("messages") - F.count("*")).alias("repeats")).filter("messages > 1").drop("burst"))
