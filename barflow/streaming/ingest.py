"""Topic ingestion: records to typed bars and a quarantine, through checkpointed sinks.

A micro-batch may be replayed after a failure, so every write is idempotent: the file
sink commits each batch once through its log, and ``foreachBatch`` writers overwrite a
folder named after the stream and the batch id.  A record re-read from the source (the same topic,
partition and offset) yields the same rows, so readers drop such copies by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.operators import bars as B
from barflow.operators import messages as M
from barflow.schemas import ARRAY_FIELDS, BARS

BAR_KEY = ["partition", "offset", "pos"]
QUARANTINE_SCHEMA = "partition int, offset bigint, pos int, reason string"


def bars_of_records(records: DataFrame) -> DataFrame:
    """Typed bars (every accepted version) of a batch or stream of topic records."""
    return B.accepted_bars(M.decoded_messages(records))


def run_until_drained(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` to process all input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The lasting id of the stream that a checkpoint belongs to.  Batch ids start at 0
    with each new checkpoint, so only together do they name a batch."""
    return spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]


def start(writer, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream writer: with ``processing_time`` (e.g. '1 minute') it keeps running
    and the query is returned; without, it processes all available input and stops."""
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return run_until_drained(writer.trigger(availableNow=True).start())


def write_stream(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a file table with exactly-once commits (see ``start``)."""
    return start(df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
                 .outputMode("append"), processing_time)


def read_bar_table(spark: SparkSession, path: str) -> DataFrame:
    """Bars written by a stream, one row per (partition, offset, pos)."""
    return spark.read.schema(BARS).parquet(path).dropDuplicates(BAR_KEY)


def drain_to_bars(spark: SparkSession, records: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Stream records to a bar table until no input is left, then read it back."""
    write_stream(bars_of_records(records).select(*BARS.fieldNames()), table, checkpoint)
    return read_bar_table(spark, table)


def ingest_with_quarantine(spark: SparkSession, records: DataFrame, root: str, checkpoint: str,
                           processing_time: str | None = None) -> StreamingQuery:
    """Decode each micro-batch once; append accepted bars to ``root/bars`` and rejected
    records and bars, with reason, to ``root/quarantine``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"stream={stream_id(spark, checkpoint)}/batch={batch_id}"
        decoded = M.decode_messages(batch).persist()
        try:
            rejected = decoded.filter(F.col("reason").isNotNull()).select(
                "partition", "offset", F.lit(None).cast("int").alias("pos"), "reason")
            ok = decoded.filter(F.col("reason").isNull()).select(
                "partition", "offset", F.col("timestamp").alias("msg_time"), "symbol", *ARRAY_FIELDS)
            typed = B.type_bars(M.explode_bars(ok))
            bad = typed.filter(F.col("reason").isNotNull()).select("partition", "offset", "pos", "reason")
            good = typed.filter(F.col("reason").isNull()).select(*BARS.fieldNames())
            good.write.mode("overwrite").parquet(f"{root}/bars/{name}")
            rejected.unionByName(bad).write.mode("overwrite").parquet(f"{root}/quarantine/{name}")
        finally:
            decoded.unpersist()

    return start(records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint),
                 processing_time)


def read_ingested(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The bar table and the quarantine written by ``ingest_with_quarantine``."""
    bars = spark.read.parquet(f"{root}/bars").select(*BARS.fieldNames()).dropDuplicates(BAR_KEY)
    quarantine = (spark.read.parquet(f"{root}/quarantine").select("partition", "offset", "pos", "reason")
                  .dropDuplicates(["partition", "offset", "pos", "reason"]))
    return bars, quarantine


def scan_topic(spark: SparkSession, records: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Every record with key, value and position, read back once per (partition,
    offset)."""
    out = records.select("partition", "offset", F.col("timestamp").alias("msg_time"), "key", "value")
    write_stream(out, table, checkpoint)
    return (spark.read.schema("partition int, offset bigint, msg_time timestamp, key binary, value binary")
            .parquet(table).dropDuplicates(["partition", "offset"]))


def message_table(spark: SparkSession, records: DataFrame, name: str, path: str, checkpoint: str) -> DataFrame:
    """Append accepted messages (as ``project_message``) to a named table that batch
    queries can read, and return it with each message once."""
    out = M.project_message(M.accepted_messages(records))
    run_until_drained(out.writeStream.format("parquet").option("path", path)
                      .option("checkpointLocation", checkpoint).outputMode("append")
                      .trigger(availableNow=True).toTable(name))
    return spark.table(name).dropDuplicates(["msg_partition", "msg_offset"])


def preview_stream(df: DataFrame, n: int = 20, checkpoint: str | None = None) -> StreamingQuery:
    """Print up to ``n`` rows of every micro-batch, untruncated, on the console (for
    watching a stream while developing; returns the running query)."""
    writer = (df.writeStream.format("console").option("numRows", n).option("truncate", "false")
              .outputMode("append"))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
