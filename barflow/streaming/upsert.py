"""Keyed tables fed by streams, batch by batch.

A batch is reduced to the latest row of each key and appended as plain Parquet, in a folder
named after stream and batch that a replayed batch writes again.  Reading takes the latest row
of each key, so the table depends neither on batch boundaries nor on which streams or runs
brought the rows, and merging rows again changes nothing.  Rows lie in a folder per bar day or
month (``part``), so that reading some of them does not touch the others.

Every batch adds files.  To start over with one file set, write what ``read`` gives to a new path.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.operators.bars import latest_version
from barflow.sources.tables import read_written
from barflow.streaming.ingest import start, stream_id


@dataclass(frozen=True)
class KeyedTable:
    path: str
    keys: Sequence[str]
    order: Callable[[], list[Column]]
    schema: str
    part: Callable[[], Column]

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_version(rows, [*self.keys, "part"], self.order(), [c for c in rows.columns if c not in (*self.keys, "part")])

    def append(self, rows: DataFrame, name: str) -> None:
        """Add rows under ``name``; the same name writes them again."""
        parted = rows.withColumn("part", F.coalesce(self.part().cast("string"), F.lit("none")))
        self._latest(parted).write.mode("overwrite").partitionBy("part").parquet(f"{self.path}/{name}")

    def read(self, spark: SparkSession, parts: Collection[str] | None = None) -> DataFrame:
        """The latest row of each key, only of the partitions named in ``parts`` when given."""
        stored = read_written(spark, f"{self.schema}, part string", self.path).drop("stream", "batch")
        return self._latest(stored if parts is None else stored.filter(F.col("part").isin(list(parts)))).drop("part")


def bar_table(path: str) -> KeyedTable:
    """Latest bar per (symbol, ts), partitioned by bar day."""
    return KeyedTable(
        path=path, keys=("symbol", "ts"),
        order=lambda: [F.col("msg_time"), F.col("partition"), F.col("offset"), -F.col("pos")],
        schema="symbol string, ts timestamp_ntz, open decimal(18,4), high decimal(18,4), low decimal(18,4), close decimal(18,4), "
               "volume bigint, msg_time timestamp, partition int, offset bigint, pos int",
        part=lambda: F.to_date(F.col("ts")))


def daily_bar_table(path: str) -> KeyedTable:
    """Latest daily bar per (symbol, day), partitioned by month."""
    return KeyedTable(
        path=path, keys=("symbol", "day"),
        order=lambda: [F.col("modified_at"), F.col("file_path")],
        schema="symbol string, day date, open decimal(18,4), high decimal(18,4), low decimal(18,4), close decimal(18,4), "
               "volume bigint, modified_at timestamp, file_path string",
        part=lambda: F.trunc(F.col("day"), "month"))


def merge_stream(stream: DataFrame, table: KeyedTable, checkpoint: str, processing_time: str | None = None,
                 after_batch: Callable[[SparkSession], None] | None = None) -> StreamingQuery:
    """Merge each micro-batch of a stream into ``table`` (see ``ingest.start``); then
    ``after_batch`` is called, for example to refresh what is derived from it."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table.append(batch, f"stream={stream_id(spark, checkpoint)}/batch={batch_id}")
        if after_batch:
            after_batch(spark)

    return start(stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint), processing_time)
