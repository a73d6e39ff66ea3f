"""The message topic.

On a cluster the topic is Kafka, read with Spark's Kafka source (the
``spark-sql-kafka-0-10`` package must be on the class path).  Offline, a folder of
Parquet files with the Kafka source's columns stands in for it; both give the same
DataFrame, so every downstream transform is transport-independent.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from barflow.schemas import TOPIC_RECORDS

RECORD_KEY = ["topic", "partition", "offset"]


@dataclass(frozen=True)
class TopicSpec:
    """Where the topic lives: ``bootstrap_servers`` and ``topic`` for Kafka, or ``path``
    of a folder (or file) of records for the offline stand-in."""

    topic: str = "marketdata"
    bootstrap_servers: str | None = None
    path: str | None = None
    options: dict = field(default_factory=dict)


def read_topic(spark: SparkSession, spec: TopicSpec, streaming: bool = False,
               starting_offsets: str = "earliest",
               max_records_per_trigger: int | None = None,
               max_files_per_trigger: int | None = None,
               min_partitions: int | None = None) -> DataFrame:
    """All retained records of the topic, from the earliest offset by default.

    A stream without a checkpoint would start at the latest offset and miss what was
    already published; callers always give a checkpoint location to the sink.
    ``min_partitions`` splits Kafka offset ranges so that a topic with few partitions
    (or one hot partition) is still read by many tasks; ``max_records_per_trigger``
    bounds a micro-batch, and with it the per-key groups of stateful operators.
    """
    if spec.bootstrap_servers:
        reader = spark.readStream if streaming else spark.read
        reader = (reader.format("kafka")
                  .option("kafka.bootstrap.servers", spec.bootstrap_servers)
                  .option("subscribe", spec.topic)
                  .option("startingOffsets", starting_offsets))
        if streaming and max_records_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_records_per_trigger)
        if min_partitions:
            reader = reader.option("minPartitions", min_partitions)
        for k, v in spec.options.items():
            reader = reader.option(k, v)
        return reader.load()
    if streaming:
        reader = spark.readStream.schema(TOPIC_RECORDS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(spec.path)
    return spark.read.schema(TOPIC_RECORDS).parquet(spec.path)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).  Re-read copies of a record are equal in
    every column, so any copy may be kept.  The aggregation combines copies map-side
    before the shuffle."""
    return records.dropDuplicates(RECORD_KEY)
