"""Topic replay: all retained records, or a consumer group's records from its last
committed offsets, decoded without a schema, with progress committed afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.functions.json import parse_variant
from barflow.session import apply_json_settings


def replay(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct record with its value as UTF-8 text (NULL when not valid UTF-8)
    and whether that text is one complete JSON value; ``keep`` names more columns."""
    apply_json_settings(records.sparkSession)
    text = F.col("value").cast("string")
    valid = F.when(F.is_valid_utf8(text), text)
    staged = records.select("partition", "offset", F.col("timestamp").alias("msg_time"), valid.alias("text"), *keep)
    return staged.withColumn("ok", F.coalesce(parse_variant(F.col("text")).isNotNull(), F.lit(False)))


def resume_points(commits: DataFrame, records: DataFrame, group_id: str) -> DataFrame:
    """Per topic partition, the offset a group resumes from: its latest commit (by
    commit time, then the greater offset), or the partition's first offset."""
    mine = commits.filter(F.col("group_id") == group_id)
    committed = mine.groupBy("partition").agg(
        F.max_by("committed_offset", F.struct("committed_at", "committed_offset")).alias("committed"))
    first = records.groupBy("partition").agg(F.min("offset").alias("first_offset"))
    return (first.join(committed, "partition", "left")
            .select("partition", F.coalesce("committed", "first_offset").alias("resume_at")))


def consume(records: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Records at or after the group's resume point of their partition, decoded as in
    ``replay``, with their topic; malformed records count as consumed, too."""
    points = resume_points(commits, records, group_id)
    todo = records.join(points, "partition").filter(F.col("offset") >= F.col("resume_at")).drop("resume_at")
    return replay(todo, keep=("topic",))


def progress(consumed: DataFrame, group_id: str, member_id: str) -> DataFrame:
    """Commit rows recording the next offset to read in every consumed partition."""
    return consumed.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset")).select(
        F.lit(group_id).alias("group_id"), "topic", "partition", "committed_offset",
        F.current_timestamp().alias("committed_at"), F.lit(member_id).alias("member_id"))


def commit(consumed: DataFrame, group_id: str, member_id: str, path: str) -> None:
    """Append the group's progress to a commit log after the records are processed."""
    progress(consumed, group_id, member_id).write.mode("append").parquet(path)
