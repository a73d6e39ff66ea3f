"""Board of market indices: daily moves kept up to date as levels stream in.

Levels are merged into a table keyed by index and time.  The board of one row per index and day
is worked out from it after every batch, so late levels and corrections count for the following
day's move, too.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barflow.functions.numbers import parse_price
from barflow.functions.text import clean_symbol
from barflow.functions.time import new_york_time
from barflow.streaming.upsert import KeyedTable, merge_stream

THRESHOLD = Decimal("0.01")


def level_table(path: str) -> KeyedTable:
    """The level of an index at each time it was quoted, the last correction counting."""
    return KeyedTable(path=path, keys=("index_code", "quoted_at"), order=lambda: [F.col("received_at"), F.col("level_id")],
                      schema="index_code string, quoted_at timestamp, level decimal(18,4), received_at timestamp, level_id bigint",
                      part=lambda: F.to_date(new_york_time(F.col("quoted_at"))))


def valid_levels(levels: DataFrame) -> DataFrame:
    """Levels as numbers; rows without an index, a time or a level above zero are left out."""
    typed = levels.withColumn("index_code", clean_symbol(F.col("index_code"))).withColumn("level", parse_price(F.col("level")))
    return typed.filter((F.col("level") > 0) & F.col("quoted_at").isNotNull() & F.col("index_code").isNotNull())


def index_moves(levels: DataFrame, threshold: Decimal = THRESHOLD) -> DataFrame:
    """One row per index and New York day: the last level, that of the day before, the move
    between them, and ``alert_at``, the first time in the day at which the index stood at least
    ``threshold`` away from the day before."""
    quotes = levels.withColumn("day", F.to_date(new_york_time(F.col("quoted_at"))))
    closes = quotes.groupBy("index_code", "day").agg(F.max(F.struct("quoted_at", "level")).alias("_last")).select(
        "index_code", "day", F.col("_last.quoted_at").alias("last_at"), "_last.level")
    closes = closes.withColumn("previous", F.lag("level").over(Window.partitionBy("index_code").orderBy("day")))  # a row a day
    moved = F.abs(F.col("level") - F.col("previous")) >= F.lit(threshold) * F.col("previous")
    alerts = (quotes.select("index_code", "day", "quoted_at", "level").join(closes.select("index_code", "day", "previous"), ["index_code", "day"])
              .filter(moved).groupBy("index_code", "day").agg(F.min("quoted_at").alias("alert_at")))
    move = F.col("level").cast("double") / F.col("previous").cast("double") - 1
    return closes.join(alerts, ["index_code", "day"], "left").select(
        "index_code", "day", "last_at", "level", "previous", move.alias("move"), "alert_at")


def follow_indices(levels: DataFrame, root: str, checkpoint: str, on_board: Callable[[DataFrame], None] | None = None,
                   processing_time: str | None = None) -> StreamingQuery:
    """Merge a stream of levels into the table below ``root`` (see ``ingest.start``).  After
    every batch ``on_board`` is given the refreshed board, for example to store or show it."""
    refresh = (lambda spark: on_board(read_board(spark, root))) if on_board else None
    return merge_stream(valid_levels(levels), level_table(f"{root}/levels"), checkpoint, processing_time, refresh)


def read_board(spark: SparkSession, root: str, threshold: Decimal = THRESHOLD) -> DataFrame:
    """The board as of the last batch; without rows before the first valid level."""
    return index_moves(level_table(f"{root}/levels").read(spark), threshold)
