"""The bar table as it stood at any past moment.

Messages revise bars, so a backtest that reads today's bars uses values nobody had at the
time.  The history keeps every value of a bar with the span in which it was the known one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.operators.bars import BAR_COLUMNS, VALUE_FIELDS, latest_version


def bar_validity(versions: DataFrame) -> DataFrame:
    """One row per value that a bar has had: ``known_from`` is the time of the message that
    brought it, ``known_to`` that of the next change (NULL while it holds).

    Of versions with one message time, the greatest partition, then offset, then the lowest
    position counts.  A version that repeats the values before it is no change; one that goes
    back to older values is.  Records read twice change nothing."""
    order = [F.col("partition"), F.col("offset"), -F.col("pos")]
    told = latest_version(versions, ["symbol", "ts", "msg_time"], order, VALUE_FIELDS)
    in_time = Window.partitionBy("symbol", "ts").orderBy("msg_time")  # the versions of one bar
    values = F.struct(*VALUE_FIELDS)
    changes = told.withColumn("_same", values.eqNullSafe(F.lag(values).over(in_time))).filter(~F.col("_same"))
    return changes.select(*BAR_COLUMNS, F.col("msg_time").alias("known_from"),
                          F.lead("msg_time").over(in_time).alias("known_to"))


def write_history(validity: DataFrame, path: str) -> DataFrame:
    """Store the history with a folder per bar day and return it read back.  Spark evens out
    the files by measured size, so that neither a busy day nor many quiet ones weigh on it."""
    (validity.withColumn("day", F.to_date("ts")).hint("rebalance", "day")
     .write.partitionBy("day").parquet(path))
    return validity.sparkSession.read.parquet(path)


def bars_at(history: DataFrame, moment: datetime) -> DataFrame:
    """The latest bars as they were known at ``moment``."""
    at = F.lit(moment)
    known = (F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))
    return history.filter(known).select(*BAR_COLUMNS)
