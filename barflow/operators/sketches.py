"""What bar volume is usual for a symbol, answered from small stored summaries.

Every symbol and day has a quantile sketch of its bar volumes.  Sketches of any days merge
into one of the whole range, so no bar is read again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRECISION = 400  # ranks are right to about 0.7 % of the volumes


def volume_summaries(bars: DataFrame) -> DataFrame:
    """``(symbol, day, bars, sketch)`` for each day on which a symbol has bars with a volume."""
    return (bars.filter(F.col("volume").isNotNull()).groupBy("symbol", F.to_date("ts").alias("day"))
            .agg(F.count("*").alias("bars"), F.kll_sketch_agg_bigint("volume", PRECISION).alias("sketch")))


def trailing_volumes(summaries: DataFrame, days: int = 20) -> DataFrame:
    """For each symbol and day the number of bars, the median and the 95th percentile of
    volume (approximate) over the symbol's last ``days`` days with a summary, this one included."""
    last = Window.partitionBy("symbol").orderBy("day").rowsBetween(1 - days, 0)  # a row for each day
    merged = summaries.select("symbol", "day", F.sum("bars").over(last).alias("bars"), F.collect_list("sketch").over(last).alias("sketches"))
    sketch = F.aggregate(F.slice("sketches", 2, days), F.element_at("sketches", 1), F.kll_sketch_merge_bigint)
    quantile = lambda q: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
    return merged.withColumn("sketch", sketch).select("symbol", "day", "bars", quantile(0.5).alias("p50"), quantile(0.95).alias("p95"))


def volumes_between(summaries: DataFrame, first: date, last: date, quantiles: Sequence[float] = (0.5, 0.95)) -> DataFrame:
    """The number of bars and the approximate ``quantiles`` of volume of each symbol over any
    range of days, both ends included."""
    merged = (summaries.filter(F.col("day").between(F.lit(first), F.lit(last))).groupBy("symbol")
              .agg(F.sum("bars").alias("bars"), F.kll_merge_agg_bigint("sketch").alias("sketch")))
    values = F.array(*[F.kll_sketch_get_quantile_bigint("sketch", F.lit(float(q))) for q in quantiles])
    return merged.select("symbol", "bars", values.alias("volumes"))
