"""Days with similar price paths.

A path is a symbol's day as 78 closes, five minutes apart, relative to the first.  Paths are
indexed by words: the mean of each sixth of a path falls into one of four levels, and its word
names the levels of as many sixths as it takes to tell the paths apart into blocks.  No two
paths are closer than the means of their sixths are, so the range of means within a word tells
how near any of its paths can be.

Every path is first compared with those of its own block.  The k-th best distance found there
is a bound, and only words that can hold something nearer are searched, in pairs of blocks.
The result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.session import materialize

STEPS = 78
FIRST_STEP, LAST_STEP, STEP = 34_200, 57_300, 300  # seconds of the day: 09:30 to 15:55
PARTS = 6
LEVELS = 4  # at most 4**6 words
SPELLED = [5, 2, 4, 1, 3, 0]  # sixths in a word, those that say most about a path first
BLOCK_PATHS = 2048
MEANS = [f"mean_{i}" for i in range(PARTS)]
_FOUND = "symbol string, day date, similar_symbol string, similar_day date, distance double"


def price_paths(bars: DataFrame, min_bars: int = 60) -> DataFrame:
    """``(symbol, day, path, mean_0 ..)`` of every day with ``min_bars`` bars in regular
    hours whose close is above 0.  A step without a bar repeats the close before it, or else
    the day's first; ``path`` holds the steps as 64-bit floats."""
    second = F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    # A bar counts from the first step that is not before it; fractions of a second come after the second.
    exact = second + F.when(F.date_trunc("second", "ts") < F.col("ts"), 0.5).otherwise(0.0)
    day = (bars.filter((F.col("close") > 0) & exact.between(FIRST_STEP, LAST_STEP))
           .groupBy("symbol", F.to_date("ts").alias("day"))
           .agg(F.sort_array(F.collect_list(F.struct("ts", F.ceil((exact - FIRST_STEP) / STEP).cast("int").alias("step"),
                                                     F.col("close").cast("double").alias("close")))).alias("bars"))
           .filter(F.size("bars") >= min_bars))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = np.empty((batch.num_rows, STEPS))
            for i, (steps, closes) in enumerate(zip(batch.column("steps"), batch.column("closes"), strict=True)):
                last = np.searchsorted(steps.values.to_numpy(), np.arange(STEPS), "right") - 1
                paths[i] = closes.values.to_numpy()[np.maximum(last, 0)]
            paths /= paths[:, :1]
            means = paths.reshape(-1, PARTS, STEPS // PARTS).mean(axis=2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("symbol"), batch.column("day"), pa.array([p.tobytes() for p in paths], pa.binary()), *map(pa.array, means.T)],
                ["symbol", "day", "path", *MEANS])

    return day.select("symbol", "day", F.col("bars.step").alias("steps"), F.col("bars.close").alias("closes")).mapInArrow(
        fill, "symbol string, day date, path binary, " + ", ".join(f"{m} double" for m in MEANS))


def _block(rows: pa.ListScalar) -> tuple[pa.StructArray, np.ndarray, np.ndarray]:
    """A block's rows, their days as numbers, and their paths less 1 as a matrix."""
    rows = rows.values
    paths = np.frombuffer(b"".join(rows.field("path").to_pylist())).reshape(-1, STEPS)
    return rows, rows.field("day").cast(pa.int32()).to_numpy(), paths - 1


def _distances(a: np.ndarray, a_days: np.ndarray, b: np.ndarray, b_days: np.ndarray) -> np.ndarray:
    """Mean squared difference of every path of ``a`` from each earlier one of ``b``."""
    squares = ((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T) / STEPS
    return np.where(b_days < a_days[:, None], np.maximum(squares, 0), np.inf)


def similar_days(paths: DataFrame, k: int = 5, block_paths: int = BLOCK_PATHS) -> DataFrame:
    """For each path, the ``k`` nearest of earlier days: ``symbol``, ``day``, ``rank``,
    ``similar_symbol``, ``similar_day`` and ``distance``, the root mean square of the
    differences.  Ties come in any order.  A path with fewer earlier ones has fewer rows."""
    stored = materialize(paths, "price-paths")
    size, letters = stored.count(), []
    while size > block_paths * LEVELS ** len(letters) and len(letters) < PARTS:
        letters.append(MEANS[SPELLED[len(letters)]])
    cuts = stored.approxQuantile(letters, [(i + 1) / LEVELS for i in range(LEVELS - 1)], 0.01) if letters else []
    level = lambda name, own: sum(((F.col(name) > c).cast("int") for c in own), F.lit(0))
    word = sum((level(name, own) * LEVELS ** i for i, (name, own) in enumerate(zip(letters, cuts, strict=True))), F.lit(0))
    worded = stored.withColumn("word", word)
    # A row for each word, of which there are no more than LEVELS**PARTS.
    words = worded.groupBy("word").agg(
        F.ceil(F.count("*") / block_paths).cast("int").alias("blocks"), F.unix_date(F.min("day")).alias("since"),
        *[F.min(m).alias(f"least_{m}") for m in MEANS], *[F.max(m).alias(f"most_{m}") for m in MEANS])
    known = words.toPandas()
    numbers, since = known["word"].to_numpy(), known["since"].to_numpy()
    least, most = (known[[f"{side}_{m}" for m in MEANS]].to_numpy() for side in ("least", "most"))

    blocks = (worded.join(words.select("word", "blocks"), "word")
              .groupBy("word", F.pmod(F.xxhash64("symbol", "day"), F.col("blocks")).cast("int").alias("part"))
              .agg(F.collect_list(F.struct("symbol", "day", "path")).alias("rows")))
    blocks = materialize(blocks, "path-blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The paths of a block that must look into each word, and up to which distance."""
        for batch in batches:
            for rows in batch.column("rows"):
                rows, days, own = _block(rows)
                near = _distances(own, days, own, days)
                bound = np.partition(near, k - 1, axis=1)[:, k - 1] if len(own) >= k else np.full(len(own), np.inf)
                bound = bound * (1 + 1e-9) + 1e-15  # sums are rounded
                means = own.reshape(-1, PARTS, STEPS // PARTS).mean(axis=2) + 1
                for i in range(len(numbers)):
                    apart = np.maximum(np.maximum(least[i] - means, means - most[i]), 0)
                    wanted = np.flatnonzero(((apart * apart).mean(axis=1) <= bound) & (days > since[i]))
                    if len(wanted):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([numbers[i]], pa.int32()), pa.ListArray.from_arrays(pa.array([0, len(wanted)], pa.int32()), rows.take(pa.array(wanted))),
                             pa.array([bound[wanted].tobytes()], pa.binary())], ["other_word", "rows", "bounds"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mine, bounds, others in zip(*(batch.column(c) for c in ("rows", "bounds", "other_rows")), strict=True):
                (rows, days, own), (other_rows, other_days, other) = _block(mine), _block(others)
                bound = np.frombuffer(bounds.as_buffer())
                near = _distances(own, days, other, other_days)
                best = np.argpartition(near, min(k, near.shape[1]) - 1, axis=1)[:, :k]
                i, j = np.nonzero(np.take_along_axis(near, best, axis=1) <= np.where(np.isinf(bound), np.finfo(float).max, bound)[:, None])
                j = best[i, j]
                distance = np.sqrt(((own[i] - other[j]) ** 2).mean(axis=1))
                a, b = rows.take(pa.array(i)), other_rows.take(pa.array(j))
                yield pa.RecordBatch.from_arrays(
                    [a.field("symbol"), a.field("day"), b.field("symbol"), b.field("day"), pa.array(distance)],
                    ["symbol", "day", "similar_symbol", "similar_day", "distance"])

    visits = blocks.select("rows").mapInArrow(search, "other_word int, rows array<struct<symbol:string,day:date,path:binary>>, bounds binary")
    others = blocks.select(F.col("word").alias("other_word"), F.col("rows").alias("other_rows"))
    found = visits.join(others, "other_word").select("rows", "bounds", "other_rows").mapInArrow(compare, _FOUND)
    nearest = Window.partitionBy("symbol", "day").orderBy("distance")
    return (found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k)
            .select("symbol", "day", "rank", "similar_symbol", "similar_day", "distance"))
