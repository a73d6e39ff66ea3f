"""Row-ordered windows over long series without gathering a series in one task.

A window ``partitionBy(symbol).orderBy(ts)`` sends every bar of a symbol to one task;
with one hot symbol holding a large share of the rows that task becomes the job.  The
indicators here only ever look a fixed number of rows back (or ahead), so a series can
be cut into blocks of consecutive rows, each block carrying copies of the few rows it
needs from its neighbours (a "halo").  Two steps make that possible:

1. ``number_rows`` gives each row its 1-based position in its series.  Rows are first
   numbered inside small chunks (a chunk is a coarse, order-preserving bucket such as
   the calendar day of a bar), and each chunk's offset comes from a running total over
   the per-chunk counts, a table with one row per chunk.
2. ``halo_blocks`` assigns every row to block ``(rn - 1) div block_rows`` and copies the
   last ``before`` rows of each block into the next block (and the first ``after`` rows
   into the previous one), flagged as not core.

A window ``partitionBy(*keys, "_blk").orderBy("_rn")`` then sees, for every core row,
the same neighbours the unsplit window would, and each task holds at most
``block_rows + before + after`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 16


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                chunk: Column, rn: str = "_rn", materialize: bool = True) -> DataFrame:
    """Add ``rn``: the 1-based position of each row within its ``keys`` group in
    ``order``.  ``chunk`` must not decrease along ``order`` within a group; each chunk's
    rows are numbered in one task, so it should bound the rows per task (for example the
    day of a bar time).  ``order`` must be a total order within the group.

    Numbering reads the input twice (per-chunk counts, then the rows), so by default the
    input is first stored in the checkpoint folder (``barflow.session.materialize``)
    rather than computed twice.  The join back is a left join, so no inferred filter is
    pushed into the input.
    """
    from barflow.session import materialize as store

    keys = list(keys)
    staged = df.withColumn("_chunk", chunk)
    if materialize:
        staged = store(staged, "numbered_input")
    counts = staged.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_chunk",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    local = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    numbered = staged.withColumn("_local", F.row_number().over(local))
    return (numbered.join(offsets, [*keys, "_chunk"], "left")
            .withColumn(rn, (F.col("_base") + F.col("_local")).cast("long"))
            .drop("_chunk", "_base", "_local"))


def halo_blocks(df: DataFrame, before: int, after: int = 0,
                block_rows: int = DEFAULT_BLOCK_ROWS, rn: str = "_rn") -> DataFrame:
    """Add ``_blk`` and ``_core``; copy neighbouring rows into each block as halo.

    Each row is emitted once for its own block and once more for a neighbouring block
    when it lies within ``before`` rows of a block's end or ``after`` rows of its start,
    in one pass (``explode``) over the input.
    """
    if before + after >= block_rows:
        raise ValueError("halo must be smaller than a block")
    idx = F.col(rn) - 1
    blk = F.floor(idx / F.lit(block_rows))
    within = idx - blk * F.lit(block_rows)
    copies = [F.struct(blk.alias("b"), F.lit(True).alias("c"))]
    if before > 0:
        copies.append(F.when(within >= block_rows - before,
                             F.struct((blk + 1).alias("b"), F.lit(False).alias("c"))))
    if after > 0:
        copies.append(F.when((within < after) & (blk > 0),
                             F.struct((blk - 1).alias("b"), F.lit(False).alias("c"))))
    targets = F.filter(F.array(*copies), lambda x: x.isNotNull())
    out = df.withColumn("_copy", F.explode(targets))
    return (out.withColumn("_blk", F.col("_copy.b")).withColumn("_core", F.col("_copy.c"))
            .drop("_copy"))


def block_window(keys: Sequence[str], rn: str = "_rn"):
    """The window over a halo-blocked frame, in series order."""
    return Window.partitionBy(*keys, "_blk").orderBy(rn)


def core_rows(df: DataFrame) -> DataFrame:
    return df.filter(F.col("_core")).drop("_core", "_blk")
