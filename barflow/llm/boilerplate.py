"""Line deduplication by how many sites a line stands on.

Each line's sites are counted with HyperLogLog sketches, which merge while rows are
aggregated, so a line on every page of the corpus costs no more than a rare one.  Only
lines whose estimate lies near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.session import materialize

SITES = 5
# 2 ** PRECISION registers: estimates are off by about 3 %, small counts hardly at all.
PRECISION = 10
MARGIN = 0.15


def _key(line: Column) -> Column:
    """Hash of a line without outer spaces; null if the line is blank."""
    text = F.trim(line)
    return F.when(text.rlike(r"[^\s\p{Z}]"), F.xxhash64(text))


def widespread_lines(docs: DataFrame, sites: int = SITES, id_col: str = "doc_id", text_col: str = "text",
                     site_col: str = "source") -> DataFrame:
    """``(line, first_id)``: hash of every line, however short, that stands on at least
    ``sites`` distinct sites, and the smallest id of the documents that hold it.  Null sites
    do not count."""
    lines = (docs.select(F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.explode(F.split(text_col, "\n")).alias("line"))
             .select("id", "site", _key(F.col("line")).alias("line")).filter("line is not null"))
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("site").cast("string"), F.lit(PRECISION))).alias("about"),
        F.min("id").alias("first_id"))
    # At least one site either way, whatever the threshold.
    low, high = min(sites - 1, sites * (1 - MARGIN)), max(sites + 1, sites * (1 + MARGIN))
    spread = materialize(spread.filter(F.col("about") >= low), "line-sites")
    near = spread.filter(F.col("about") <= high)
    exact = (lines.join(near.select("line"), "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").agg(F.count("site").alias("exact")).filter(F.col("exact") >= sites))
    return (spread.filter(F.col("about") > high).select("line", "first_id")
            .unionByName(near.join(exact, "line").select("line", "first_id")))


def remove_widespread_lines(docs: DataFrame, sites: int = SITES, id_col: str = "doc_id", text_col: str = "text",
                            site_col: str = "source", count_col: str = "lines_removed") -> DataFrame:
    """``docs`` without the lines that stand on at least ``sites`` sites, and the number of
    lines removed from each text in ``count_col``.

    The document with the smallest id keeps such a line, so a text that is copied whole to
    many sites is not lost.  Blank lines always stay.  Null texts stay null; a text of which
    nothing is left becomes empty.  Rows without an id keep their text."""
    if count_col in docs.columns:
        raise ValueError(f"docs already have a column {count_col}")
    found = materialize(widespread_lines(docs, sites, id_col, text_col, site_col), "widespread-lines")
    held = (docs.select(F.col(id_col).alias("id"), F.explode(F.split(text_col, "\n")).alias("line"))
            .select("id", _key(F.col("line")).alias("line")).filter("line is not null"))
    drop = (held.join(found, "line").filter("id <> first_id")
            .groupBy("id").agg(F.collect_set("line").alias(count_col)).withColumnRenamed("id", id_col))
    joined = docs.join(drop, id_col, "left")
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains(count_col, _key(x)), F.lit(False)))
    changed = F.col(count_col).isNotNull()
    return joined.select(
        *(F.when(changed, F.array_join(kept, "\n")).otherwise(F.col(c)).alias(c) if c == text_col else F.col(c) for c in docs.columns),
        F.when(changed, F.size(lines) - F.size(kept)).otherwise(0).cast("long").alias(count_col))
