"""Session-level settings and the shared scratch location of a job."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# JSON objects with a repeated key are read with the last occurrence winning, the
# behaviour of common JSON readers; Spark's variant parser rejects them unless told so.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def apply_json_settings(spark: SparkSession) -> None:
    for key, value in JSON_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, so streaming
    checkpoints and written intermediate tables go there.  Only when it is unset in a
    local session (as in tests) is a fresh local folder created and registered; a
    cluster session without it fails, since a machine-local folder is not shared and
    is lost with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        # Registered with the context, so later calls (and RDD checkpoints) find it.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="barflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique location below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/barflow/{name}/{uuid.uuid4().hex}"


@contextmanager
def arrow_batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Python functions get at most ``rows`` rows at a time from jobs that run meanwhile."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), rows) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


# Parquet asks for a page's size only after 100 rows, unless told otherwise.  Rows of megabytes then
# share one huge page, which is packed and unpacked in one piece.
LARGE_ROWS = {"parquet.page.size.row.check.min": 1, "parquet.block.size": 8_000_000}


def materialize(df, name: str, options: dict[str, int] | None = None):
    """Write ``df`` once as Parquet below the checkpoint root and return it read back.

    Used where a plan must read the same intermediate twice (for example counting and
    then numbering rows): the stored table is scanned twice instead of recomputing its
    whole lineage, and the lineage is cut.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
