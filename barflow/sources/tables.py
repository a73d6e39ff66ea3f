"""Read the stored input tables with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barflow.schemas import TABLES

# Input that one micro-batch of a stored table takes; the rest follows in later batches.
BATCH_BYTES = 200 << 30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the stored tables (``listings``, ``quote_responses``, ``market_topic``,
    ``offset_commits``, ``blob_archive``, ``daily_dumps``, ``topic_snapshot``, ``events``)
    below ``data_dir``, read as Parquet with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_written(spark: SparkSession, schema: StructType | str, path: str) -> DataFrame:
    """A folder that a job appends to, without rows before its first run."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def with_row_position(stored: DataFrame, name: str) -> DataFrame:
    """Add each row's 0-based position in a Parquet table, its files taken in path order.

    ``stored`` must be the scan itself, since only a scan knows files and row numbers."""
    rows = stored.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = rows.groupBy("_file").agg((F.max("_row") + 1).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    first = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    return rows.join(first, "_file").withColumn(name, F.col("_first") + F.col("_row")).drop("_file", "_row", "_first")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores (a table of
    a few large row groups) before CPU-heavy per-row work such as JSON decoding.  Large
    tables already scan as many partitions and are left as they are."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream: every file present or added later is read once,
    at most ``max_files_per_trigger`` files or else ``BATCH_BYTES`` in a micro-batch.

    The path is given as a glob (``{name.parquet}``) so that a table stored as a single
    file and one stored as a folder of files are both accepted by the file source."""
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(f"{data_dir.rstrip('/')}/{{{name}.parquet}}")
