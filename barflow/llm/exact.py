"""Exact deduplication as a stream with keyed state.

Documents arrive as files.  For every distinct text the stream's state, kept on disk and
never expired, holds the text's digest, the identifier of the document that stays, the
file that has its content, and the number of copies.  A later run on the same state folder
reads only new files and compares them with everything seen before.  Where a digest was
hit, the full texts are compared, if need be with one read from the file that the state names.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.session import materialize

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each open store takes 4 MB of local disk however little it holds; batches are large, so
    # stores are closed after each.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}
# Bits of the map that tells which digests may have copies: 8 MB, however many there are.
MAP_BITS = 1 << 26


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def update_state(spark: SparkSession, files: str, state: str, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = sha256, files_per_batch: int = 1000) -> DataFrame:
    """Take all new Parquet files at ``files`` into the keyed state below the folder
    ``state`` and return the state: ``digest``, ``keep_id`` (largest id), ``file`` (where
    that document is) and ``copies``."""
    schema = spark.read.parquet(files).select(id_col, text_col).schema
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        folder, _, name = files.rstrip("/").rpartition("/")
        stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
                  .parquet(f"{folder}/{{{name}}}"))  # as a pattern, a single file is accepted too
        groups = (stream.select(digest(normalised(F.col(text_col))).alias("digest"),
                                F.struct(F.col(id_col).alias("id"), F.col("_metadata.file_path").alias("file")).alias("row"))
                  .groupBy("digest").agg(F.max("row").alias("kept"), F.count("*").alias("copies")))
        (groups.writeStream.outputMode("update").format("noop").option("checkpointLocation", state)
         .trigger(availableNow=True).start().awaitTermination())
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    return _stored(spark, state)


def _stored(spark: SparkSession, state: str) -> DataFrame:
    stored = spark.read.format("statestore").load(state)
    value = [F.col(f"value.`{c}`") for c in stored.schema["value"].dataType.names]
    return stored.select(F.col("key.digest").alias("digest"), value[0].getField("id").alias("keep_id"),
                         value[0].getField("file").alias("file"), value[1].alias("copies"))


def _earlier(spark: SparkSession, state: str) -> DataFrame | None:
    """The state as earlier runs left it."""
    try:
        spark.read.text(f"{state}/commits")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return _stored(spark, state)


def _texts_of_copies(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """``rows`` with the text of those whose digest is among ``digests``, and of few others,
    found without a shuffle: the digests are marked in a map of ``MAP_BITS`` bits."""
    slot = lambda: F.pmod(F.xxhash64("digest"), F.lit(MAP_BITS)) + 1
    marks = (digests.select(slot().alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    bit = F.bitmap_bit_position("slot")
    byte = F.conv(F.hex(F.substring("bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return (rows.withColumn("slot", slot()).withColumn("part", F.bitmap_bucket_number("slot"))
            .join(F.broadcast(marks), "part", "left")
            .select("digest", "id", F.when(F.getbit(byte, (bit % 8).cast("int")) == 1, F.col("text")).alias("text")))


def _located(spark: SparkSession, earlier: DataFrame, rows: DataFrame, read: Callable[..., DataFrame]) -> DataFrame | None:
    """``(digest, id, text)`` of the documents that earlier runs kept and ``rows`` hit, read
    from their files."""
    hits = materialize(earlier.join(rows.select("digest"), "digest", "left_semi").select("digest", "keep_id", "file"), "hits")
    files = [r.file for r in hits.select("file").distinct().collect()]  # names of input files only
    if not files:
        return None
    stored = read(*map(unquote, files))  # Spark gives them as in a URL
    same = (stored["digest"] == hits["digest"]) & (stored["file"] == hits["file"]) & stored["id"].eqNullSafe(hits["keep_id"])
    return materialize(stored.join(hits, same, "left_semi").select("digest", "id", "text").dropDuplicates(["digest"]), "located")


def deduplicate(spark: SparkSession, files: str, state: str, id_col: str = "doc_id", text_col: str = "text",
                digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document in ``files``: its id, ``keep_id`` (the document with the same
    text that stays: the largest id), ``group_size``, ``kept`` and the text's digest in
    ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty.
    A group counts every document the state has seen.  Every text whose digest was hit is
    compared in full with one that has it: the document that earlier runs kept, read from its
    file (which must still exist), or else the one that stays.  Should different texts share a
    digest, they are grouped by the texts themselves; of earlier runs' documents, such groups
    know only the one kept.  Rows that repeat the id that stays are all kept; rows without an
    id give way to any that has one.  Other columns are not read."""
    def read(*paths: str) -> DataFrame:
        text = normalised(F.col(text_col))
        return spark.read.parquet(*paths).select(digest(text).alias("digest"), F.col(id_col).alias("id"), text.alias("text"),
                                                 F.col("_metadata.file_path").alias("file"))

    earlier = _earlier(spark, state)
    groups = update_state(spark, files, state, id_col, text_col, digest).select("digest", "keep_id", "copies")
    several = groups.filter("copies > 1").select("digest", "keep_id")
    rows = materialize(_texts_of_copies(read(files), several), "digests")
    texts = rows.filter("text IS NOT NULL")
    known = None if earlier is None else _located(spark, earlier, rows, read)
    kept = F.when(F.col("id").eqNullSafe(F.col("keep_id")), F.col("text"))
    shown = texts.join(several, "digest").groupBy("digest").agg(F.first(kept, ignorenulls=True).alias("shown"))
    if known is not None:
        shown = (shown.join(known.select("digest", F.col("text").alias("known")), "digest", "left")
                 .select("digest", F.coalesce("known", "shown").alias("shown")))
    mixed = materialize(texts.join(shown, "digest").filter(F.col("text") != F.col("shown")).select("digest").distinct(), "shared-digests")
    found = rows.select("id", "digest")
    if mixed.isEmpty():
        found = found.join(groups, "digest")
    else:
        apart = texts.join(mixed, "digest", "left_semi")
        every = apart
        if known is not None:  # those in other files
            own = apart.select(F.col("digest").alias("d"), F.col("id").alias("i"))
            every = apart.unionByName(known.join(mixed, "digest", "left_semi").join(
                own, (F.col("digest") == F.col("d")) & F.col("id").eqNullSafe(F.col("i")), "left_anti"))
        sizes = every.groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("copies"))
        found = (found.join(mixed, "digest", "left_anti").join(groups, "digest")
                 .unionByName(apart.join(sizes, ["digest", "text"]).drop("text")))
    return found.select(F.col("id").alias(id_col), "keep_id", F.col("copies").alias("group_size"),
                        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
