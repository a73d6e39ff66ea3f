"""Corpus jobs over the stored tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import (alignment, boilerplate, decontaminate, exact, packing, personal, phrases, records, repeats,
                         simhash, toxicity, warc)
from barflow.session import materialize, scratch_path
from barflow.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.Chain:
    """Classifier chain of the labelled categories: junk first, then toxic."""
    labels = _table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return toxicity.fit(_table(spark, data_dir, "documents"), labels, ["junk", "toxic"])


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is junk and toxic, and whether it is rejected as toxic."""
    scored = toxicity.score(_table(spark, data_dir, "documents"), toxicity_chain(spark, data_dir))
    return scored.withColumn("rejected", F.col("p_toxic") >= toxicity.REJECT)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that stand on many sites."""
    found = boilerplate.remove_widespread_lines(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "text", "lines_removed")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into training sequences whose lengths are powers of two."""
    return packing.pack(_table(spark, data_dir, "documents"), keep_ids=False).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands word for word in benchmark items."""
    index = decontaminate.build_index(_table(spark, data_dir, "documents"))
    return decontaminate.contamination(index, _table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it is in."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which one of its exact copies stays."""
    return exact.deduplicate(spark, table_path(data_dir, "documents"), scratch_path(spark, "exact-state"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back, and whether it has its stated digest."""
    return warc.archive_pages(_table(spark, data_dir, "pages"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document has, too."""
    found = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "text", "sentences_removed")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document, as ``kind:start:end``."""
    found = personal.find_personal_data(_table(spark, data_dir, "documents"))
    rank = lambda kind: sum((F.when(kind == k, i).otherwise(0) for i, k in enumerate(personal.KINDS)), F.lit(0))
    listed = lambda spans: F.array_join(F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], rank(s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, personal.KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.concat("base", "added")).alias("spans"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest word pairs and triples of each language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids written to binary files and read back: where they start,
    how many there are, and their checksum."""
    found = records.round_trip(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual its links
    are in the whole corpus."""
    aligned = alignment.digest_groups(alignment.align(_table(spark, data_dir, "documents")))
    return alignment.score_links(materialize(aligned, "aligned"))
