"""SimHash near-duplicates: fingerprints of word shingles, linked by few differing bits.

The search cuts the 64 bits into so few segments that two fingerprints within the distance
have one segment that differs by at most one bit.  Each fingerprint is stored under that
segment with each of its bits left out in turn, so an equality of keys finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from barflow.llm.components import components
from barflow.llm.words import slices, words_of
from barflow.session import materialize

SHINGLE = 4
DISTANCE = 4
SEED = 42
# Fingerprints compared in one go; a larger group with one key is cut into blocks of this
# size, and every pair of blocks is compared by a task of its own.
BLOCK = 20_000
PAIRWISE = 16
_ONE = np.uint64(1)


def _fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    words = words_of(texts)
    # The words again with one space after each, so that a shingle is one stretch of bytes.
    size = words.end - words.start
    stop = np.cumsum(size + 1)
    joined = np.full(int(stop[-1]) if len(stop) else 0, 0x20, np.uint8)
    begin = stop - size - 1
    within = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    joined[np.repeat(begin, size) + within] = words.data[np.repeat(words.start, size) + within]
    joined = joined.tobytes()
    result = np.zeros(len(texts), np.uint64)
    digest = xxhash.xxh64_intdigest
    for row, (first, last) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
        if first == last:
            continue
        n = max(1, last - first - shingle + 1)
        starts = begin[first:first + n].tolist()
        ends = (stop[min(first + shingle, last) - 1:last] - 1).tolist()
        h = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)), np.uint64, n)
        ones = np.zeros(64, np.int64)
        for at in range(0, n, 1 << 16):
            bits = np.unpackbits(h[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            ones += bits.sum(axis=0, dtype=np.uint32)
        result[row] = np.packbits(2 * ones > n).view(">u8")[0]
    return result


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(id, fp)`` of every row: a bit of ``fp`` is set if it is set in more than half of
    the XXH64 hashes of the text's shingles of ``shingle`` words (the whole text if it has
    fewer).  Texts without words, null ones included, have fingerprint 0."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            fp = _fingerprints(batch.column("text"), shingle)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(fp.view(np.int64))], ["id", "fp"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(scan, f"id {source.schema['id'].dataType.simpleString()}, fp long")


def segments(distance: int) -> list[tuple[int, int]]:
    """First bit and width of each segment: the fewest of which one differs by at most one
    bit when ``distance`` bits differ in all."""
    n = distance // 2 + 1
    edges = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _first_key(difference: np.ndarray, parts: list[tuple[int, int]]) -> np.ndarray:
    """The one key under which a pair counts: number of the left-out bit, in the first
    segment that differs by at most one bit (its lowest bit if the segment is equal)."""
    key = np.full(difference.shape, -1, np.int64)
    for low, width in reversed(parts):
        part = difference >> np.uint64(low) & np.uint64((1 << width) - 1)
        single = np.bitwise_count(part) <= 1
        at = low + np.bitwise_count(np.maximum(part, _ONE) - _ONE).astype(np.int64)
        key = np.where(single, at, key)
    return key


def _link(fps: np.ndarray, bit: int, distance: int, parts: list[tuple[int, int]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join what is connected within one group, at most one per member: each
    member reached is compared with those not yet reached."""
    left = np.arange(len(fps))
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            node = queue.pop()
            difference = fps[left] ^ fps[node]
            near = np.bitwise_count(difference) <= distance
            near[near] = _first_key(difference[near], parts) == bit
            if near.any():
                yield np.full(int(near.sum()), fps[node]), fps[left[near]]
                queue.extend(left[near].tolist())
                left = left[~near]


def links(fps: DataFrame, distance: int = DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints ``fp`` of ``fps`` just as all
    pairs within ``distance`` bits do."""
    parts = segments(distance)

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64)
            for low, width in parts:
                part = fp >> np.uint64(low) & np.uint64((1 << width) - 1)
                for at in range(width):
                    # The segment without one bit, and in the lowest bits which one.
                    rest = (part & ~(_ONE << np.uint64(at))) << np.uint64(6) | np.uint64(low + at)
                    yield pa.RecordBatch.from_arrays([pa.array(rest.view(np.int64)), batch.column("fp")], ["key", "fp"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(keys: np.ndarray, cells: np.ndarray, fp: np.ndarray) -> Iterator[pa.RecordBatch]:
            edges = np.flatnonzero((np.diff(keys) != 0) | (np.diff(cells) != 0)) + 1
            size = np.diff(np.concatenate([[0], edges, [len(keys)]]))
            run = np.repeat(np.arange(len(size)), size)
            small = np.flatnonzero((size[run] <= PAIRWISE) & (size[run] > 1))
            a, b = [], []
            for step in range(1, PAIRWISE):
                small = small[small + step < len(run)]
                small = small[run[small] == run[small + step]]
                if not len(small):
                    break
                difference = fp[small] ^ fp[small + step]
                near = np.bitwise_count(difference) <= distance
                near[near] = _first_key(difference[near], parts) == keys[small[near]] & 63
                a.append(fp[small[near]])
                b.append(fp[small[near] + step])
            start = np.cumsum(size) - size
            for i in np.flatnonzero(size > PAIRWISE).tolist():
                for x, y in _link(fp[start[i]:start[i] + size[i]], int(keys[start[i]]) & 63, distance, parts):
                    a.append(x)
                    b.append(y)
            if a:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])

        rest = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)]
        for batch in batches:
            new = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "cell", "fp")]
            keys, cells, fp = (np.concatenate([x, y]) for x, y in zip(rest, (new[0], new[1], new[2].view(np.uint64)), strict=True))
            if not len(keys):
                continue
            # The last group may go on in the next batch.
            last = int(np.argmax((keys == keys[-1]) & (cells == cells[-1])))
            yield from found(keys[:last], cells[:last], fp[:last])
            rest = [keys[last:], cells[last:], fp[last:]]
        yield from found(*rest)

    # Each row becomes 64, so the few bytes of fingerprints are spread over all tasks first; not
    # by ``fp``, which Spark would take for what ``distinct`` did already.
    tasks = int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = fps.select("fp").distinct().repartition(tasks).mapInArrow(variants, "key long, fp long")
    crowded = (keyed.groupBy("key").count().filter(F.col("count") > block)
               .select("key", F.ceil(F.col("count") / block).alias("blocks")))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long")))
                      .otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cells = (keyed.join(crowded, "key", "left").select("key", "fp", "blocks", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
             .select("key", (F.least("own", "other") * F.coalesce("blocks", F.lit(1)) + F.greatest("own", "other")).alias("cell"), "fp"))
    return (cells.repartition("key", "cell").sortWithinPartitions("key", "cell")
            .mapInArrow(compare, "a long, b long"))


def _groups(found: DataFrame, distance: int) -> DataFrame:
    """``(fp, root, component_id)`` of every fingerprint: one fingerprint that stands for its
    group, and the smallest id in the group."""
    smallest = found.groupBy("fp").agg(F.min("id").alias("id"))
    roots = components(links(smallest, distance))
    member = (smallest.join(roots, smallest.fp == roots.node, "left")
              .select("fp", F.coalesce("root", "fp").alias("root"), "id"))
    return materialize(member.join(member.groupBy("root").agg(F.min("id").alias("component_id")), "root")
                       .select("fp", "root", "component_id"), "components")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id of all rows reachable over links of fingerprints that
    differ by at most ``distance`` bits.

    Rows without an id get the component of their text; it is null if no row there has an
    id.  Repeated rows are kept.  Other columns are not read."""
    found = materialize(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    return found.join(_groups(found, distance), "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the row of the smallest id of every group of near-duplicates.  Of a group
    in which no row has an id, one row stays."""
    found = materialize(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    groups = _groups(found, distance)
    kept = (found.join(groups, "fp").filter(F.col("component_id") == F.col("id"))
            .select(F.col("id").alias(id_col)).distinct())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            fp = _fingerprints(batch.column("text"), shingle)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(fp.view(np.int64))], ["row", "text", "fp"])

    nameless = docs.filter(F.col(id_col).isNull()).select(F.struct(*docs.columns).alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = StructType().add("row", nameless.schema["row"].dataType).add("text", StringType()).add("fp", LongType())
    alone = groups.filter("component_id IS NULL AND fp = root").select("fp")
    rest = nameless.mapInArrow(scan, schema).join(alone, "fp", "left_semi").groupBy("fp").agg(F.min_by("row", "text").alias("row"))
    return docs.join(kept, id_col, "left_semi").unionByName(rest.select("row.*"))
