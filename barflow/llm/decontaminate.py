"""Benchmark decontamination with a positional inverted index of the training text.

The index is a table of segments.  A segment holds the postings of some documents: its
terms, and for each term the sorted positions at which it stands.  Documents are set apart
by unused positions, so a phrase never runs from one into the next.  A phrase is found by
taking the positions of its rarest term and keeping those at which every other term, at
its own distance, stands too; no document text is read again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from barflow.llm.words import ALPHANUMERIC, hashes, slices, words_of
from barflow.session import materialize

WINDOW = 13
# A document is contaminated if at least one in so many of its words is in a test window.
SHARE = 20
GAP = 64
SEGMENT_BYTES = 1_000_000
BLOCK_BYTES = 1 << 18


@dataclass
class Segment:
    """Postings of one segment: ``keys`` holds (term number, position) in order."""

    terms: np.ndarray
    offsets: np.ndarray
    positions: np.ndarray
    first: np.ndarray  # of each document, its first position
    n_words: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Segment:
        return cls(*(np.frombuffer(row[c], t) for c, t in
                     (("terms", "<u8"), ("offsets", "<i8"), ("positions", "<i4"), ("first", "<i4"), ("n_words", "<i4"))))

    def lookup(self, words: np.ndarray) -> np.ndarray:
        """Number of each word's term, -1 where the segment has none."""
        if not len(self.terms):
            return np.full(words.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)

    def postings(self, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All positions of the given terms, with the index of the term each belongs to."""
        n = self.offsets[term + 1] - self.offsets[term]
        owner = np.repeat(np.arange(len(term)), n)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        return owner, self.positions[self.offsets[term][owner] + within].astype(np.int64)

    @property
    def keys(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.terms)) << 32, np.diff(self.offsets)) | self.positions

    def phrases(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of word windows (rows of ``windows``, used up to ``lengths``):
        window number and first position."""
        used = np.arange(windows.shape[1]) < lengths[:, None]
        terms = self.lookup(windows)
        whole = np.flatnonzero(((terms >= 0) | ~used).all(axis=1))
        if not len(whole):
            return whole, whole
        terms, used = terms[whole], used[whole]
        count = np.where(used, self.offsets[terms + 1] - self.offsets[terms], np.iinfo(np.int64).max)
        order = np.argsort(count, axis=1, kind="stable")
        rarest = order[:, 0]
        window, start = self.postings(terms[np.arange(len(whole)), rarest])
        start = start - rarest[window]
        keys = self.keys
        for step in range(1, windows.shape[1]):
            if not len(window):
                break
            place = order[window, step]
            want = terms[window, place] << 32 | np.maximum(start + place, 0)
            at = np.minimum(np.searchsorted(keys, want), len(keys) - 1)
            hit = (keys[at] == want) & (start >= 0) | ~used[window, place]
            window, start = window[hit], start[hit]
        return whole[window], start

    def near(self, words: np.ndarray, width: int) -> np.ndarray:
        """First positions of the stretches of ``width`` words that hold all ``words``."""
        terms = self.lookup(np.unique(words))
        if not len(terms) or (terms < 0).any():
            return np.zeros(0, np.int64)
        terms = terms[np.argsort(self.offsets[terms + 1] - self.offsets[terms])]
        start = np.unique(self.postings(terms[:1])[1][:, None] - np.arange(width))
        start, keys = start[start >= 0], self.keys
        for term in terms:
            want = term << 32 | start
            at = np.minimum(np.searchsorted(keys, want), len(keys) - 1)
            start = start[(keys[at] >= want) & (keys[at] - want < width)]
        return start


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the positional index of all rows of ``docs`` in the shared folder and return
    it.  Every word counts (runs of letters and digits, A-Z lower-cased); a null text has
    none."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, "text", SEGMENT_BYTES)):
            words = words_of(batch.column("text"), ALPHANUMERIC)
            n = words.counts
            first = words.bounds[:-1] + GAP * np.arange(len(n))
            position = (np.arange(len(words.start)) + np.repeat(GAP * np.arange(len(n)), n)).astype("<i4")
            term = hashes(words)
            order = np.argsort(term, kind="stable")
            term = term[order]
            edges = np.flatnonzero(np.concatenate([[True], term[1:] != term[:-1]]) if len(term) else np.zeros(0, bool))
            blobs = [term[edges].astype("<u8"), np.append(edges, len(term)).astype("<i8"), position[order],
                     first.astype("<i4"), n.astype("<i4")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId() << 32 | number]),
                 pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), batch.column("id")),
                 *(pa.array([x.tobytes()], pa.binary()) for x in blobs)],
                ["segment", "ids", "terms", "offsets", "positions", "first", "n_words"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return materialize(source.mapInArrow(scan, f"segment long, ids array<{kind}>, terms binary, offsets binary, "
                                               "positions binary, first binary, n_words binary"), "postings")


def _blocks(items: DataFrame, item_col: str, text_col: str) -> DataFrame:
    """Test items as word hashes, many items in a row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
            words = words_of(batch.column("text"), ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId() << 32 | number]),
                 pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("item")),
                 pa.array([hashes(words).astype("<u8").tobytes()], pa.binary()),
                 pa.array([words.bounds.astype("<i8").tobytes()], pa.binary())], ["block", "items", "words", "bounds"])

    source = items.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    return materialize(source.mapInArrow(scan, "block long, items array<string>, words binary, bounds binary"), "items")


def _item_words(row: dict) -> list[np.ndarray]:
    words, bounds = np.frombuffer(row["words"], "<u8"), np.frombuffer(row["bounds"], "<i8")
    return [words[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            # Views of the batch's bytes, not copies.
            yield {name: value.as_buffer() if pa.types.is_binary(value.type) else value.as_py()
                   for name in batch.schema.names for value in [batch.column(name)[i]]}


def search(index: DataFrame, items: DataFrame, slop: int | None = None, item_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """``(id, item, position)`` of every place where a whole item's text stands in an
    indexed document, word for word; with ``slop``, of every stretch of the item's number
    of words plus ``slop`` that holds all its words in any order.  ``position`` counts the
    document's words from 0.  Items without words match nothing."""
    id_type = index.schema["ids"].dataType.elementType
    kind, index_type = id_type.simpleString(), to_arrow_type(id_type)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            segment = Segment.of(row)
            for item, words in zip(row["items"], _item_words(row), strict=True):
                if slop is not None and len(words) + slop > GAP:
                    raise ValueError(f"proximity search spans at most {GAP} words")
                if not len(words):
                    continue
                start = (segment.phrases(words[None, :], np.array([len(words)]))[1] if slop is None
                         else segment.near(words, len(words) + slop))
                doc = np.searchsorted(segment.first, start, "right") - 1
                place = start - segment.first[doc]
                inside = place < segment.n_words[doc]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["ids"][i] for i in doc[inside].tolist()], index_type), pa.array([item] * int(inside.sum()), pa.string()),
                     pa.array(place[inside].astype(np.int64))], ["id", "item", "position"])

    return index.crossJoin(_blocks(items, item_col, text_col)).mapInArrow(scan, f"id {kind}, item string, position long")


def contamination(index: DataFrame, items: DataFrame, window: int = WINDOW, share: int = SHARE,
                  item_col: str = "item_id", text_col: str = "text", id_name: str = "doc_id") -> DataFrame:
    """One row per indexed document: its id, ``n_words``, ``n_hit`` (words inside any
    occurrence of a test window), ``n_items`` (items with such an occurrence),
    ``items_sha256`` (of their ids as text, sorted and comma-joined) and ``contaminated``
    (``n_hit`` is not 0 and at least one ``share``-th of the words).

    A window is ``window`` consecutive words of an item, or a whole shorter item.  Items
    are taken in blocks, each against every segment.  Items without words match nothing;
    an item without an id marks words but is not listed; rows that share an item id count
    as one item."""
    id_type = index.schema["ids"].dataType.elementType
    kind, index_type = id_type.simpleString(), to_arrow_type(id_type)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            segment, texts = Segment.of(row), _item_words(row)
            texts = [(i, w) for i, w in enumerate(texts) if len(w)]
            n = np.array([max(1, len(w) - window + 1) for _, w in texts], np.int64)
            windows = np.zeros((int(n.sum()), window), np.uint64)
            lengths = np.repeat([min(window, len(w)) for _, w in texts], n).astype(np.int64)
            owner = np.repeat([i for i, _ in texts], n).astype(np.int64)
            at = 0
            for _, w in texts:
                part = np.lib.stride_tricks.sliding_window_view(w, min(window, len(w)))
                windows[at:at + len(part), :part.shape[1]] = part
                at += len(part)
            found, start = segment.phrases(windows, lengths)
            docs = len(segment.first)
            hits, items = [[] for _ in range(docs)], [set() for _ in range(docs)]
            if len(found):
                change = np.zeros(int(segment.first[-1]) + int(segment.n_words[-1]) + 1, np.int32)
                np.add.at(change, start, 1)
                np.add.at(change, start + lengths[found], -1)
                covered = np.flatnonzero(np.cumsum(change) > 0)
                doc = np.searchsorted(segment.first, covered, "right") - 1
                own, edges = np.unique(doc, return_index=True)
                for d, places in zip(own.tolist(), np.split(covered - segment.first[doc], edges[1:]), strict=True):
                    hits[d] = places.tolist()
                pairs = np.unique((np.searchsorted(segment.first, start, "right") - 1) << 32 | owner[found])
                for d, i in zip((pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist(), strict=True):
                    items[d].add(row["items"][i])
            # Documents without a hit come from one block only.
            out = [d for d in range(docs) if hits[d] or row["block"] == (lowest or 0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["segment"]] * len(out), pa.int64()), pa.array(out, pa.int32()), pa.array([row["ids"][d] for d in out], index_type),
                 pa.array(segment.n_words[out].astype(np.int64)), pa.array([hits[d] for d in out], pa.list_(pa.int32())),
                 pa.array([sorted(items[d] - {None}) for d in out], pa.list_(pa.string()))],
                ["segment", "row", "id", "n_words", "hits", "items"])

    blocks = _blocks(items, item_col, text_col)
    lowest = blocks.agg(F.min("block")).first()[0]
    if lowest is None:  # no items: an empty block, so that every document has a row
        blocks = blocks.sparkSession.createDataFrame([(0, [], b"", bytes(8))], blocks.schema)
    found = (index.crossJoin(blocks)
             .mapInArrow(scan, f"segment long, row int, id {kind}, n_words long, hits array<int>, items array<string>"))
    merged = found.groupBy("segment", "row").agg(
        F.first("id").alias(id_name), F.first("n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.collect_list("hits")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return merged.select(
        id_name, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id") -> DataFrame:
    """``docs`` without the contaminated documents; rows without an id are kept."""
    found = contamination(build_index(docs, id_col, text_col), items, item_col=item_col, id_name=id_col)
    return docs.join(found.filter("contaminated").select(id_col), id_col, "left_anti")
