"""Repeated passages: runs of words that stand in more than one place.

Every run of a few consecutive sentences is hashed, and so are stretches of ``PASSAGE``
words wherever the words themselves say that one begins, so that copies are found whatever
stands around them and however they are punctuated.  The hashes of all documents meet in
one aggregation.  The first place of a run (smallest document id, then position) stays;
words inside any later one are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from barflow.llm.words import Words, hash_spans, hashes, slices, words_of

RUN = 3
# Unpunctuated text counts as a new sentence after so many words.
LONGEST = 16
# Fewer words repeat by chance, so a run of short sentences goes on until it has so many.
LEAST_WORDS = 12
# A passage begins at the word with the smallest hash of any WINDOW consecutive words, so two
# copies of WINDOW + PASSAGE - 1 words always have a passage in common.
PASSAGE = 32
WINDOW = 16
_PASSAGE_SALT = np.uint64(0x2545F4914F6CDD1D)  # a passage is compared with passages only


def sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of every sentence, and for each document the number of sentences before
    it.  A sentence ends at a word that ends with . ! or ? or stands before a line break,
    or after ``LONGEST`` words."""
    n = len(words.start)
    begins = np.zeros(n + 1, bool)
    begins[words.bounds] = True
    begins = begins[:n]
    if n:
        lines = np.concatenate([[0], np.cumsum(words.data == 0x0A)])
        stop = np.isin(words.data[words.end[:-1] - 1], np.frombuffer(b".!?", np.uint8))
        begins[1:] |= stop | (lines[words.start[1:]] > lines[words.end[:-1]])
    first = np.flatnonzero(begins)
    length = np.diff(np.append(first, n))
    begins[(np.arange(n) - np.repeat(first, length)) % LONGEST == 0] = True
    first = np.flatnonzero(begins)
    return first, np.searchsorted(first, words.bounds)


def _sentence_runs(words: Words, run: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the shortest runs of at least ``run`` sentences and
    ``LEAST_WORDS`` words: one from every sentence on and one up to every sentence, so that
    any longer run consists of them."""
    first, bounds = sentences(words)
    n = len(first)
    ends = np.append(first[1:], len(words.start))[:n]
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    each = np.arange(n)
    last = np.maximum(each + run - 1, np.searchsorted(ends, first + LEAST_WORDS))
    begin = np.minimum(each - run + 1, np.searchsorted(first, ends - LEAST_WORDS, "right") - 1)
    onward = each[last < n]
    onward = onward[doc[onward] == doc[last[onward]]]
    back = each[begin >= 0]
    back = back[(doc[back] == doc[begin[back]]) & (last[begin[back]] != back)]
    return np.concatenate([first[onward], first[begin[back]]]), np.concatenate([ends[last[onward]], ends[back]])


def _passages(words: Words, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every passage; ``h`` are the hashes of the words."""
    if len(h) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    stop = np.repeat(words.bounds[1:], words.counts)
    window = np.arange(len(h) - WINDOW + 1)
    start = window + np.lib.stride_tricks.sliding_window_view(h, WINDOW).argmin(axis=1)
    start = np.unique(start[window + WINDOW <= stop[window]])
    start = start[start + PASSAGE <= stop[start]]
    return start, start + PASSAGE


def _runs(words: Words, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and hash of every run of sentences and every passage."""
    h = hashes(words)
    found = _sentence_runs(words, run), _passages(words, h)
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    key = hash_spans(h, a, b)
    key[len(found[0][0]):] ^= _PASSAGE_SALT
    return a, b, key


def spans(docs: DataFrame, run: int = RUN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, start, h)``: hash ``h`` of the run that begins at word number ``start``, for
    every run of at least ``run`` sentences and every passage in every text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = words_of(batch.column("text"))
            start, _, h = _runs(words, run)
            doc = np.searchsorted(words.bounds, start, "right") - 1
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(doc)), pa.array((start - words.bounds[doc]).astype(np.int32)),
                                              pa.array(h.view(np.int64))], ["id", "start", "h"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(scan, f"id {source.schema['id'].dataType.simpleString()}, start int, h long")


def _without(text: str, copies: np.ndarray, run: int) -> tuple[str, int]:
    """``text`` without the words of the given runs (hash xor start), and how many sentences
    lose words."""
    words = words_of(pa.array([text]))
    a, b, h = _runs(words, run)
    later = np.isin(h.view(np.int64) ^ a, copies)
    n = len(words.start)
    gone = np.cumsum(np.bincount(a[later], minlength=n + 1) - np.bincount(b[later], minlength=n + 1))[:n] > 0
    if not gone.any():
        return text, 0
    data = text.encode()
    # Stretches of words that all stay or all go, each with the white space after it.
    turns = np.flatnonzero(np.append(True, gone[1:] != gone[:-1]))
    edges = np.append(words.start[turns], len(data)).tolist()
    kept = [data[: edges[0]], *(data[edges[i]:edges[i + 1]] for i in np.flatnonzero(~gone[turns]).tolist())]
    return b"".join(kept).decode(), int(np.logical_or.reduceat(gone, sentences(words)[0]).sum())


def remove_repeats(docs: DataFrame, run: int = RUN, id_col: str = "doc_id", text_col: str = "text",
                   count_col: str = "sentences_removed") -> DataFrame:
    """``docs`` without the words that lie in a later copy of a run of at least ``run``
    sentences (and ``LEAST_WORDS`` words) or of a passage, and the number of sentences that lose words in ``count_col``.

    Of a copy that begins and ends inside sentences, fewer than ``WINDOW`` words may stay at
    either end.  White space after removed words goes with them.  Null and empty texts stay as they
    are.  Rows that share an id count as one document, so none of their common runs is a
    copy of the other.  Rows without an id come first and keep their texts."""
    if count_col in docs.columns:
        raise ValueError(f"docs already have a column {count_col}")
    found = spans(docs, run, id_col, text_col)
    repeated = (found.groupBy("h").agg(F.count("*").alias("n"), F.min(F.struct("id", "start")).alias("kept"))
                .filter("n > 1").drop("n"))
    later = (found.join(repeated, "h").filter(F.struct("id", "start") > F.col("kept"))
             .groupBy("id").agg(F.collect_set(F.col("h").bitwiseXOR(F.col("start"))).alias(count_col)))
    joined = docs.join(later.withColumnRenamed("id", id_col), id_col, "left").select(*docs.columns, count_col)
    names, at = joined.columns, docs.columns.index(text_col)

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, copies = batch.column(at), batch.column(batch.num_columns - 1)
            rows = np.flatnonzero(copies.is_valid().to_numpy(zero_copy_only=False)).tolist()
            counts = np.zeros(batch.num_rows, np.int64)
            changed = []
            for i in rows:
                text, counts[i] = _without(texts[i].as_py() or "", copies[i].values.to_numpy(), run)
                changed.append(text)
            if rows:
                mask = np.zeros(batch.num_rows, bool)
                mask[rows] = True
                texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(changed, texts.type))
            columns = [*batch.columns[:-1], pa.array(counts)]
            columns[at] = texts
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.mapInArrow(rebuild, StructType([*docs.schema.fields, StructField(count_col, LongType())]))
