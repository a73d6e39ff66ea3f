"""Phrases: word pairs and longer runs that occur together more than their parts suggest.

Texts are dealt to shards, and every shard keeps an FM-index over word numbers: the
Burrows-Wheeler transform (BWT) of its pieces of text and the words that the numbers stand
for.  A phrase is an interval of the sorted suffixes.  The transform inside the interval
names the words before the phrase, and following it one step joins each interval to those
of the phrases one word longer, so all phrases of a length are found at once with their
counts.  Counts are then added up over shards.

A phrase can only be frequent if its parts are.  Lengths are therefore counted one after
the other, and shards pass on only phrases whose first and last words are frequent.  Most of
those are still rare, so they are first counted by hash, and only what is frequent then is
passed on as text.  Shards know both from bit maps of fixed size; what these let through by
chance is dropped when the counts are added up, so the results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.words import hash_spans, mix, slices, words_of
from barflow.session import LARGE_ROWS, arrow_batches_of, materialize

SHARD_BYTES = 3_000_000
FILTER_BITS = 26  # the bit map of frequent phrases has 2**26 bits: 8 MB in every task
HASHED_BYTES = 1_000_000  # hashing takes some 40 times this memory
PASSED_TEXTS = 2_000  # texts handed over by Spark at a time
PASSED_ROWS = 50_000  # phrases handed to Spark at a time
SCALE = 1_000_000
NO_LANG = "und"

# Words are runs of everything but blanks and these marks, which also end a piece.
PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
LETTERS = ~PIECE_ENDS
LETTERS[[0x20, 0x09]] = False


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start of every suffix of ``text`` in sorted order, by prefix doubling: suffixes that
    agree in their first h numbers are told apart by the order of what follows.  The end
    marks of ``text`` must all differ, so that no two suffixes are equal."""
    order = np.argsort(text, kind="stable")
    rank = np.empty(len(text), np.int64)
    slot, key, h = np.arange(len(text)), text[order], 0
    while len(slot):
        new = np.append(True, key[1:] != key[:-1])
        group = np.cumsum(new) - 1
        rank[order[slot]] = slot[new][group]
        slot = slot[np.bincount(group)[group] > 1]
        h = max(1, 2 * h)
        key = rank[order[slot]] * len(text) + rank[(order[slot] + h) % len(text)]
        by_key = np.argsort(key, kind="stable")
        order[slot], key = order[slot][by_key], key[by_key]
    return order


def index_texts(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """BWT over word numbers of all pieces of ``texts``, and the words: number i is word
    i - 1, and 0 is the end of a piece."""
    words = words_of(texts, LETTERS)
    size = words.end - words.start
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start] = 1
    inside[words.end] -= 1  # a word may begin where the text before it ends
    letters = words.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    coded = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(size), [None, pa.py_buffer(np.append(0, np.cumsum(size))), pa.py_buffer(letters)]).dictionary_encode()
    ends = np.append(0, np.cumsum(PIECE_ENDS[words.data]))
    piece = ends[words.start] + np.repeat(np.arange(len(words.counts)), words.counts)
    last = np.append(piece[1:] != piece[:-1], True)[: len(piece)]
    pieces = int(last.sum())
    # The text of the index: every word, and after each piece an end mark of its own.
    place = np.arange(len(piece)) + np.append(0, np.cumsum(last))[:-1]
    text = np.empty(len(piece) + pieces, np.int64)
    text[place] = coded.indices.to_numpy() + pieces
    text[place[last] + 1] = np.arange(pieces)
    before = np.roll(text, 1)[suffix_order(text)] - pieces + 1
    return np.maximum(before, 0).astype("<i4"), coded.dictionary


def build_index(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The index of all texts, a row per shard and language: ``lang`` (null: ``und``), ``n``
    words, the ``bwt`` as 32-bit numbers, and the distinct ``words``, joined by spaces.  A null text has no words.
    Other columns are not read."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", shard_bytes):
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary):
                bwt, words = index_texts(batch.column("text").filter(pc.equal(langs.indices, code)))
                if len(words):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()]), pa.array([np.count_nonzero(bwt)]), pa.array([b" ".join(words.to_pylist())]), pa.array([bwt.tobytes()])],
                        ["lang", "n", "words", "bwt"])

    source = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANG)).alias("lang"), F.col(text_col).alias("text"))
    with arrow_batches_of(docs.sparkSession, PASSED_TEXTS):
        return materialize(source.mapInArrow(build, "lang string, n long, words binary, bwt binary"), "phrase-index", LARGE_ROWS)


def _hashes(lang: str, phrases: pa.Array) -> np.ndarray:
    """Hash of each phrase within its language."""
    phrases = phrases.cast(pa.large_binary())
    offsets = np.frombuffer(phrases.buffers()[1], np.int64)[phrases.offset:][: len(phrases) + 1]
    data = np.frombuffer(phrases.buffers()[2] or b"", np.uint8)
    seed = hash_spans(np.frombuffer(lang.encode() + b" ", np.uint8), np.array([0]), np.array([len(lang.encode())]))
    hashed = np.empty(len(phrases), np.uint64)
    cuts = np.searchsorted(offsets[:-1], np.arange(offsets[0], offsets[-1], HASHED_BYTES))
    for a, b in pairwise(np.unique(np.append(cuts, [0, len(phrases)]))):
        own = offsets[a:b + 1] - offsets[a]
        hashed[a:b] = mix(hash_spans(data[offsets[a]:offsets[b]], own[:-1], own[1:]) ^ seed)
    return hashed


def frequent_bits(hashed: DataFrame, least: int, bits: int = FILTER_BITS) -> np.ndarray:
    """Bit map of the hashes in ``hashed(hash, count)`` whose counts add up to ``least``: 2**bits
    bits however many they are."""
    # Dealt out by hash before they are added up, so that no task keeps all phrases of its shards.
    frequent = hashed.repartition("hash").groupBy("hash").agg(F.sum("count").alias("count")).filter(F.col("count") >= least).select("hash")
    with arrow_batches_of(hashed.sparkSession, 1):  # a shard is a row of many megabytes
        frequent = materialize(frequent, "frequent-phrases")
    cells = (frequent.select(F.shiftrightunsigned("hash", 32 - bits).alias("place"))
             .groupBy(F.expr("place div 64").alias("cell")).agg(F.expr("bit_or(shiftleft(1L, place % 64))").alias("mark")).toArrow())
    found = np.zeros(1 << (bits - 6), np.uint64)
    found[cells["cell"].to_numpy()] = cells["mark"].to_numpy().view(np.uint64)
    return found


def _look_up(bits: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    place = hashed >> np.uint64(65 - 6 - len(bits).bit_length())
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


class Shard:
    """One row of the index, to find its phrases in.  A phrase is named by the first of the
    sorted suffixes that begin with it."""

    def __init__(self, lang: str, words: bytes, bwt: np.ndarray):
        self.words = pc.split_pattern(pa.array([words], pa.large_binary()), b" ").flatten()
        self.hashed = np.append(np.uint64(0), _hashes(lang, self.words))
        ordered = np.sort(bwt.astype(np.int64) << 32 | np.arange(len(bwt)))  # much faster than a stable argsort
        self.first, self.rest = ordered >> 32, ordered & 0xFFFFFFFF  # first word of each suffix, and the row of what follows it

    def hashes(self, rows: np.ndarray, length: int) -> np.ndarray:
        """Hash of each phrase, from those of its words."""
        hashed = np.zeros(len(rows), np.uint64)
        for _ in range(length):
            hashed = mix(hashed + self.hashed[self.first[rows]])
            rows = self.rest[rows]
        return hashed

    def texts(self, rows: np.ndarray, length: int) -> pa.Array:
        parts = []
        for _ in range(length):
            parts.append(self.words.take(pa.array(self.first[rows] - 1)))
            rows = self.rest[rows]
        return pc.binary_join_element_wise(*parts, pa.scalar(b" ", self.words.type)) if length > 1 else parts[0]

    def phrases(self, length: int, frequent: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Phrases of ``length`` words and how often each occurs.  Of longer ones, only those
        whose first and last ``length - 1`` words are both marked in ``frequent``."""
        changes = lambda x: np.diff(x, prepend=-1) != 0
        # Rows of one interval begin with the same phrase; ``whole`` ones with no end inside it.
        interval, whole = np.cumsum(changes(self.first)) - 1, self.first > 0
        for n in range(1, length):
            if n == length - 1:
                starts = np.flatnonzero(changes(interval))
                starts = starts[whole[starts]]
                marked = np.zeros(len(interval), bool)
                marked[interval[starts]] = _look_up(frequent, self.hashes(starts, n))
                whole &= marked[interval]
            whole = whole & whole[self.rest]
            interval = np.cumsum(changes(self.first) | changes(interval[self.rest])) - 1
        starts = np.flatnonzero(changes(interval))
        counts = np.diff(np.append(starts, len(interval)))
        return starts[whole[starts]], counts[whole[starts]]


def shard_phrases(index: DataFrame, length: int, shorter: np.ndarray | None, wanted: np.ndarray | None = None) -> DataFrame:
    """Phrases of ``length`` words in each shard and their counts there, of those whose parts are
    marked in ``shorter``: ``(hash, count)`` of all, or ``(lang, phrase, count)`` of those that are
    marked in ``wanted``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, bwt in zip(*(batch.column(c) for c in ("lang", "words", "bwt")), strict=True):
                shard = Shard(lang.as_py(), words.as_py(), np.frombuffer(bwt.as_buffer(), "<i4"))
                rows, counts = shard.phrases(length, shorter)
                hashed = shard.hashes(rows, length)
                if wanted is not None:
                    marked = _look_up(wanted, hashed)
                    rows, counts = rows[marked], counts[marked]
                for at in range(0, len(rows), PASSED_ROWS):
                    part = slice(at, at + PASSED_ROWS)
                    count = pa.array(counts[part], pa.int64())
                    if wanted is None:
                        yield pa.RecordBatch.from_arrays([pa.array((hashed[part] >> np.uint64(32)).astype(np.uint32).view(np.int32)), count], ["hash", "count"])
                    else:
                        yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(count)), shard.texts(rows[part], length).cast(pa.string()), count],
                                                         ["lang", "phrase", "count"])

    return index.select("lang", "words", "bwt").mapInArrow(
        find, "hash int, count long" if wanted is None else "lang string, phrase string, count long")


def count_phrases(index: DataFrame, longest: int = 3, least: int = 10, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``(lang, phrase, length, count)`` of every phrase of up to ``longest`` words that
    occurs at least ``least`` times in its language, overlaps included."""
    counted, shorter = None, None
    for length in range(1, longest + 1):
        frequent = frequent_bits(shard_phrases(index, length, shorter), least, filter_bits)
        counts = (shard_phrases(index, length, shorter, frequent)
                  .groupBy("lang", "phrase").agg(F.sum("count").alias("count")).filter(F.col("count") >= least))
        with arrow_batches_of(index.sparkSession, 1):
            level = materialize(counts.select("lang", "phrase", F.lit(length).alias("length"), "count"), f"phrases-{length}")
        counted, shorter = level if counted is None else counted.unionByName(level), frequent
    return counted


def _words(phrase: str, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, inside_percent: int = 50, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang", shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, its count ``a``,
    the counts ``l`` and ``r`` of its two parts, ``n`` words in that language, and ``score``.

    A phrase of 2 to ``longest`` words that occurs ``least`` times or more is cut in two
    where floor(1,000,000 a² / (l r)) is lowest (the first such place), and that is its
    score.  It is left out if a longer phrase that contains it occurs at least
    ``inside_percent`` per cent as often.  Ties go to the more frequent phrase, then to the
    first in byte order.  Texts without words and empty tables give no rows."""
    index = build_index(docs, text_col, lang_col, shard_bytes)
    counted = count_phrases(index, longest, least)
    part = lambda name, count: counted.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    longer = counted.filter("length > 1")
    cuts = (longer.select("lang", "phrase", F.col("count").alias("a"), "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", _words("phrase", 1, F.col("k")).alias("head"),
                    _words("phrase", F.col("k") + 1, F.col("length")).alias("tail")))
    exact = lambda name: F.col(name).cast("decimal(16,0)")
    scored = (cuts.join(part("head", "l"), ["lang", "head"]).join(part("tail", "r"), ["lang", "tail"])
              .withColumn("above", exact("a") * exact("a") * SCALE).withColumn("below", exact("l") * exact("r"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")))
    # A longer phrase that contains this one is no more frequent than one with a single word more.
    around = (longer.filter("length > 2")
              .select("lang", F.explode(F.array(_words("phrase", 1, F.col("length") - 1), _words("phrase", 2, F.col("length")))).alias("phrase"), "count")
              .groupBy("lang", "phrase").agg(F.max("count").alias("around")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .filter(F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True))))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = (kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
              .withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top))
    sizes = index.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
