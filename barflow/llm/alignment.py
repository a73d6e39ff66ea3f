"""Alignment of two tokenizers: which tokens of one cover the same bytes as tokens of the other.

Both vocabularies cut the same bytes, a space and the text.  All documents of a batch are
merged in lockstep: one NumPy vector holds each document's position in its A and B tokens.
A step links the two tokens at these positions and moves on past whichever ends first; where
both end, it notes a cut.  Documents that are through leave the vector.

How many documents link a pair of ids is counted over the whole corpus.  Each slice of
documents asks for the counts of its own distinct pairs, so counts are never held whole in
one place.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.packing import SPLIT
from barflow.llm.words import slices
from barflow.session import materialize

SLICE_BYTES = 4_000_000
SHIFT = np.uint64(32)  # a pair is A's id << 32 | B's id


class Tokenizers:
    """Byte-level BPE (A) and sentence-piece BPE (B), with the bytes of each token."""

    def __init__(self, folder: str) -> None:
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.a_bytes = sorted(ranks, key=ranks.get)
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("\u2581", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_size, self.b_size = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of every text by A and by B; none for a text that is null or empty, or that
        the tokens of either do not give back byte for byte."""
        a = [self.a.encode_ordinary(" " + t) if t else [] for t in texts]
        b = [x if t else [] for t, x in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1), strict=True)]
        for i, text in enumerate(texts):
            if text and not (b"".join(map(self.b_bytes.__getitem__, b[i])) == (" " + text).encode()
                             == b"".join(map(self.a_bytes.__getitem__, a[i]))):
                a[i] = b[i] = []
        return [np.array(x, np.int64) for x in a], [np.array(x, np.int64) for x in b]


@lru_cache(maxsize=1)
def tokenizers(folder: str) -> Tokenizers:
    return Tokenizers(folder)


def merge(a_ends: np.ndarray, a_bounds: np.ndarray, b_ends: np.ndarray,
          b_bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the tokens of all documents, as positions of A and B tokens, and whether
    both tokens of a link end together (a cut).

    ``*_ends`` is where each token ends within its document, ``*_bounds`` where each
    document's tokens begin and end.  Links come step by step, not document by document."""
    a, b = a_bounds[:-1].copy(), b_bounds[:-1].copy()
    a_last, b_last = a_bounds[1:], b_bounds[1:]
    links_a, links_b, cuts = [a[:0]], [b[:0]], [np.zeros(0, bool)]
    while True:
        going = (a < a_last) & (b < b_last)
        if not going.all():
            a, b, a_last, b_last = a[going], b[going], a_last[going], b_last[going]
        if not len(a):
            return np.concatenate(links_a), np.concatenate(links_b), np.concatenate(cuts)
        a_end, b_end = a_ends[a], b_ends[b]
        links_a.append(a)
        links_b.append(b)
        cuts.append(a_end == b_end)
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)


@lru_cache(maxsize=1)
def _decimals(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Digits of 0 to ``size``, a row for each number with room for a mark behind, and their count."""
    text = np.arange(size).astype("S")
    digits = np.zeros((size, text.itemsize + 1), np.uint8)
    digits[:, :-1] = text.view(np.uint8).reshape(size, -1)
    return digits, (digits > 0).sum(axis=1)


def write_groups(a: np.ndarray, b: np.ndarray, a_cut: np.ndarray, b_cut: np.ndarray) -> bytes:
    """A document's groups as ``a1,a2|b1;a3|b2,b3``: ids of A, then of B, between cuts.
    ``*_cut`` marks the last token of each group."""
    group = np.concatenate([2 * (np.cumsum(a_cut) - a_cut), 2 * (np.cumsum(b_cut) - b_cut) + 1])
    order = np.argsort(group, kind="stable")
    ids = np.concatenate([a, b])[order]
    mark = np.concatenate([np.where(a_cut, ord("|"), ord(",")), np.where(b_cut, ord(";"), ord(","))])[order]
    digits, size = _decimals(1 << int(max(ids.max(), 65535)).bit_length())
    rows, size = digits[ids], size[ids]
    rows[np.arange(len(ids)), size] = mark
    return rows[np.arange(rows.shape[1]) <= size[:, None]].tobytes()[:-1]


def align(docs: DataFrame, tokenizer_dir: str | None = None, id_col: str = "doc_id", text_col: str = "text",
          slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """A row per document: its id, the ``slice`` it was aligned in, ``n_a`` and ``n_b``
    tokens, ``n_groups``, ``n_links``, its ``groups`` as text, and its distinct linked id
    pairs: ``pairs`` (A's id << 32 | B's id, unsigned 64-bit) and how many links each has
    (``times``, unsigned 32-bit), both as bytes.

    A text that is null or empty, or that either vocabulary does not give back byte for byte,
    has no tokens and empty groups.  Rows that share an id, or have none, are aligned as
    separate documents.  Other columns are not read."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        both = tokenizers(folder)
        for batch in slices(batches, "text", slice_bytes):
            a, b = both.encode(batch.column("text").to_pylist())
            a_bounds, b_bounds = (np.append(0, np.cumsum([len(x) for x in ids])) for ids in (a, b))
            a, b = np.concatenate(a), np.concatenate(b)
            ends = []
            for ids, size, bounds in ((a, both.a_size, a_bounds), (b, both.b_size, b_bounds)):
                total = np.append(0, np.cumsum(size[ids]))
                ends.append(total[1:] - np.repeat(total[bounds[:-1]], np.diff(bounds)))
            link_a, link_b, cut = merge(ends[0], a_bounds, ends[1], b_bounds)
            a_cut, b_cut = np.zeros(len(a), bool), np.zeros(len(b), bool)
            a_cut[link_a[cut]] = b_cut[link_b[cut]] = True
            order = np.argsort(link_a, kind="stable")
            pair = (a[link_a].astype(np.uint64) << SHIFT | b[link_b].astype(np.uint64))[order]
            bounds = np.searchsorted(link_a[order], a_bounds)
            rows = []
            for i in range(batch.num_rows):
                own_a, own_b = slice(*a_bounds[i:i + 2]), slice(*b_bounds[i:i + 2])
                pairs, times = np.unique(pair[bounds[i]:bounds[i + 1]], return_counts=True)
                groups = write_groups(a[own_a], b[own_b], a_cut[own_a], b_cut[own_b]) if len(pairs) else b""
                rows.append((number, own_a.stop - own_a.start, own_b.stop - own_b.start, int(a_cut[own_a].sum()),
                             int(bounds[i + 1] - bounds[i]), groups, pairs.astype("<u8").tobytes(), times.astype("<u4").tobytes()))
            number += 1
            kinds = [pa.int64()] * 5 + [pa.binary()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x, k) for x, k in zip(zip(*rows), kinds, strict=True))],
                ["id", "slice", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, slice long, n_a long, n_b long, n_groups long, n_links long, "
                                  "groups binary, pairs binary, times binary").withColumnRenamed("id", id_col)


def pair_counts(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct pairs of each slice, ``(slice, pair, docs)``, and over all slices
    ``(pair, docs, best)``: how many documents link the pair, and whether no pair with the
    same A id is linked in more."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number, size = [], None, 0

        def flush() -> pa.RecordBatch:
            pairs, docs = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(pairs), number)), pa.array(pairs.astype(np.int64)), pa.array(docs.astype(np.int64))],
                ["slice", "pair", "docs"])

        for batch in batches:
            for of, pairs in zip(batch.column("slice").to_pylist(), batch.column("pairs"), strict=True):
                if held and of != number:
                    yield flush()
                    held = []
                number = of
                held.append(np.frombuffer(pairs.as_buffer(), "<u8"))
        if held:
            yield flush()

    own = materialize(aligned.select("slice", "pairs").mapInArrow(distinct, "slice long, pair long, docs long"), "slice-pairs")
    counts = own.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a", F.shiftright("pair", 32))
    counts = materialize(counts, "pair-counts")
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return own, counts.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Compare each document's links with the corpus: ``n_best`` counts links whose pair is
    linked in as many documents as any pair with the same A id, and ``count_sum`` adds up, over
    all links, in how many documents their pair is linked.  ``aligned`` must be stored, since
    it is read twice."""
    own, counts = pair_counts(aligned)
    asked = own.select("slice", "pair").join(counts, "pair")
    kind = aligned.schema[id_col].dataType.simpleString()
    rest = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    rows = aligned.select("slice", F.col(id_col).alias("id"), *rest, "pairs", "times")

    def score(documents: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["pair"].to_numpy())
        pair, docs, best = (known[c].to_numpy()[order] for c in ("pair", "docs", "best"))
        n_best, count_sum = [], []
        for pairs, times in zip(documents["pairs"], documents["times"], strict=True):
            at = np.searchsorted(pair, np.frombuffer(pairs.as_buffer(), "<i8"))
            times = np.frombuffer(times.as_buffer(), "<u4").astype(np.int64)
            n_best.append(int(times[best[at]].sum()))
            count_sum.append(int((times * docs[at]).sum()))
        return (documents.select(["id", *rest]).append_column("n_best", pa.array(n_best, pa.int64()))
                .append_column("count_sum", pa.array(count_sum, pa.int64())))

    return (rows.groupBy("slice").cogroup(asked.groupBy("slice")).applyInArrow(
        score, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long")
        .withColumnRenamed("id", id_col))


def digest_groups(aligned: DataFrame) -> DataFrame:
    """Replace the text of each document's groups by its SHA-256 (hex), or an empty text if it has none."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
