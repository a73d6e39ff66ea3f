"""Packing: cut each document's tokens into pieces whose lengths are powers of two.

A document of L tokens becomes L // longest pieces of the longest length, then one piece
for every binary digit of the rest.  Each piece is a training sequence of its own, so no
sequence crosses documents and none is padded; sequences of one length form a bucket from
which batches are drawn.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.words import slices

END_ID = 1
LONGEST = 2048
END_OF_TEXT = "<|endoftext|>"
# How the byte-level vocabulary cuts text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = ("start long, length long, bucket int, doc_tokens long, sequence_id long, offset long, "
          "ids_crc32 long, ids binary")


@lru_cache(maxsize=1)
def byte_bpe(folder: str) -> Callable[[str], np.ndarray]:
    """Encoder of the 50k byte-level vocabulary: text to unsigned 32-bit ids.

    The vocabulary's rank file gives the same ids as its JSON file at several times the
    speed; texts that spell out the end-of-text token go through the JSON file, which
    gives that token its own id."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def encode(text: str) -> np.ndarray:
        if END_OF_TEXT in text:
            return np.array(full.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(fast.encode_ordinary(text), np.uint32)

    return encode


def piece_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, longest first, that add up to ``n``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_dir: str | None = None, longest: int = LONGEST,
         end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text",
         keep_ids: bool = True) -> DataFrame:
    """One row per piece: the document's id, ``start`` and ``length`` in its tokens,
    ``bucket`` (the sequence length), ``doc_tokens``, ``sequence_id``, ``offset`` (always
    0), the CRC-32 of the piece's ids and, if ``keep_ids``, the ids as little-endian
    unsigned 32-bit numbers.

    Every document ends with ``end_id``; a null or empty text is that token alone.  Rows
    that share an id, or have none, are packed as separate documents.  Other columns are
    not read.  ``longest`` must be a power of two."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(folder)
        serial = TaskContext.get().partitionId() << 40  # room for 2**40 sequences in a task
        for batch in slices(batches, "text"):
            rows, found = [], []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), longest):
                    piece = ids[start:start + length].tobytes()
                    rows.append(row)
                    found.append((start, length, length, len(ids), serial, 0, zlib.crc32(piece),
                                  piece if keep_ids else None))
                    start += length
                    serial += 1
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())),
                 *(pa.array(x, kind) for x, kind in zip(zip(*found), kinds, strict=True))],
                ["id", *(x.split()[0] for x in PIECES.split(", "))])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(cut, f"id {kind}, {PIECES}").withColumnRenamed("id", id_col)


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed sequences with a folder for each sequence length."""
    pieces.write.partitionBy("bucket").parquet(path)
