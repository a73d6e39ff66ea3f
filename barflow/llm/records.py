"""Token files: each document's token ids as a length-delimited binary record.

A record is the payload's length in bytes (64 bits), a masked CRC-32C of that length, the
payload (ids as unsigned 16-bit numbers) and a masked CRC-32C of the payload, all little
endian.  This is the framing of TFRecord files.  A separate index says where each
document's record lies, so that training can read records in any order without scanning.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.words import slices
from barflow.session import materialize, scratch_path

END_ID = 2
CRC_32C = 0x82F63B78  # polynomial, lowest bit first
MASK = 0xA282EAD8
FRAME = 8  # 16-bit numbers around a payload: length (four), its checksum, the payload's (two each)
SLICE_BYTES = 4_000_000
READ_BYTES = 32_000_000
KNOWN_WORDS = 800_000


@lru_cache(maxsize=1)
def _appended_zeros() -> list[np.ndarray]:
    """For each k, what appending 2**k zero numbers does to a checksum, by each of its bytes."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = (step >> 1) ^ np.where(step & 1, np.uint32(CRC_32C), np.uint32(0))
    table = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(2):
        table = (table >> 8) ^ step[table & 255]
    tables = [table]
    for _ in range(40):
        tables.append(_append(tables[-1], tables[-1]))
    return tables


def _append(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24]


def masked_crc32c(numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of consecutive runs of 16-bit numbers, all runs at once.

    Neighbours are merged in pairs, then pairs of pairs; a run of odd length gets a zero in
    front, which changes nothing."""
    tables = _appended_zeros()
    filled = sizes > 0
    left = sizes[filled].astype(np.int64)
    sums = numbers.astype(np.uint32)
    sums[np.cumsum(left) - left] ^= np.uint32(0xFFFFFFFF)
    for table in tables:
        if not len(left) or left.max() == 1:
            break
        odd = left & 1
        sums = np.insert(sums, (np.cumsum(left) - left)[odd > 0], 0)
        left = (left + odd) // 2
        sums = _append(table, sums[::2]) ^ sums[1::2]
    crc = np.zeros(len(sizes), np.uint32)  # that of no bytes
    crc[filled] = ~_append(tables[0], sums)
    return (crc >> 15 | crc << 17) + np.uint32(MASK)


def _framed(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the records of documents with ``sizes`` ids begin, and which numbers are ids."""
    first = np.cumsum(sizes + FRAME) - sizes - FRAME
    inside = np.ones(int((sizes + FRAME).sum()), bool)
    for i in range(6):
        inside[first + i] = False
    inside[first + 6 + sizes] = inside[first + 7 + sizes] = False
    return first, inside


def frame(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Records of consecutive documents with ``sizes`` ids each, as 16-bit numbers."""
    first, inside = _framed(sizes)
    out = np.empty(len(inside), "<u2")
    out[inside] = ids
    lengths = (sizes * 2).astype("<u8").view("<u2")
    checks = [masked_crc32c(x, n).astype("<u4").view("<u2") for x, n in ((lengths, np.full(len(sizes), 4)), (ids, sizes))]
    for i in range(4):
        out[first + i] = lengths[i::4]
    for i in range(2):
        out[first + 4 + i] = checks[0][i::2]
        out[first + 6 + sizes + i] = checks[1][i::2]
    return out


def unframe(records: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ids of consecutive records that ought to hold ``sizes`` ids each; raises
    ValueError if a length or checksum is wrong."""
    ids = records[_framed(sizes)[1]]
    if not np.array_equal(frame(ids, sizes), records):
        raise ValueError("a record's length or checksum is wrong")
    return ids


class WordEncoder:
    """Encodes texts with the lower-case vocabulary that drops white space.

    No token spans white space, or a Latin letter and the mark behind it, so each distinct
    word is encoded once and remembered; the ids are those of encoding whole texts."""

    def __init__(self, folder: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        self.tokenizer = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
        self.model = self.tokenizer.model
        self.stored = [i.to_bytes(2, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        other = []
        for word in new:
            if word.isascii() and word.isalpha():  # nothing to normalise or split
                self.known[word] = b"".join([self.stored[t.id] for t in self.model.tokenize(word.lower())])
            else:
                other.append(word)
        for word, found in zip(other, self.tokenizer.encode_batch(other, add_special_tokens=False), strict=True):
            self.known[word] = b"".join([self.stored[i] for i in found.ids])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """16-bit ids of all texts, and how many each has; a null text has none."""
        texts = pc.replace_substring_regex(texts.cast(pa.large_string()).fill_null(""), "([A-Za-z])([.,;:!?])", r"\1 \2")
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(words)
        ids = [self.known[w] for w in words]
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 2
        start = np.cumsum(size) - size
        word = coded.indices.to_numpy()
        total = np.append(0, np.cumsum(size[word]))
        place = np.arange(total[-1]) + np.repeat(start[word] - total[:-1], size[word])
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        return np.frombuffer(b"".join(ids), "<u2")[place], np.diff(total[bounds])


@lru_cache(maxsize=1)
def word_encoder(folder: str) -> WordEncoder:
    return WordEncoder(folder)


def write_sequences(docs: DataFrame, folder: str, tokenizer_dir: str | None = None, end_id: int = END_ID,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the token ids of every document, then ``end_id``, in ascending order of id into
    files below ``folder`` (storage that all executors reach) and return the index: the
    document's id, ``start`` (ids of all documents before it), ``n_tokens``, and its record's
    ``part`` (number of the file), ``path`` and ``offset``.

    A null or empty text is ``end_id`` alone.  Rows without an id come first; rows that share
    one follow each other as separate documents.  A lost task writes its file anew under
    another name, and the index names only finished files.  Other columns are not read."""
    vocabulary = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, part = f"tokens-{uuid.uuid4().hex}.records", TaskContext.get().partitionId()
        start = offset = 0
        encode = word_encoder(vocabulary)
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in slices(batches, "text", SLICE_BYTES):
                ids, sizes = encode(batch.column("text"))
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                sizes = sizes + 1
                records = frame(ids, sizes)
                out.write(records.tobytes())
                n = batch.num_rows
                before = np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(start + before), pa.array(sizes), pa.array(np.full(n, part, np.int32)),
                     pa.repeat(f"{folder}/{name}", n), pa.array(offset + 2 * (before + FRAME * np.arange(n)))],
                    ["id", "start", "n_tokens", "part", "path", "offset"])
                start, offset = start + len(ids), offset + 2 * len(records)

    # The row's number spreads many rows with one id, or none, over several files.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    kind = rows.schema["id"].dataType.simpleString()
    rows = rows.repartitionByRange("id", "row").sortWithinPartitions("id", "row")
    index = materialize(rows.select("id", "text").mapInArrow(
        write, f"id {kind}, start long, n_tokens long, part int, path string, offset long"), "token-index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))  # a row for each file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return index.join(files, "part").select(
        F.col("id").alias(id_col), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "part", "path", "offset")


def read_sequences(index: DataFrame, seed: int | None = None, tasks: int | None = None) -> DataFrame:
    """The records that ``index`` names, with their ``ids`` as bytes (unsigned 32-bit, little
    endian): in the order of the files or, with a ``seed``, shuffled over all of them.  Any
    rows of an index can be read.  Raises ValueError on a damaged record."""
    order = ["part", "offset"] if seed is None else [F.xxhash64(F.lit(seed), "path", "offset"), "path", "offset"]
    tasks = tasks or (index.agg(F.max("part")).first()[0] or 0) + 1  # as many as wrote the files

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n_tokens").to_numpy()
            turn = np.cumsum(sizes) * 2 // READ_BYTES
            for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(turn)) + 1):
                piece = batch.slice(rows[0], len(rows)) if len(rows) else batch
                yield piece.append_column("ids", _payloads(piece))

    source = index.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return source.mapInArrow(read, f"{kinds}, ids binary")


def _payloads(rows: pa.RecordBatch) -> pa.Array:
    """Read records file by file, neighbours at once, and return their payloads in the order
    of ``rows``."""
    sizes, offsets = rows.column("n_tokens").to_numpy(), rows.column("offset").to_numpy()
    paths = rows.column("path").dictionary_encode()
    file = paths.indices.to_numpy()
    order = np.lexsort((offsets, file))
    ends = offsets + 2 * (sizes + FRAME)
    apart = (file[order][1:] != file[order][:-1]) | (offsets[order][1:] != ends[order][:-1])
    payloads = np.empty(len(sizes), object)
    stream, opened = None, -1
    for run in np.split(order, np.flatnonzero(apart) + 1):
        if not len(run):
            continue
        if file[run[0]] != opened:
            if stream is not None:
                stream.close()
            opened = file[run[0]]
            store, name = pafs.FileSystem.from_uri(paths.dictionary[opened].as_py())
            stream = store.open_input_file(name)
        data = stream.read_at(int(ends[run[-1]] - offsets[run[0]]), int(offsets[run[0]]))
        if len(data) != ends[run[-1]] - offsets[run[0]]:
            raise ValueError("a file ends inside a record")
        ids = unframe(np.frombuffer(data, "<u2"), sizes[run]).astype("<u4")
        for row, own in zip(run, np.split(ids, np.cumsum(sizes[run])[:-1]), strict=True):
            payloads[row] = own.tobytes()
    if stream is not None:
        stream.close()
    return pa.array(payloads, pa.binary())


def round_trip(docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None, end_id: int = END_ID,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents as token files (below the job's shared folder unless told
    otherwise) and read them back."""
    folder = folder or scratch_path(docs.sparkSession, "tokens")
    return read_sequences(write_sequences(docs, folder, tokenizer_dir, end_id, id_col, text_col))
